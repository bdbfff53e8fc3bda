"""Physical plans: scans read only what a job needs, and the hot path stays in the JVM."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from blotter import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_analyses_read_only_their_columns_of_the_stored_dataset(spark, folder):
    assert read_schemas(plan_text(jobs.top_offenses(spark, folder))) == ["highest_offense_description:string"]
    plan = plan_text(jobs.hour_distribution(spark, folder))
    assert read_schemas(plan) == ["occurred_date_time:timestamp_ntz"]


def test_heavy_hitters_run_without_python(spark, folder):
    from blotter.plans import approximate

    plan = plan_text(approximate.approx_top_offenses(spark, folder))
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_top_list_join_is_broadcast(spark, folder):
    plan = plan_text(jobs.duration_top_offenses(spark, folder))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan
