"""Hand-worked answers on the ten edge rows: ties, NULL keys, gaps and negative durations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import profile
from blotter.operators.joins import JoinPolicy
from blotter.plans.cleansing import backfill_zips, cleanse
from edge_rows import edge_frame

SALTED = JoinPolicy(broadcast_max_rows=0, rows_per_task=1)


@pytest.fixture(scope="module")
def raw(spark):
    return edge_frame(spark)


@pytest.fixture(scope="module", params=["broadcast", "salted"])
def policy(request):
    return JoinPolicy() if request.param == "broadcast" else SALTED


@pytest.fixture(scope="module")
def clean(raw, policy):
    return cleanse(backfill_zips(raw, policy), policy).cache()


def _safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_safe)


def test_validation_counts(raw):
    assert profile.row_count(raw).first()["count"] == 10
    mismatch = profile.count_where(
        raw,
        {
            "a": F.col("clearance_status").isNotNull() & F.col("clearance_date").isNull(),
            "b": F.col("clearance_date").isNotNull() & F.col("clearance_status").isNull(),
        },
    ).first()
    assert (mismatch["a"], mismatch["b"]) == (4, 1)
    assert rows(profile.duplicate_keys(raw, ["incident_number"]), "incident_number", "count") == [(8, 2)]
    assert profile.missing_percent(raw, "zip_code", "p").first()["p"] == 40.0
    assert rows(profile.fill_candidates(raw, "address", "zip_code"), "address", "zip_code") == [
        ("1 A ST", 78701), ("2 B ST", 78702), ("2 B ST", 78703)
    ]
    assert profile.count_fillable(raw, "address", "zip_code").first()["count"] == 2


def test_zip_backfill_ties_and_nulls(raw, policy):
    filled = {r.incident_number: r.zip_code for r in backfill_zips(raw, policy).collect() if r.incident_number != 8}
    assert filled[2] == 78701
    assert filled[5] == 78702
    assert filled[6] is None and filled[7] is None
    assert backfill_zips(raw, policy).count() == 10


def test_cleanse_imputes_from_all_rows(clean):
    by_number = {r.incident_number: r for r in clean.collect() if r.incident_number != 8}
    assert clean.count() == 9
    assert 3 not in by_number
    assert by_number[5].clearance_date == dt.date(2020, 1, 11)
    assert by_number[6].clearance_date is None
    eights = [r for r in clean.collect() if r.incident_number == 8]
    assert sorted(str(r.clearance_date) for r in eights) == ["2022-08-14", "None"]
    assert by_number[7].clearance_reason == "Unknown Status"
    assert by_number[2].location_type == "OTHER / UNKNOWN"
    assert by_number[7].category_description == "No description"
    assert by_number[2].family_violence == "N"
