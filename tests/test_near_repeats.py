"""Near repeats against every two events, also with split grid cells."""

import os
import re

import pytest
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.operators.neighbours import near_pairs
from blotter.plans.near_repeats import NEAR_REPEAT_PAIRS_SQL, located_events, near_repeat_pairs_of, near_repeat_series_of
from blotter.sources.tables import read_incidents
from oracle import assert_same_rows
from test_plans import plan_text


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_pairs_and_chance(spark, folder):
    assert_same_rows(near_repeat_pairs_of(spark, folder), NEAR_REPEAT_PAIRS_SQL, folder)


@pytest.mark.parametrize("rows_per_task", [5000, 3])
def test_every_near_pair_once(spark, rows_per_task):
    rows = spark.range(400).select(
        F.pmod(F.xxhash64("id"), F.lit(2)).alias("k"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(300)) - 150).alias("x"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(9)).cast("double").alias("t"),
    ).distinct()
    points = [tuple(r) for r in rows.collect()]
    expected = {frozenset((p, q)) for p in points for q in points if p != q and p[0] == q[0] and abs(p[1] - q[1]) <= 7 and abs(p[2] - q[2]) <= 2}
    found = [frozenset((tuple(r[:3]), tuple(r[3:]))) for r in near_pairs(rows, ["k"], {"x": 7, "t": 2}, rows_per_task).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_copied_points_are_never_broadcast(spark):
    points = spark.range(50).select(F.lit("a").alias("k"), F.col("id").alias("x"), F.col("id").alias("t"))
    joins = re.findall(r"\w+Join", plan_text(near_pairs(points, ["k"], {"x": 3, "t": 2})))
    assert joins[0] == "SortMergeJoin"


def test_series_are_the_linked_groups(spark, folder):
    events = [tuple(r) for r in located_events(read_incidents(spark, folder)).collect()]
    by_class = {}
    for event in events:
        by_class.setdefault(event[0], []).append(event)
    group = {}
    for own in by_class.values():
        rest = set(own)
        while rest:
            reached, work = set(), [rest.pop()]
            while work:
                e = work.pop()
                reached.add(e)
                near = {o for o in rest if abs((o[2] - e[2]).days) <= 7 and ((o[3] - e[3]) ** 2 + (o[4] - e[4]) ** 2) ** 0.5 <= 500}
                rest -= near
                work += near
            if len(reached) > 1:
                days = [e[2] for e in reached]
                group |= {e: (frozenset(reached), len(reached), min(days), max(days)) for e in reached}
    rows = near_repeat_series_of(spark, folder).collect()
    members = {}
    for r in rows:
        members.setdefault(r.series_id, set()).add(tuple(r[:5]))
    assert {tuple(r[:5]): (frozenset(members[r.series_id]), *r[6:]) for r in rows} == group and len(rows) == len(group)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_points_of_series_are_never_broadcast(spark, data_root):
    assert "BroadcastHashJoin" not in plan_text(near_repeat_series_of(spark, os.path.join(data_root, "sf0.001")))
