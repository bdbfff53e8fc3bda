"""Error bounds of the approximate jobs, and the seeded sample's invariance."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.sample import seeded_sample
from blotter.operators.sketches import heavy_hitters
from blotter.plans import approximate
from blotter.plans.cleansing import backfill_zips, clean_incidents
from blotter.plans.ingest import SAMPLE_KEYS, inspection_sample
from blotter.sources.export_csv import export_text_rows, parse_export
from blotter.sources.tables import read_export_files, read_incidents


def test_heavy_hitters_bounds_on_skewed_values(spark):
    # One value holds a third of the rows, a long tail holds the rest, and NULLs are mixed in.
    rng = random.Random(7)
    values = ["hot"] * 3000 + [f"v{int(rng.paretovariate(1.2))}" for _ in range(5500)] + [None] * 500
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    error, k = 0.01, 5
    got = {r["v"]: r["est"] for r in heavy_hitters(df, "v", k, error, "est").collect()}
    truth = Counter(values)
    n = len(values)
    assert len(got) == k
    for value, estimate in got.items():
        assert abs(estimate - truth[value]) <= error * n
    kth = sorted(truth.values(), reverse=True)[k - 1]
    for value, count in truth.items():
        if count > kth + 2 * error * n:
            assert value in got
    assert "hot" in got and None in got


def test_heavy_hitters_of_flat_counts(spark):
    flat = spark.range(40_000).selectExpr("concat('v', id % 20000) AS v")
    found = heavy_hitters(flat, "v", 25, 0.001, "est").collect()
    assert len({r.v for r in found}) == 25 and all(abs(r.est - 2) <= 40 for r in found)


def test_approx_group_median_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    backfilled = backfill_zips(read_incidents(spark, folder))
    groups = {}
    for r in backfilled.select(
        F.year("report_date"), F.month("report_date"), "highest_offense_code", "clearance_date"
    ).collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    got = approximate.approx_group_median_clearance_date(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        ordered = sorted(d for d in groups[(row[0], row[1], row[2])] if d is not None)
        if not ordered:
            assert row["median_clearance_date"] is None
            continue
        n = len(ordered)
        slack = math.ceil(n / approximate.QUANTILE_ACCURACY) + 1
        rank = math.ceil(0.5 * n) - 1
        assert ordered[max(0, rank - slack)] <= row["median_clearance_date"] <= ordered[min(n - 1, rank + slack)]


def test_seeded_sample_is_exact_and_ignores_partitioning(spark, data_root):
    raw = read_incidents(spark, os.path.join(data_root, "sf0.01"))
    first = [tuple(r) for r in inspection_sample(raw).collect()]
    again = [tuple(r) for r in inspection_sample(raw.repartition(13).sortWithinPartitions("address")).collect()]
    assert len(first) == 5
    assert first == again
    assert [tuple(r) for r in seeded_sample(raw, 5, 11, SAMPLE_KEYS).collect()] != first


def test_seeded_sample_picks_same_lines_before_and_after_typing(spark, data_root):
    files = read_export_files(spark, os.path.join(data_root, "sf0.001"))
    text_pick = inspection_sample(export_text_rows(files)).select("incident_number", "address").collect()
    typed_pick = inspection_sample(parse_export(files)).select("incident_number", "address").collect()
    assert [(int(r[0]), r[1]) for r in text_pick] == [(r[0], r[1]) for r in typed_pick]
