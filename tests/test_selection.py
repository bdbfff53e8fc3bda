"""Quantiles by narrowing ranges and proven leaders, against plain counts and SQL."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from blotter.operators import selection
from blotter.plans import intake
from oracle import assert_same_rows


def test_quantiles_of_wide_and_narrow_groups(spark):
    pick = random.Random(4)
    groups = {
        ("a", 1): [pick.randint(-(2**40), 2**40) for _ in range(500)],
        ("a", None): [7] * 300 + [8],
        (None, None): [3, None, -5],
        ("b", 2): [0],
        ("c", 3): [None],
        ("d", 4): [pick.choice([0, 1, 2**33]) for _ in range(400)],
    }
    rows = [(*key, v) for key, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "k string, j int, v long")
    shares = {"low": 0.0, "q": 0.3, "mid": 0.5, "high": 1.0}
    found = {(r.k, r.j): r for r in selection.exact_quantiles(df, ["k", "j"], "v", shares, "n").collect()}
    assert set(found) == set(groups) - {("c", 3)}
    for key, r in found.items():
        values = [v for v in groups[key] if v is not None]
        assert r.n == len(values)
        assert [r[name] for name in shares] == pytest.approx(np.quantile(values, list(shares.values())).tolist())
    assert selection.exact_quantiles(df.limit(0), ["k", "j"], "v", shares, "n").count() == 0


@pytest.mark.parametrize("buckets", [2, 1 << 20])
def test_leaders_with_ties_and_full_buckets(spark, monkeypatch, buckets):
    monkeypatch.setattr(selection, "BUCKETS", buckets)
    pick = random.Random(6)
    values = [f"v{int(pick.paretovariate(0.6)) % 3000}" for _ in range(8000)] + [None] * 5000
    df = spark.createDataFrame([(v,) for v in values], "v string")
    counts = Counter(v for v in values if v is not None)
    for k in (1, 20, 5000):
        expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
        assert [tuple(r) for r in selection.exact_leaders(df, "v", k, "n").collect()] == expected
    assert selection.exact_leaders(df.where("v IS NULL"), "v", 3, "n").count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_delays_and_addresses_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(intake.report_delay_quartiles(spark, folder), intake.REPORT_DELAY_QUARTILES_SQL, folder)
    assert_same_rows(intake.busiest_addresses(spark, folder), intake.BUSIEST_ADDRESSES_SQL, folder, ordered=True)
