"""Repairs over tables stored by key: the same rows as SQL, and no shuffle of the stored rows."""

import os
from collections import Counter

from blotter.plans import cleansing
from blotter.sources.bucketed import PART, fill_within_buckets, store_by_key
from oracle import assert_same_rows


def test_repair_within_buckets_shuffles_nothing(spark):
    # Made-up reports: one address holds a third of them, and some have none.
    address = lambda i: "station" if i % 3 == 0 else None if i % 20 == 1 else f"street {i % 97}"
    rows = [(i, address(i), None if i % 4 == 0 else 100 + i % 5 % 3, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, address string, zip int, other int")
    stored, buckets = store_by_key(df, "address", "id", rows_per_task=300)
    assert buckets == 10 and stored.where("address = 'station'").select(PART).distinct().count() == 4
    filled = fill_within_buckets(stored, "address", "zip", buckets)
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    known = Counter((a, z) for _, a, z, _ in rows if a is not None and z is not None)
    donor = {}
    for (a, z), _ in sorted(known.items(), key=lambda c: (-c[1], c[0][1])):
        donor.setdefault(a, z)
    expected = [(i, a, donor.get(a) if z is None else z, o) for i, a, z, o in rows]
    assert sorted(map(tuple, filled.collect())) == expected
    empty, buckets = store_by_key(df.limit(0), "address", "id")
    assert fill_within_buckets(empty, "address", "zip", buckets).count() == 0


def test_matches_sql(spark, data_root):
    for scale in ("odd", "sf0.01"):
        folder = os.path.join(data_root, scale)
        assert_same_rows(cleansing.zip_backfill_by_address(spark, folder), cleansing.ZIP_BACKFILL_SQL, folder)
