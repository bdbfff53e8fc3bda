"""Exact percentages at any size, distinct counts with empty texts, and version changes of a table."""

import random
import time

from blotter.functions.expressions import percent
from blotter.operators.profile import approx_distinct_counts
from blotter.plans.cleansing import table_version


def test_percentages_of_large_counts_are_exact(spark):
    pick = random.Random(6)
    rows = [(pick.randint(0, d), d) for d in (pick.randint(10**12, 10**13) for _ in range(5000))]
    found = spark.createDataFrame(rows, "n long, d long").select("n", "d", percent("n", "d", 2).alias("p")).collect()
    assert all(r.p == (2 * 10_000 * r.n + r.d) // (2 * r.d) / 100 for r in found)
    assert spark.createDataFrame([(1, 0)], "n long, d long").select(percent("n", "d", 2)).first()[0] is None


def test_empty_text_is_a_distinct_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert approx_distinct_counts(rows, ["x"]).first().x == 3


def test_version_follows_the_files(spark, scratch):
    path = f"{scratch}/t"
    spark.range(0, 10, 1, 5).write.parquet(path)
    before = table_version(spark, path)
    assert before[0] >= 5 and table_version(spark, path) == before
    time.sleep(1.1)
    spark.range(1).write.mode("append").parquet(path)
    assert table_version(spark, path) != before
