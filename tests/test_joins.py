"""The size-checked lookup join gives a plain left join's rows on either path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators.joins import JoinPolicy, lookup_join
from oracle import normalized, spark_rows

POLICIES = {
    "broadcast": JoinPolicy(),
    "salted": JoinPolicy(broadcast_max_rows=0, rows_per_task=50),
}


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up facts: key 0 holds a third of all rows, keys 1-199 the rest, and some keys are NULL.
    rows = [(i, 0 if i % 3 == 0 else (None if i % 37 == 0 else i % 199 + 1), f"r{i}") for i in range(3000)]
    return spark.createDataFrame(rows, "id long, k int, payload string").repartition(5)


@pytest.fixture(scope="module")
def lookup(spark):
    # Every even key has a value; odd keys have none, so their facts keep NULL.
    return spark.createDataFrame([(k, f"v{k}") for k in range(0, 200, 2)], "k int, value string")


@pytest.mark.parametrize("path", sorted(POLICIES))
@pytest.mark.parametrize("weighted", [False, True])
def test_lookup_join_matches_left_join(spark, facts, lookup, path, weighted):
    weight = None
    table = lookup
    if weighted:
        counts = facts.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("probes"))
        table = lookup.join(counts, "k", "left").fillna(0, ["probes"])
        weight = "probes"
    got = lookup_join(facts, table, ["k"], weight=weight, policy=POLICIES[path])
    expected = facts.join(lookup, "k", "left")
    assert got.columns == ["id", "k", "payload", "value"]
    cols = ["id", "k", "payload", "value"]
    assert normalized(spark_rows(got.select(*cols))) == normalized(spark_rows(expected.select(*cols)))
