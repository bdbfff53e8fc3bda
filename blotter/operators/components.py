"""Connected components of a graph that is held in Spark tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import store_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that an edge names.

    ``edges`` has two columns of nodes. Each round links all larger neighbours of a node to its
    smallest neighbour, then all smaller ones, until every node points at its component's
    smallest. Chains shorten by a constant factor each round. Every round is stored, so a lost
    executor repeats one round at most. The edge table never grows.
    """
    u, v = edges.columns
    held = store_table(
        edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct(), "component-edges"
    )
    before = None
    while True:
        both = held.union(held.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))
        )
        held = store_table(small.distinct(), "component-edges")
        now = held.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return held.toDF("node", "component").union(
                held.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
