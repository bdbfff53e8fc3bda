"""Exact quantiles and exact leaders of columns with very many values.

Spark's exact percentile keeps every distinct value of a group in one buffer, and a plain ranking groups by
every value of the column. Both grow with the data. Here each pass counts rows in a fixed number of
ranges or buckets, and only rows that can still matter are looked at again. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.session import store_table

#: Ranges into which a pass cuts the values that may hold a quantile.
BINS = 1024
#: Buckets of values that are counted to rule out those that cannot lead.
BUCKETS = 1 << 20


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], count: str) -> DataFrame:
    """Per group: the non-NULL values' number and their interpolated quantiles, by name.

    ``value`` is a whole number. A quantile lies between the values at two ranks. Each rank's range starts as
    the group's whole span and shrinks by :data:`BINS` in each pass, so 32-bit spans take four passes. A task
    holds one counter for each range of its groups, whatever their rows. NULL keys form a group; groups
    without a value are left out.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_group"), F.col(value).cast("long").alias("_value"))
    groups = store_table(
        rows.groupBy("_group").agg(F.count("*").alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high")),
        "quantile-groups",
    )
    place = {name: (F.col("_n") - 1) * F.lit(float(share)) for name, share in quantiles.items()}
    ranks = F.array_distinct(F.array(*(end(at) for at in place.values() for end in (F.floor, F.ceil))))
    span = F.col("_high") - F.col("_low") + 1
    found = groups.select("_group", "_n", F.explode(ranks).alias("_rank"), "_low", span.alias("_width"), F.lit(0).cast("long").alias("_before"))
    width = groups.agg(F.max(span)).first()[0] or 0
    while width > 1:
        found = store_table(_narrow(rows, found), "quantile-ranges")
        width = -(-width // BINS)

    values = found.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_at"))

    def interpolated(at):
        low, high = F.col("_at")[F.floor(at)], F.col("_at")[F.ceil(at)]
        return low + (at - F.floor(at)) * (high - low)

    return groups.join(values, "_group").select(
        "_group.*", F.col("_n").alias(count), *(interpolated(at).alias(name) for name, at in place.items())
    )


def _narrow(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with each rank's range cut down to the one of its :data:`BINS` parts that holds the rank."""
    step = F.expr(f"(_width + {BINS - 1}) div {BINS}")
    ranges = found.groupBy("_group").agg(
        F.first("_n").alias("_n"), F.collect_set(F.struct("_low", "_width", step.alias("_step"))).alias("_ranges")
    )
    value = F.col("_value")
    around = F.filter("_ranges", lambda r: (r["_low"] <= value) & (value < r["_low"] + r["_width"]))
    counts = (
        lookup_join(rows, ranges, ["_group"], weight="_n")
        .select("_group", "_value", F.explode(around).alias("_range"))
        .groupBy("_group", "_range._low", F.expr("(_value - _range._low) div _range._step").alias("_bin"))
        .agg(F.count("*").alias("_rows"))
    )
    # At most BINS rows for each rank.
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy("_group", "_rank").orderBy("_bin"))
    held = found.join(counts, ["_group", "_low"]).withColumn("_upto", upto)
    return held.where((F.col("_upto") > F.col("_rank")) & (F.col("_upto") - F.col("_rows") <= F.col("_rank"))).select(
        "_group",
        "_n",
        "_rank",
        (F.col("_low") + F.col("_bin") * step).alias("_low"),
        step.alias("_width"),
        (F.col("_upto") - F.col("_rows")).alias("_before"),
    )


def exact_leaders(df: DataFrame, column: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` and their counts; ties go to the smaller value.

    A sketch names ``k`` likely leaders, whose exact counts set a bar that the true leaders reach. A value
    cannot reach it if all rows of its hash bucket together do not, so only the values of the other
    buckets are grouped. With fewer than ``k`` likely leaders the bar is zero and all values are.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    likely = values.agg(F.expr(f"approx_top_k(`{column}`, {k}, {min(1_000_000, max(10_000, 40 * k))})").alias("top")).first()["top"] or []
    counted = values.where(F.col(column).isin([item["item"] for item in likely])).groupBy(column).count()
    bar = counted.agg(F.min("count")).first()[0] if len(likely) == k else 0
    bucket = F.pmod(F.xxhash64(column), F.lit(BUCKETS)).alias("_bucket")
    full = values.groupBy(bucket).agg(F.count("*").alias("_rows")).where(F.col("_rows") >= bar).select("_bucket")
    # At most BUCKETS numbers are broadcast.
    able = values.select(column, bucket).join(F.broadcast(full), "_bucket", "left_semi")
    return able.groupBy(column).agg(F.count("*").alias(name)).orderBy(F.desc(name), column).limit(k)
