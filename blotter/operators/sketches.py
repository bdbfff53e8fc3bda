"""Approximate summaries for very large tables.

``heavy_hitters`` finds the most frequent values of a column with Spark's ``approx_top_k``
aggregate: every task keeps a mergeable frequent-items sketch of a fixed number of counters
whatever its input, the sketches are merged, and the values with the largest estimates are
taken. With ``m`` counters an estimate is off by at most ``3.5 * rows / m``, so tracking
``4 / error`` counters keeps every estimate within ``error * rows`` of the true count. Then
every value whose true count exceeds the k-th largest count by more than
``2 * error * rows`` is reported, since at most ``k - 1`` other values can have a larger
estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of counters the aggregate accepts.
MAX_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, column: str, k: int, error: float, name: str) -> DataFrame:
    """The ``k`` values of ``column`` with the largest estimated counts and their estimates,
    each within ``error`` x rows of the true count. NULL is a value of its own.

    The sketch is asked for twice as many candidates as needed. The final order (estimate,
    then the value, NULL last) therefore picks ties among more than the ``k`` leaders, so
    the choice does not rest on the sketch's internal order.

    The sketch names only values that surely lead. Where counts are flat over many values these
    can be fewer than ``k``; then the values are counted exactly. At most ``2 * k`` rows are
    gathered to see which case holds.
    """
    tracked = math.ceil(4.0 / error)
    if tracked > MAX_TRACKED:
        raise ValueError(f"error {error} needs {tracked} counters; at most {MAX_TRACKED} are supported")
    candidates = min(2 * k, tracked)
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {candidates}, {tracked})").alias("_top"))
    items = top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("long").alias(name)
    )
    order = [F.col(name).desc(), F.col(column).isNull(), F.col(column).asc()]
    found = items.collect()
    if len(found) >= k:
        return df.sparkSession.createDataFrame(found, items.schema).orderBy(*order).limit(k)
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(*order).limit(k)
