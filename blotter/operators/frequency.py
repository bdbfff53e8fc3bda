"""Counting operators: rankings, shares, rates and cross-tabulations.

Every one starts with a grouped count, which Spark computes with a partial aggregation in
each task before the shuffle, so the shuffle carries at most one row per group per task.
Rankings, shares and windows then run over those few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from blotter.functions.expressions import col, percent


def _keyed(by: dict[str, Column] | list[str]) -> list[Column]:
    if isinstance(by, dict):
        return [e.alias(n) for n, e in by.items()]
    return [F.col(n) for n in by]


def _names(by: dict[str, Column] | list[str]) -> list[str]:
    return list(by.keys()) if isinstance(by, dict) else list(by)


def group_counts(df: DataFrame, by: dict[str, Column] | list[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group."""
    return df.groupBy(*_keyed(by)).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int | None, name: str) -> DataFrame:
    """The ``k`` groups with the most rows, largest first.

    Ties at the cut go to the smaller value with NULL last, so exactly ``min(k, groups)``
    rows come back. With ``k`` None every group is returned in that order. The global
    top-k runs as a per-task top-k followed by a merge of those few rows.
    """
    counted = group_counts(df, [column], name)
    ordered = counted.orderBy(F.col(name).desc(), F.col(column).asc_nulls_last())
    return ordered.limit(k) if k is not None else ordered


def top_per_group(df: DataFrame, by: dict[str, Column], column: str, k: int, name: str) -> DataFrame:
    """Per group, the values whose counts have a dense rank of at most ``k`` (ties kept).

    Returns the group keys, ``column``, ``name`` (the count) and ``rank``.
    """
    keys = _names(by)
    counted = df.groupBy(*_keyed(by), F.col(column)).agg(F.count(F.lit(1)).alias(name))
    rank = F.dense_rank().over(W.partitionBy(*keys).orderBy(F.col(name).desc()))
    return counted.withColumn("rank", rank).where(F.col("rank") <= k)


def share_of_total(df: DataFrame, column: str, base: DataFrame, scale: int, name: str) -> DataFrame:
    """Rows per value of ``column`` as a percentage of all rows of ``base``.

    ``base`` may be a different (for example unfiltered) table; its row count enters the plan
    as a scalar subquery.
    """
    base_rows = base.agg(F.count(F.lit(1))).scalar()
    return group_counts(df, [column], "_n").select(column, percent("_n", base_rows, scale).alias(name))


def share_within(
    df: DataFrame, by: dict[str, Column] | list[str], column: str, scale: int, count: str, name: str
) -> DataFrame:
    """Rows per (group, value) and their percentage of the group's rows."""
    keys = _names(by)
    counted = df.groupBy(*_keyed(by), F.col(column)).agg(F.count(F.lit(1)).alias(count))
    total = F.sum(count).over(W.partitionBy(*keys))
    return counted.withColumn(name, percent(F.col(count), total, scale))


def rate_by(
    df: DataFrame,
    by: dict[str, Column] | list[str],
    condition: Column,
    total: str,
    hits: str,
    misses: str | None = None,
) -> DataFrame:
    """Per group: all rows (``total``), rows meeting ``condition`` (``hits``) and optionally
    rows not meeting it (``misses``)."""
    met = F.coalesce(condition, F.lit(False))
    aggs = [F.count(F.lit(1)).alias(total), F.count_if(met).alias(hits)]
    if misses:
        aggs.append(F.count_if(~met).alias(misses))
    return df.groupBy(*_keyed(by)).agg(*aggs)


def crosstab(df: DataFrame, by: dict[str, Column] | list[str], column: str, values: list[tuple[str, str]]) -> DataFrame:
    """Per group, one count column per (output name, value): rows whose ``column`` equals it.

    Filtered counts give 0 for an empty cell.
    """
    return df.groupBy(*_keyed(by)).agg(
        *[F.count_if(F.coalesce(col(column) == F.lit(v), F.lit(False))).alias(n) for n, v in values]
    )
