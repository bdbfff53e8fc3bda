"""Distribution summaries of a whole-number measure per group (days to clear, days to
report): extremes, means, deviation, exact quantiles and outlier fences.

Exact quantiles use Spark's percentile aggregates, whose buffers are frequency maps of
distinct values; they merge across tasks, so a group with a large share of the rows is
summarised from many tasks' partial maps rather than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import col, mean_of, rounded_ratio


def discrete_median(value: str | Column) -> Column:
    """The discrete median: the lower middle value for an even count."""
    name = value if isinstance(value, str) else None
    if name is None:
        raise TypeError("discrete_median takes a column name")
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")


def duration_stats(df: DataFrame, by: dict[str, Column] | list[str], value: str) -> DataFrame:
    """Per group: ``min_days``, ``max_days``, ``avg_days`` (mean) and ``median_days``
    (discrete median) of the non-NULL values of ``value``."""
    keys = [e.alias(n) for n, e in by.items()] if isinstance(by, dict) else [F.col(n) for n in by]
    return df.groupBy(*keys).agg(
        F.min(value).cast("int").alias("min_days"),
        F.max(value).cast("int").alias("max_days"),
        mean_of(value).alias("avg_days"),
        discrete_median(value).cast("int").alias("median_days"),
    )


def spread_summary(
    df: DataFrame,
    by: dict[str, Column] | list[str],
    value: str,
    round_mean: bool,
    count: str = "offense_count",
) -> DataFrame:
    """Per group: row count (NULL values included), extremes, mean, population deviation
    (2 decimals), interpolated quartiles, interquartile range and 1.5 x IQR outlier fences
    (``q1`` lower, ``q3`` upper). ``round_mean`` rounds the mean to 2 decimals."""
    keys = [e.alias(n) for n, e in by.items()] if isinstance(by, dict) else [F.col(n) for n in by]
    v = col(value)
    mean = rounded_ratio(F.sum(v), F.count(v), 2) if round_mean else mean_of(v)
    summary = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count),
        F.max(v).cast("int").alias("max_days"),
        F.min(v).cast("int").alias("min_days"),
        mean.alias("avg_days"),
        F.round(F.stddev_pop(v), 2).alias("std_days"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
    )
    q25, q50, q75 = (F.col("_q")[i] for i in range(3))
    iqr = q75 - q25
    return summary.select(
        *[c for c in summary.columns if c != "_q"],
        q25.alias("q25_days"),
        q50.alias("q50_days"),
        q75.alias("q75_days"),
        iqr.alias("iqr"),
        (q25 - iqr * 1.5).alias("q1"),
        (q75 + iqr * 1.5).alias("q3"),
    )


def quantile_summary(
    df: DataFrame, by: dict[str, Column] | list[str], value: str, quantiles: dict[str, float], count: str
) -> DataFrame:
    """Per group: row count, extremes, mean and the named interpolated quantiles."""
    keys = [e.alias(n) for n, e in by.items()] if isinstance(by, dict) else [F.col(n) for n in by]
    v = col(value)
    summary = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count),
        F.min(v).cast("int").alias("min_days"),
        F.max(v).cast("int").alias("max_days"),
        mean_of(v).alias("avg_days"),
        F.percentile(v, list(quantiles.values())).alias("_q"),
    )
    return summary.select(
        *[c for c in summary.columns if c != "_q"],
        *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)],
    )


def approx_quartiles(
    df: DataFrame, by: dict[str, Column] | list[str], value: str, count: str, accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact row count and approximate quartiles (values of the data).

    ``percentile_approx`` keeps a bounded quantile sketch per group and task; the rank error
    of each returned value is at most ``count / accuracy``.
    """
    keys = [e.alias(n) for n, e in by.items()] if isinstance(by, dict) else [F.col(n) for n in by]
    v = col(value)
    summary = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return summary.select(
        *[c for c in summary.columns if c != "_q"],
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25_days", "q50_days", "q75_days"])],
    )
