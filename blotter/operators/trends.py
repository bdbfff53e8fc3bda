"""Time-series operators over period counts: change from the previous period, trailing
moving averages and weekday profiles.

Windows run over the aggregated series (one row per period, or per series and period), never
over raw rows. Periods without rows are skipped, not filled with zero: "previous" means the
nearest earlier period present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from blotter.functions.expressions import percent, rounded_ratio


def period_change(
    df: DataFrame,
    period: Column,
    period_name: str,
    count: str,
    change: str,
    series: list[str] | None = None,
    scale: int = 2,
) -> DataFrame:
    """Rows per period and the percent change from the previous period present.

    With ``series`` the previous period is taken within each series. The change is NULL
    for the first period.
    """
    series = series or []
    counted = df.groupBy(*series, period.alias(period_name)).agg(F.count(F.lit(1)).alias(count))
    prev = F.lag(count).over(W.partitionBy(*series).orderBy(period_name))
    return counted.withColumn("_prev", prev).select(
        *series, period_name, count, percent(F.col(count) - F.col("_prev"), F.col("_prev"), scale).alias(change)
    )


def moving_average(
    df: DataFrame,
    period: Column,
    period_name: str,
    count: str,
    average: str,
    width: int,
    series: list[str] | None = None,
    scale: int = 2,
) -> DataFrame:
    """Rows per period and the mean count over this period and up to ``width - 1`` before it.

    The frame counts period rows present (no gap filling); the first periods use shorter
    frames. The mean of whole counts is rounded half away from zero exactly.
    """
    series = series or []
    counted = df.groupBy(*series, period.alias(period_name)).agg(F.count(F.lit(1)).alias(count))
    frame = W.partitionBy(*series).orderBy(period_name).rowsBetween(-(width - 1), 0)
    return counted.select(
        *series,
        period_name,
        count,
        rounded_ratio(F.sum(count).over(frame), F.count(count).over(frame), scale).alias(average),
    )
