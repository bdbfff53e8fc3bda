"""Approximate versions of the heavier profiles and analyses, for very large tables.

Each keeps a fixed-size sketch per group and task (HyperLogLog++ registers, quantile
summaries, frequent-items counters), so memory and shuffle volume stay bounded however many
rows a column or group holds, and each states its error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import date_from_day_number, day_number
from blotter.operators import profile, sketches, spread
from blotter.plans.analysis import TOP_K, cleared_durations, major_class_rows
from blotter.plans.cleansing import MEDIAN_KEYS, median_key_columns, clean_incidents
from blotter.schema import CATEGORICAL_COLUMNS
from blotter.sources.tables import read_incidents

# Relative standard error of the distinct-count sketches (2 %: 4096 registers per column and
# task, a few kilobytes each).
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size, here 0.1 %,
# a tenth of the 1 % rank error the imputation and duration summaries tolerate. Higher
# accuracy only enlarges the per-group buffers, which multiply by the number of groups.
QUANTILE_ACCURACY = 1_000
# Heavy-hitter error as a fraction of all rows.
HEAVY_HITTER_ERROR = 0.001


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of the ten categorical raw columns."""
    return profile.approx_distinct_counts(read_incidents(spark, folder), CATEGORICAL_COLUMNS, DISTINCT_RSD)


def duration_quartiles_by_ucr(clean: DataFrame) -> DataFrame:
    """Exact count and approximate quartiles of days to clear per major offense class."""
    return spread.approx_quartiles(
        cleared_durations(major_class_rows(clean)), ["category_description"], "duration_days", "offense_count",
        QUANTILE_ACCURACY,
    )


def approx_duration_quartiles_by_ucr(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quartiles_by_ucr(clean_incidents(spark, folder))


def top_offenses_estimate(clean: DataFrame) -> DataFrame:
    """The 25 offense descriptions with the largest estimated counts."""
    return sketches.heavy_hitters(
        clean, "highest_offense_description", TOP_K, HEAVY_HITTER_ERROR, "estimated_incidents"
    )


def approx_top_offenses(spark: SparkSession, folder: str) -> DataFrame:
    return top_offenses_estimate(clean_incidents(spark, folder))


def clearance_medians_estimate(backfilled: DataFrame) -> DataFrame:
    """Approximate median clearance date per (report year, report month, offense code)."""
    keyed = backfilled.select(
        *[c.alias(n) for c, n in zip(median_key_columns(), MEDIAN_KEYS)], day_number("clearance_date").alias("_day")
    )
    return keyed.groupBy(*MEDIAN_KEYS).agg(
        date_from_day_number(F.percentile_approx("_day", 0.5, QUANTILE_ACCURACY)).alias("median_clearance_date")
    )


def approx_group_median_clearance_date(spark: SparkSession, folder: str) -> DataFrame:
    medians = clearance_medians_estimate(read_incidents(spark, folder))
    return medians.select(
        F.col("report_year").cast("int"),
        F.col("report_month").cast("int"),
        F.col("highest_offense_code").cast("int"),
        "median_clearance_date",
    )
