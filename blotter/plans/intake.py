"""When reports come in, where they come from, and how the time to clear them moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.expressions import day_number
from blotter.operators.long_series import sliding_sum
from blotter.operators.selection import exact_leaders, exact_quantiles
from blotter.plans.analysis import TOP_K, cleared_durations, major_class_rows
from blotter.plans.cleansing import clean_incidents
from blotter.session import table_folder
from blotter.sources.tables import read_incidents, replace_table

SECOND = 1_000_000
#: Size of a stored quantile summary; its quartiles are off by less than 0.2 % of the ranks.
SUMMARY_SIZE = 2000


def peak_intake(raw: DataFrame) -> DataFrame:
    """The 60 minutes of each day in which most reports came in, and how many did.

    The hour begins with a report of the day and may run past midnight. Reports are counted per moment
    first. The series is cut by day, and a day's frames reach one hour into the next.
    """
    time = F.col("report_date_time")
    micros = F.expr("CAST(extract(SECOND FROM report_date_time) * 1000000 AS BIGINT)")
    seconds = day_number(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    at = seconds * SECOND + micros
    moments = raw.where(time.isNotNull()).groupBy(time).agg(F.count(F.lit(1)).alias("n")).withColumn("at", at)
    loads = sliding_sum(moments, "at", "n", 0, 3600 * SECOND - 1, "load", 86_400 * SECOND)
    best = F.min(F.struct((-F.col("load")).alias("rank"), time.alias("start")))
    return loads.groupBy(time.cast("date").alias("report_day")).agg(best.alias("best")).select(
        "report_day", F.col("best.start").alias("peak_start"), (-F.col("best.rank")).alias("peak_reports")
    )


def monthly_duration_summaries(clean: DataFrame) -> DataFrame:
    """Per major class and report month: how many days-to-clear there are, and a mergeable summary of them."""
    durations = major_class_rows(cleared_durations(clean)).where(F.col("duration_days").isNotNull())
    return durations.groupBy("category_description", F.trunc("report_date", "month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("cleared"),
        F.kll_sketch_agg_bigint(F.col("duration_days").cast("long"), SUMMARY_SIZE).alias("summary"),
    )


def moving_quartiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles of days to clear over this month and up to ``months - 1`` before it, from summaries alone."""
    order = Window.partitionBy("category_description").orderBy("report_month")
    placed = summaries.withColumn("_at", F.row_number().over(order))
    spread = placed.select("category_description", "cleared", "summary", F.explode(F.sequence("_at", F.col("_at") + months - 1)).alias("_at"))
    merged = spread.groupBy("category_description", "_at").agg(F.sum("cleared").alias("cleared"), F.kll_merge_agg_bigint("summary").alias("summary"))
    quartile = lambda p, name: F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).cast("int").alias(name)
    return placed.select("category_description", "_at", "report_month").join(merged, ["category_description", "_at"]).select(
        "category_description", "report_month", "cleared", quartile(0.25, "q25_days"), quartile(0.5, "q50_days"), quartile(0.75, "q75_days")
    )


def places(raw: DataFrame) -> DataFrame:
    """One row per address, its spellings joined, with its usual zip, districts and position.

    Case, extra white space and the order of crossing streets do not tell addresses apart. Each usual value
    is the most frequent one, the lowest of equals.
    """
    plain = F.btrim(F.regexp_replace(F.upper("address"), "[ \t\r\n]+", " "))
    sides = F.split(plain, " / ", -1)
    name = F.when(F.size(sides) == 2, F.array_join(F.array_sort(sides), " / ")).otherwise(plain)
    x, y, endless = F.col("x_coordinate"), F.col("y_coordinate"), F.lit(float("inf"))
    located = (F.abs(x) < endless) & (F.abs(y) < endless) & ((x != 0) | (y != 0))
    # Spellings and values are counted first, so a busy address never sends all its reports to one task.
    usual = ["zip_code", "council_district", "apd_sector", "apd_district"]
    return (
        raw.select(name.alias("_place"), "*")
        .where(F.col("_place") != "")
        .groupBy(F.col("_place").alias("address"))
        .agg(
            F.count_distinct(F.col("address")).alias("spellings"),
            F.count(F.lit(1)).alias("reports"),
            *(F.mode(c, True).alias(c) for c in usual),
            *(F.percentile(F.when(located, F.col(c)), F.lit(0.5)).alias(c) for c in ("x_coordinate", "y_coordinate")),
        )
    )


# Named jobs over a data folder.


def peak_intake_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return peak_intake(read_incidents(spark, folder))


def moving_duration_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """The moving quartiles; the summaries are stored, so other periods can be answered from them too."""
    summaries = monthly_duration_summaries(clean_incidents(spark, folder))
    return moving_quartiles(replace_table(summaries, table_folder(spark, folder, "duration_summaries")))


def address_directory(spark: SparkSession, folder: str) -> DataFrame:
    return places(read_incidents(spark, folder))


def report_delay_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of the seconds from occurrence to report, per offense text.

    Reports without an occurrence time are left out. Delays take nearly as many values as there are
    reports, so they are selected by narrowing ranges.
    """
    delay = _clock_seconds("report_date_time") - _clock_seconds("occurred_date_time")
    delays = read_incidents(spark, folder).select("highest_offense_description", delay.alias("delay"))
    quartiles = {"q25_seconds": 0.25, "q50_seconds": 0.5, "q75_seconds": 0.75}
    return exact_quantiles(delays, ["highest_offense_description"], "delay", quartiles, "reports")


def _clock_seconds(time: str) -> Column:
    """Whole seconds since 1970 by the wall clock, whatever the session's time zone."""
    day = day_number(F.col(time).cast("date")).cast("long")
    return day * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def busiest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 addresses with the most reports, found without grouping all addresses."""
    return exact_leaders(read_incidents(spark, folder), "address", TOP_K, "reports")


REPORT_DELAY_QUARTILES_SQL = """
SELECT highest_offense_description, count(*) AS reports,
       quantile_cont(delay, 0.25) AS q25_seconds,
       quantile_cont(delay, 0.5) AS q50_seconds,
       quantile_cont(delay, 0.75) AS q75_seconds
FROM (SELECT highest_offense_description, date_diff('second', occurred_date_time, report_date_time)::DOUBLE AS delay
      FROM incident_reports)
WHERE delay IS NOT NULL
GROUP BY highest_offense_description
"""

BUSIEST_ADDRESSES_SQL = """
SELECT address, count(*) AS reports
FROM incident_reports
WHERE address IS NOT NULL
GROUP BY address
ORDER BY reports DESC, address
LIMIT 25
"""
