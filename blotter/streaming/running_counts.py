"""Counts kept up to date over the raw incident table read as a stream.

New Parquet files of raw reports arrive over time and rows can be months late, so no
watermark is set and no row is ever dropped. Every count is keyed by a calendar period
(month, year, hour) or a period and an offense, so the state stays small however many rows
arrive. Each micro-batch writes the complete, current result to its own folder
(``batch=<id>``); rerunning a batch after a failure rewrites that folder, and readers take
the newest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.expressions import is_cleared, month_start, percent
from blotter.schema import RAW_SCHEMA
from blotter.session import work_folder
from blotter.sources.tables import stream_source


def read_incident_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Raw incident rows from Parquet files arriving under ``source`` (optionally only
    files whose names match ``file_pattern``)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def _with_occurrence(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("occurred_date_time").isNotNull())


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Rows with an occurrence time per calendar month of report."""
    return (
        _with_occurrence(rows)
        .groupBy(month_start("report_date").alias("report_month"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def yearly_clearance(rows: DataFrame) -> DataFrame:
    """Reported and cleared rows (with an occurrence time) per report year."""
    return (
        _with_occurrence(rows)
        .groupBy(F.year("report_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_reported"), F.count_if(is_cleared()).alias("total_cleared"))
    )


def hour_counts(rows: DataFrame) -> DataFrame:
    """Rows per hour of occurrence."""
    return (
        _with_occurrence(rows)
        .groupBy(F.hour("occurred_date_time").alias("occ_hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def offense_year_counts(rows: DataFrame) -> DataFrame:
    """Rows with an occurrence time per report year and offense description."""
    return (
        _with_occurrence(rows)
        .groupBy(F.year("report_date").alias("year"), F.col("highest_offense_description"))
        .agg(F.count(F.lit(1)).alias("total"))
    )


def start_running_counts(
    rows: DataFrame,
    counts: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``counts(rows)`` current, writing each batch's complete result under ``output``."""

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (
        counts(rows).writeStream.outputMode("complete").foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result written by :func:`start_running_counts`."""
    snapshots = spark.read.parquet(output)
    newest = snapshots.agg(F.max("batch")).scalar()
    return snapshots.where(F.col("batch") == newest).drop("batch")


def run_to_completion(
    spark: SparkSession, table: str, counts: Callable[[DataFrame], DataFrame], purpose: str
) -> DataFrame:
    """Process every file of the stored raw ``table`` once and return the resulting counts."""
    root = work_folder(spark, purpose)
    source, pattern = stream_source(spark, table)
    rows = read_incident_stream(spark, source, file_pattern=pattern)
    query = start_running_counts(rows, counts, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_snapshot(spark, f"{root}/out")


def with_cleared_ratio(counts: DataFrame) -> DataFrame:
    """Add the cleared percentage (2 decimals) to yearly clearance counts."""
    return counts.select(
        F.col("year").cast("int"),
        "total_reported",
        "total_cleared",
        percent("total_cleared", "total_reported", 2).alias("cleared_report_ratio"),
    )


def _typed(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


def stream_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    return run_to_completion(spark, table, monthly_counts, "stream_monthly_counts")


def stream_yearly_clearance(spark: SparkSession, table: str) -> DataFrame:
    return with_cleared_ratio(run_to_completion(spark, table, yearly_clearance, "stream_yearly_clearance"))


def stream_hour_distribution(spark: SparkSession, table: str) -> DataFrame:
    return _typed(run_to_completion(spark, table, hour_counts, "stream_hour_distribution"), {"occ_hour": "int"})


def stream_offense_year_counts(spark: SparkSession, table: str) -> DataFrame:
    return _typed(run_to_completion(spark, table, offense_year_counts, "stream_offense_year_counts"), {"year": "int"})


# Reference SQL (DuckDB): the final counts equal these batch queries over the whole table.

STREAM_MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, count(*) AS incident_count
FROM incident_reports WHERE occurred_date_time IS NOT NULL GROUP BY 1"""

STREAM_YEARLY_CLEARANCE_SQL = """
WITH rates AS (
    SELECT CAST(year(report_date) AS INTEGER) AS year, count(*) AS total_reported,
           count(*) FILTER (WHERE coalesce(clearance_status, 'N') <> 'N') AS total_cleared
    FROM incident_reports WHERE occurred_date_time IS NOT NULL GROUP BY 1)
SELECT year, total_reported, total_cleared,
       CAST(sign(total_cleared) * ((20000 * abs(total_cleared) + total_reported) // (2 * total_reported)) AS DOUBLE)
           / 100 AS cleared_report_ratio
FROM rates"""

STREAM_HOUR_DISTRIBUTION_SQL = """
SELECT CAST(hour(occurred_date_time) AS INTEGER) AS occ_hour, count(*) AS count
FROM incident_reports WHERE occurred_date_time IS NOT NULL GROUP BY 1"""

STREAM_OFFENSE_YEAR_COUNTS_SQL = """
SELECT CAST(year(report_date) AS INTEGER) AS year, highest_offense_description, count(*) AS total
FROM incident_reports WHERE occurred_date_time IS NOT NULL GROUP BY 1, 2"""
