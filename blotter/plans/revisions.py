"""The history of reports that are corrected after they were published.

``report_revisions`` has a row for each version of a report each time it was loaded. A version counts from
its first load. The history says when each version was the current one, so any figure can be worked out as
it stood on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.expressions import percent
from blotter.schema import NOT_CLEARED_CODE, RAW_COLUMNS
from blotter.session import table_folder
from blotter.sources.tables import exists, read_current, read_table, replace_table

REVISIONS_TABLE = "report_revisions"


def first_loads(loads: DataFrame) -> DataFrame:
    """Each version once, as it was first loaded; of different rows loaded at that time, the smallest."""
    first = F.min(F.struct("loaded_at", F.struct(*RAW_COLUMNS).alias("report")))
    versions = loads.groupBy(F.col("incident_number").alias("_number"), "revision").agg(first.alias("_first"))
    return versions.select("_first.report.*", "revision", "_first.loaded_at")


def version_periods(versions: DataFrame) -> DataFrame:
    """The versions that were ever current, each with its period; ``valid_to`` is NULL for the present one.

    A version that came after a higher one, or together with it, was never current.
    """
    report = Window.partitionBy("incident_number")
    earlier = report.orderBy("loaded_at", F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    highest = F.max("revision").over(earlier)
    current = versions.withColumn("_highest", highest).where(F.col("_highest").isNull() | (F.col("revision") > F.col("_highest")))
    until = F.lead("loaded_at").over(report.orderBy("loaded_at"))
    return current.select(*RAW_COLUMNS, "revision", F.col("loaded_at").alias("valid_from"), until.alias("valid_to"))


def extend_versions(spark: SparkSession, loads: DataFrame, path: str) -> DataFrame:
    """Add new loads to the versions stored at ``path``, reading only loads as late as the last stored one."""
    if exists(spark, f"{path}/history"):
        stored = read_current(spark, path)
        last = stored.agg(F.max("loaded_at")).first()[0]
        if last is not None:
            loads = loads.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
        loads = stored.unionByName(loads.select(*stored.columns))
    return replace_table(first_loads(loads), path)


def published_ratio(history: DataFrame, last_year: int) -> DataFrame:
    """Cleared share per report year as it stood at the end of each year up to ``last_year``."""
    until = F.coalesce(F.year("valid_to") - 1, F.lit(last_year))
    stood = history.where(F.year("valid_from") <= until).select(
        F.year("report_date").alias("report_year"),
        F.explode(F.sequence(F.year("valid_from"), until)).alias("as_of_year"),
        (F.col("clearance_status").isNotNull() & (F.col("clearance_status") != NOT_CLEARED_CODE)).alias("cleared"),
    )
    counts = stood.groupBy("report_year", "as_of_year").agg(
        F.count(F.lit(1)).alias("total_reported"), F.count_if("cleared").alias("total_cleared")
    )
    return counts.withColumn("cleared_report_ratio", percent("total_cleared", "total_reported", 2))


def field_corrections(history: DataFrame) -> DataFrame:
    """Per report column: how often a correction changed, filled or emptied it, and how late."""
    fields = [c for c in RAW_COLUMNS if c != "incident_number"]
    report = Window.partitionBy("incident_number").orderBy("valid_from")
    days = F.datediff(F.col("valid_from").cast("date"), F.first("valid_from").over(report).cast("date"))
    steps = history.select("*", F.lag(F.struct(*fields)).over(report).alias("_before"), days.alias("_days"))
    steps = steps.where(F.col("_before").isNotNull())

    def kind(name: str):
        old, new = F.col(f"_before.{name}"), F.col(name)
        return F.when(old.isNull() & new.isNotNull(), "filled").when(old.isNotNull() & new.isNull(), "emptied").when(old != new, "changed")

    found = F.filter(F.array(*(F.struct(F.lit(n).alias("column_name"), kind(n).alias("kind")) for n in fields)), lambda c: c["kind"].isNotNull())
    changes = steps.select("incident_number", "_days", F.explode(found).alias("_c")).select("incident_number", "_days", "_c.*")
    per_field = changes.groupBy("column_name").agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("changed", "filled", "emptied")),
        F.count_distinct("incident_number").alias("reports"),
        F.percentile("_days", F.lit(0.5)).alias("median_days"),
    )
    names = F.explode(F.array(*map(F.lit, fields))).alias("column_name")
    whole = steps.agg(F.count(F.lit(1)).alias("corrections")).select(names, "corrections")
    counted = whole.join(per_field, "column_name", "left").fillna(0, ["changed", "filled", "emptied", "reports"])
    return counted.select("column_name", "corrections", "changed", "filled", "emptied", "reports", "median_days")


# Named jobs over a data folder.


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each report with its period; the versions are stored, and new loads extend them."""
    loads = read_table(spark, folder, REVISIONS_TABLE)
    return version_periods(extend_versions(spark, loads, table_folder(spark, folder, "report_versions")))


def published_clearance_ratio(spark: SparkSession, folder: str) -> DataFrame:
    last = read_table(spark, folder, REVISIONS_TABLE).agg(F.year(F.max("loaded_at"))).first()[0]
    return published_ratio(report_history(spark, folder), last or 0)


def corrected_fields(spark: SparkSession, folder: str) -> DataFrame:
    return field_corrections(report_history(spark, folder))


# Reference SQL (DuckDB) over ``report_revisions``.

_COLUMNS = ", ".join(RAW_COLUMNS)
REPORT_HISTORY_SQL = f"""
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY incident_number, revision
                                 ORDER BY loaded_at, {", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLUMNS)}) AS place
    FROM report_revisions
), versions AS (SELECT * FROM loads WHERE place = 1
), current AS (
    SELECT * FROM versions v WHERE NOT EXISTS (
        SELECT 1 FROM versions w WHERE w.incident_number = v.incident_number AND w.revision > v.revision
                                   AND w.loaded_at <= v.loaded_at)
), history AS (
    SELECT {_COLUMNS}, revision, loaded_at AS valid_from,
           min(loaded_at) OVER (PARTITION BY incident_number ORDER BY revision ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS valid_to
    FROM current)
SELECT * FROM history"""

PUBLISHED_CLEARANCE_RATIO_SQL = (
    REPORT_HISTORY_SQL.removesuffix("\nSELECT * FROM history")
    + """
, years AS (SELECT unnest(range(min(year(loaded_at)), max(year(loaded_at)) + 1)) AS y FROM report_revisions)
, counts AS (
    SELECT CAST(year(report_date) AS INTEGER) AS report_year, CAST(y AS INTEGER) AS as_of_year, count(*) AS total_reported,
           count(*) FILTER (clearance_status <> 'N') AS total_cleared
    FROM history JOIN years ON valid_from < make_date(y + 1, 1, 1) AND (valid_to IS NULL OR valid_to >= make_date(y + 1, 1, 1))
    GROUP BY ALL)
SELECT *, (2 * 10000 * total_cleared + total_reported) // (2 * total_reported) / 100 AS cleared_report_ratio FROM counts"""
)
