"""Repairing the raw incident table and building the cleansed working dataset.

Order of the steps:

1. zip backfill: each report without a zip takes the most frequent zip of other reports at
   exactly the same address (ties to the lowest zip); nothing else changes.
2. group medians: the interpolated median clearance date per report year, report month and
   offense code, over **all** backfilled rows (any status, including rows dropped next).
3. cleanse: drop rows without an occurrence time, give rows that have a status but no
   clearance date their group's median, upper-case the family-violence flag, decode the
   status into a reason and fill default category and location texts.

Every analysis reads the cleansed rows; :func:`clean_incidents` builds them and registers
them as the temporary view ``incidents_clean``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import clearance_reason
from blotter.operators.fill import fill_from_peers, group_median_date, impute_from_groups
from blotter.operators.joins import DEFAULT_POLICY, JoinPolicy
from blotter.schema import CLEAN_COLUMNS, INCIDENTS_TABLE, NO_CATEGORY, RAW_COLUMNS, UNKNOWN_LOCATION
from blotter.session import store_table, table_folder
from blotter.sources.bucketed import fill_within_buckets, store_by_key
from blotter.sources.tables import read_incidents, replace_table, table_path

CLEAN_VIEW = "incidents_clean"

MEDIAN_KEYS = ["report_year", "report_month", "highest_offense_code"]


def median_key_columns():
    return [F.year("report_date"), F.month("report_date"), F.col("highest_offense_code")]


def backfill_zips(raw: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Raw rows with missing zips filled from other reports at the same address."""
    return fill_from_peers(raw, "address", "zip_code", policy).select(*RAW_COLUMNS)


def clearance_medians(backfilled: DataFrame) -> DataFrame:
    """Median clearance date per (report year, report month, offense code), plus group size."""
    return group_median_date(
        backfilled, median_key_columns(), MEDIAN_KEYS, "clearance_date", "median_clearance_date"
    )


def cleanse(
    backfilled: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    dated: DataFrame | None = None,
    extra: Sequence[str] = (),
    medians: DataFrame | None = None,
) -> DataFrame:
    """The 16-column working dataset from backfilled raw rows (row order left open).

    ``dated`` holds the rows that medians come from. The raw table serves as well as the backfilled
    one, since medians use no zip, and saves their scan the backfill. ``medians`` are used instead if
    they are known already. ``extra`` names raw columns to keep beside the 16.
    """
    kept = backfilled.where(F.col("occurred_date_time").isNotNull())
    imputed = impute_from_groups(
        kept,
        clearance_medians(backfilled if dated is None else dated) if medians is None else medians,
        median_key_columns(),
        MEDIAN_KEYS,
        "clearance_date",
        "median_clearance_date",
        when=F.col("clearance_status").isNotNull(),
        policy=policy,
    )
    return imputed.select(
        "incident_number",
        "highest_offense_description",
        F.upper("family_violence").alias("family_violence"),
        "occurred_date",
        "occurred_date_time",
        "report_date",
        "report_date_time",
        "clearance_date",
        "clearance_status",
        clearance_reason("clearance_status").alias("clearance_reason"),
        "ucr_category",
        F.coalesce("category_description", F.lit(NO_CATEGORY)).alias("category_description"),
        F.coalesce("location_type", F.lit(UNKNOWN_LOCATION)).alias("location_type"),
        "zip_code",
        "latitude",
        "longitude",
        *extra,
    ).select(*CLEAN_COLUMNS, *extra)


def publish_clean(clean: DataFrame, path: str | None = None) -> DataFrame:
    """Publish the working dataset as the view every analysis reads.

    With ``path`` the rows are first written there as a Parquet table (replacing it) and the
    view reads that table, so later analyses never recompute the repair steps.
    """
    if path is not None:
        clean = replace_table(clean, path)
    clean.createOrReplaceTempView(CLEAN_VIEW)
    return clean.sparkSession.table(CLEAN_VIEW)


# Working datasets already published in this application, keyed by the version of the raw
# table they were built from.
_PUBLISHED: dict[tuple, DataFrame] = {}


def table_version(spark: SparkSession, path: str) -> tuple:
    """Identify the stored version of a file-based table: its files, sizes and change times.

    Executors reduce the listing to a count and a sum of hashes. No file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("path"), F.sum(file)).first())


def clean_incidents(spark: SparkSession, folder: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The cleansed working dataset of ``folder``'s raw table, published as ``incidents_clean``.

    The dataset is built once per version of the raw table and stored as a Parquet table in
    the session's shared checkpoint folder (cached when the session names none); later
    analyses in the same application read only the columns they need from it instead of
    repeating the repair steps. A changed raw table gets a fresh build.
    """
    raw = read_incidents(spark, folder)
    version = table_version(spark, table_path(folder, INCIDENTS_TABLE))
    key = (spark.sparkContext.applicationId, version, policy)
    published = _PUBLISHED.get(key)
    if published is None:
        published = store_table(cleanse(backfill_zips(raw, policy), policy, raw), "incidents_clean")
        _PUBLISHED[key] = published
    return publish_clean(published)


def forget_published() -> None:
    """Drop the working datasets kept for reuse (releasing any cached copies)."""
    for df in _PUBLISHED.values():
        df.unpersist()
    _PUBLISHED.clear()


# Named jobs over a data folder.


def zip_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row, with missing zips filled from the address's most frequent zip.

    The rows are stored as the repaired table's new version and read back.
    """
    repaired = backfill_zips(read_incidents(spark, folder))
    return replace_table(repaired, table_folder(spark, folder, "repaired_incidents"))


def zip_backfill_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`zip_backfill`, from a copy of the raw table stored in buckets of addresses.

    For tables with too many addresses to broadcast their zips: the repair itself then shuffles no report.
    """
    stored, buckets = store_by_key(read_incidents(spark, folder), "address", "incident_number")
    return fill_within_buckets(stored, "address", "zip_code", buckets)


def group_median_clearance_date(spark: SparkSession, folder: str) -> DataFrame:
    """Median clearance date per report year, report month and offense code."""
    # The zip backfill changes nothing that medians are made of.
    medians = clearance_medians(read_incidents(spark, folder))
    return medians.select(
        F.col("report_year").cast("int"),
        F.col("report_month").cast("int"),
        F.col("highest_offense_code").cast("int"),
        "median_clearance_date",
    )


def cleansed_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The cleansed working dataset, ordered by report date."""
    return clean_incidents(spark, folder).orderBy("report_date", "report_date_time", "incident_number")


# Reference SQL (DuckDB) over the raw table ``incident_reports``. ``CLEAN_CTES`` defines
# ``backfilled``, ``medians`` and ``clean``; queries over clean rows append to it.

BACKFILL_CTES = """
WITH zip_counts AS (
    SELECT address, zip_code, count(*) AS n
    FROM incident_reports
    WHERE address IS NOT NULL AND zip_code IS NOT NULL
    GROUP BY address, zip_code
), donors AS (
    SELECT address, zip_code AS donor
    FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY n DESC, zip_code ASC) AS rn
          FROM zip_counts)
    WHERE rn = 1
), backfilled AS (
    SELECT r.* REPLACE (coalesce(r.zip_code, d.donor) AS zip_code)
    FROM incident_reports r LEFT JOIN donors d ON r.address = d.address
)"""

MEDIANS_CTE = """, medians AS (
    SELECT CAST(year(report_date) AS INTEGER) AS report_year,
           CAST(month(report_date) AS INTEGER) AS report_month,
           highest_offense_code,
           CAST(DATE '1970-01-01' + CAST(floor(quantile_cont(
               CAST(date_diff('day', DATE '1970-01-01', clearance_date) AS DOUBLE), 0.5)) AS INTEGER) AS DATE)
               AS median_clearance_date
    FROM backfilled
    GROUP BY ALL
)"""

CLEAN_CTES = (
    BACKFILL_CTES
    + MEDIANS_CTE
    + """, clean AS (
    SELECT b.incident_number,
           b.highest_offense_description,
           upper(b.family_violence) AS family_violence,
           b.occurred_date,
           b.occurred_date_time,
           b.report_date,
           b.report_date_time,
           CASE WHEN b.clearance_status IS NOT NULL AND b.clearance_date IS NULL
                THEN m.median_clearance_date ELSE b.clearance_date END AS clearance_date,
           b.clearance_status,
           CASE b.clearance_status WHEN 'C' THEN 'Cleared by Arrest'
                WHEN 'O' THEN 'Cleared by Exception'
                WHEN 'N' THEN 'Not Cleared' ELSE 'Unknown Status' END AS clearance_reason,
           b.ucr_category,
           coalesce(b.category_description, 'No description') AS category_description,
           coalesce(b.location_type, 'OTHER / UNKNOWN') AS location_type,
           b.zip_code,
           b.latitude,
           b.longitude
    FROM backfilled b LEFT JOIN medians m
      ON year(b.report_date) = m.report_year
     AND month(b.report_date) = m.report_month
     AND b.highest_offense_code = m.highest_offense_code
    WHERE b.occurred_date_time IS NOT NULL
)"""
)

ZIP_BACKFILL_SQL = BACKFILL_CTES + "\nSELECT * FROM backfilled"

GROUP_MEDIAN_CLEARANCE_DATE_SQL = BACKFILL_CTES + MEDIANS_CTE + "\nSELECT * FROM medians"

CLEANSED_INCIDENTS_SQL = CLEAN_CTES + "\nSELECT * FROM clean ORDER BY report_date"
