"""Keep the raw table and the working dataset current while exports are delivered.

A delivery replaces the reports that it holds a newer version of, and only changed reports are written
again. The repaired table and the working dataset follow: they are renewed for the reports that changed, for
reports whose missing zip now has another donor, and for those whose missing clearance date now has another
median. Donors come from the counts of zips per address, which each delivery's changes keep up to date
without reading old reports.

Every table says which update of the raw table it follows. If a run stopped between two of them, the next
one sees the difference and builds the later table anew, so the outcome is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.fill import donors_from_counts, fill_from_donors, value_counts
from blotter.operators.joins import DEFAULT_POLICY, JoinPolicy
from blotter.operators.long_series import with_position
from blotter.plans.cleansing import MEDIAN_KEYS, cleanse, clearance_medians, median_key_columns, table_version
from blotter.plans.ingest import spread_files
from blotter.schema import CLEAN_COLUMNS, INCIDENTS_TABLE, RAW_COLUMNS, RAW_SCHEMA
from blotter.session import store_table, table_folder
from blotter.sources.by_report import LEAST_BUCKETS, NUMBER, ROWS_PER_BUCKET, ReportTable, month_of
from blotter.sources.export_csv import parse_export
from blotter.sources.tables import exists, read_current, read_export_files, read_incidents, replace_table, table_path

#: The file that a stored row comes from; NULL for rows of the first table.
SOURCE = ["exported_at", "file_name"]
STORED_SCHEMA = T.StructType(
    [*RAW_SCHEMA, T.StructField("exported_at", T.TimestampNTZType()), T.StructField("file_name", T.StringType())]
)
CLEAN_SCHEMA = T.StructType(
    [RAW_SCHEMA[c] if c in RAW_COLUMNS else T.StructField(c, T.StringType()) for c in CLEAN_COLUMNS]
)


class IncidentStore:
    """The stored tables under ``root``: ``raw``, ``repaired``, ``clean``, zip counts and lines set aside."""

    def __init__(self, spark: SparkSession, root: str, policy: JoinPolicy = DEFAULT_POLICY):
        self.spark, self.root, self.policy = spark, root, policy
        self.raw = ReportTable(spark, f"{root}/raw", STORED_SCHEMA)
        self.repaired = ReportTable(spark, f"{root}/repaired", RAW_SCHEMA)
        self.clean = ReportTable(spark, f"{root}/clean", CLEAN_SCHEMA)

    def begin(self, rows: DataFrame) -> None:
        """Store the first raw table, unless there is one already."""
        if not self.raw.number():
            months = {r.month: r["count"] for r in rows.groupBy(month_of("report_date").alias("month")).count().collect()}
            buckets = max(LEAST_BUCKETS, -(-sum(months.values()) // ROWS_PER_BUCKET))
            rows = rows.select("*", *(F.lit(None).cast(STORED_SCHEMA[c].dataType).alias(c) for c in SOURCE))
            self.raw.replace(rows.repartition(buckets, NUMBER), buckets, months=months)

    def deliver(self, files: DataFrame) -> list[str]:
        """Merge export files into the raw table and return the months that changed.

        A report takes all rows of the newest file that holds its number, by time and then by name. Files
        already merged may come again or late; they never replace newer rows. Lines without a number are
        set aside in the table ``unnumbered``.
        """
        self.begin(self.spark.createDataFrame([], RAW_SCHEMA))
        number = F.col(NUMBER)
        updates = store_table(parse_export(spread_files(files), carried=SOURCE), "delivery")
        self._set_aside(updates.where(number.isNull()), files)
        source = F.struct(*SOURCE)
        newest = updates.where(number.isNotNull()).groupBy(number).agg(F.max(source).alias("_newest"))
        merged = self.raw.read().where(F.col("file_name").isNotNull()).select(NUMBER, source.alias("_source"))
        newer = merged.join(newest, NUMBER).where(F.col("_source") > F.col("_newest"))
        newest = store_table(newest.join(newer.select(NUMBER), NUMBER, "left_anti"), "newest-files")
        added = updates.join(newest, NUMBER).where(source == F.col("_newest")).select(*STORED_SCHEMA.names)
        added = store_table(added.repartition(self.raw.buckets(), NUMBER), "changed-reports")
        replaced = self.raw.read(newest)

        def traces(rows: DataFrame, sign: int) -> DataFrame:
            row = F.xxhash64(*STORED_SCHEMA.names).cast("decimal(38,0)")
            return rows.select(month_of("report_date").alias("month"), "address", "zip_code", row.alias("_row"), F.lit(sign).alias("_sign"))

        changes = traces(added, 1).unionByName(traces(replaced.where(number.isNotNull()), -1))
        changes = store_table(changes, "changes")
        per_month = changes.groupBy("month").agg(F.sum("_sign").alias("rows"), F.sum(F.col("_row") * F.col("_sign")).alias("content"))
        months = {r.month: r.rows for r in per_month.where("rows != 0 OR content != 0").collect()}
        if months:
            before, counts, medians = self.raw.number(), self._zip_counts(), self._medians()
            unnumbered = self.raw.read().where(number.isNull())
            self.raw.update(added.unionByName(unnumbered), newest, months=months)
            self._follow(before, counts, medians, changes, newest)
        return sorted(months)

    def _set_aside(self, lines: DataFrame, files: DataFrame) -> None:
        path = f"{self.root}/unnumbered"
        if exists(self.spark, f"{path}/history"):
            lines = read_current(self.spark, path).join(files.select(*SOURCE), SOURCE, "left_anti").unionByName(lines)
        replace_table(lines, path)

    def _derived(self, name: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``derive`` makes of the raw table as it stands, stored once."""
        path = f"{self.root}/{name}/{self.raw.number()}"
        if exists(self.spark, f"{path}/history"):
            return read_current(self.spark, path)
        return replace_table(derive(self.raw.read()), path)

    def _zip_counts(self) -> DataFrame:
        """Rows per address and zip."""
        return self._derived("zip_counts", lambda rows: value_counts(rows, "address", "zip_code"))

    def _medians(self) -> DataFrame:
        """Median clearance dates by report month and offense code."""
        return self._derived("medians", clearance_medians)

    def _follow(self, before: int, counts: DataFrame, medians: DataFrame, changes: DataFrame, changed: DataFrame) -> None:
        """Renew what depends on the raw table after one update of it."""
        change = changes.where("address IS NOT NULL").groupBy("address", "zip_code").agg(F.sum("_sign").alias("_n"))
        new = counts.unionByName(change).groupBy("address", "zip_code").agg(F.sum("_n").alias("_n")).where("_n > 0")
        new = replace_table(new, f"{self.root}/zip_counts/{self.raw.number()}")
        if self.clean.basis() == before:
            donors = [donors_from_counts(c.join(change, "address", "left_semi"), "address", "zip_code") for c in (counts, new)]
            other = donors[0].select("address", F.col("donor").alias("_old")).join(donors[1], "address", "full")
            other = other.where(~F.col("_old").eqNullSafe(F.col("donor"))).select("address")
            waiting = self.raw.read().where("zip_code IS NULL").join(other, "address", "left_semi")
            # Groups with a NULL key never give their median to a report.
            old = medians.select(*MEDIAN_KEYS, F.col("median_clearance_date").alias("_old"))
            moved = self._medians().join(old, MEDIAN_KEYS, "left").where(~F.col("_old").eqNullSafe(F.col("median_clearance_date")))
            undated = self.raw.read().where("clearance_status IS NOT NULL AND clearance_date IS NULL")
            undated = undated.select(NUMBER, *(c.alias(k) for c, k in zip(median_key_columns(), MEDIAN_KEYS, strict=True)))
            undated = undated.join(moved, MEDIAN_KEYS, "left_semi")
            reports = changed.select(NUMBER).union(waiting.select(NUMBER)).union(undated.select(NUMBER))
            self.refresh(store_table(reports.where(F.col(NUMBER).isNotNull()).distinct(), "reports-to-renew"))

    def refresh(self, reports: DataFrame | None = None) -> DataFrame:
        """Renew the repaired table and the working dataset, for ``reports`` or as far as they are behind."""
        now = self.raw.number()
        if self.clean.basis() != now:
            donors = donors_from_counts(self._zip_counts(), "address", "zip_code")

            def renew(table: ReportTable, rows: DataFrame) -> None:
                if reports is None:
                    table.replace(rows, self.raw.buckets(), now)
                else:
                    table.update(rows, reports, now)

            rows = self.raw.read(reports).select(*RAW_COLUMNS)
            renew(self.repaired, fill_from_donors(rows, donors, "address", "zip_code", self.policy))
            renew(self.clean, cleanse(self.repaired.read(reports), self.policy, medians=self._medians()))
        return self.clean.read()


def open_store(spark: SparkSession, folder: str) -> IncidentStore:
    """The store that began with the raw table of ``folder``; a replaced raw table begins a new one."""
    files, content = table_version(spark, table_path(folder, INCIDENTS_TABLE))
    store = IncidentStore(spark, table_folder(spark, folder, f"incidents/{files}-{abs(int(content or 0)):x}"))
    store.begin(read_incidents(spark, folder))
    return store


def split_deliveries(files: DataFrame, count: int) -> list[DataFrame]:
    """Export files in ``count`` deliveries of equally many files, oldest first."""
    order = with_position(files.select(*SOURCE), SOURCE, "_position")
    number = F.floor(F.col("_position") * count / F.greatest(F.lit(files.count()), F.lit(1)))
    order = store_table(order.select(*SOURCE, number.alias("_delivery")), "deliveries")
    return [files.join(order.where(F.col("_delivery") == i).drop("_delivery"), SOURCE, "left_semi") for i in range(count)]


# Named jobs over a data folder.


def merge_export_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw table after the export files of ``folder`` are merged into it.

    The first run starts from the folder's raw table, later ones from what the last one left.
    """
    store = open_store(spark, folder)
    store.deliver(read_export_files(spark, folder))
    return store.raw.read().select(*RAW_COLUMNS)


def refresh_cleansed_dataset(spark: SparkSession, folder: str, deliveries: int = 3) -> DataFrame:
    """The working dataset, kept up to date while the export files of ``folder`` arrive in several deliveries."""
    store = open_store(spark, folder)
    for files in split_deliveries(read_export_files(spark, folder), deliveries):
        store.deliver(files)
        store.refresh()
    return store.refresh()


def stored_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as the last delivery left it, for jobs that follow the deliveries."""
    return open_store(spark, folder).raw.read().select(*RAW_COLUMNS)
