"""Stored tables that are updated report by report.

The first update stores the whole table in buckets of the report number. A later one stores, in the same
buckets, all rows of the reports changed since then, with a list of their numbers. Readers take these in
place of the reports' first rows. As the buckets agree, no stored row moves for that, and an update writes
as much as has changed, not the whole table.

Every update has a folder of its own and is listed once it is complete: a reader sees all of it or nothing,
and an update that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.bucketed import open_buckets, store_buckets
from blotter.sources.tables import exists

NUMBER = "incident_number"
KEYS = T.StructType([T.StructField(NUMBER, T.LongType())])
UPDATES = "number long, version string, first string, buckets int, basis long, months map<string, long>"

#: Rows of one bucket, which a task sorts in memory, and the least number of buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 500_000, 8


def month_of(date: str | Column) -> Column:
    """A date's month as ``2024-03``, or ``none`` for a missing date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def _marked(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """``rows`` with ``_listed``, which is true for the numbers in ``reports`` and for rows without a number."""
    listed = reports.select(NUMBER, F.lit(True).alias("_found")).hint("shuffle_hash")
    mark = F.col("_found").isNotNull() | F.col(NUMBER).isNull()
    return rows.join(listed, NUMBER, "left").select(*rows.columns, mark.alias("_listed"))


class ReportTable:
    """The table at ``path``. Rows without a report number count as changed by every update."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _updates(self) -> list:
        """One row per update, oldest first."""
        path = f"{self.path}/updates"
        return self.spark.read.schema(UPDATES).parquet(path).orderBy("number").collect() if exists(self.spark, path) else []

    def number(self) -> int:
        """How many updates the table has had."""
        return max((u.number for u in self._updates()), default=0)

    def basis(self) -> int | None:
        """What the last update was based on, as it was told."""
        return next((u.basis for u in reversed(self._updates())), None)

    def folders(self) -> dict[str, str]:
        """Each present month with the folder of the update that last changed it, where updates name months."""
        rows, last = Counter(), {}
        for update in self._updates():
            rows.update(update.months)
            last |= dict.fromkeys(update.months, f"{self.path}/versions/{update.version}")
        return {month: last[month] for month in sorted(last) if rows[month] > 0}

    def _open(self, update, version: str, part: str = "rows") -> DataFrame:
        schema = self.schema if part == "rows" else KEYS
        return open_buckets(self.spark, f"{self.path}/versions/{version}/{part}", schema, NUMBER, update.buckets)

    def read(self, reports: DataFrame | None = None) -> DataFrame:
        """The present rows, or only those of ``reports`` (distinct numbers) and those without a number."""
        updates = self._updates()
        if not updates:
            return self.spark.createDataFrame([], self.schema)
        last = updates[-1]
        parts = [self._open(last, last.first)]
        if last.version != last.first:
            unchanged = _marked(parts[0], self._open(last, last.version, "reports")).where("NOT _listed").drop("_listed")
            parts = [unchanged, self._open(last, last.version)]
        if reports is not None:
            parts = [_marked(part, reports).where("_listed").drop("_listed") for part in parts]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def replace(self, rows: DataFrame, buckets: int, basis: int | None = None, months: dict[str, int] | None = None) -> None:
        """Make ``rows`` the whole table. ``months`` has the number of rows of each month."""
        version = uuid.uuid4().hex
        store_buckets(rows.select(*self.schema.names), f"{self.path}/versions/{version}/rows", NUMBER, buckets)
        self._list(version, version, buckets, basis, months)

    def update(self, rows: DataFrame, reports: DataFrame, basis: int | None = None, months: dict[str, int] | None = None) -> None:
        """Make ``rows`` all rows of ``reports`` (distinct numbers) and all rows without a number.

        ``months`` names the months that change, with the number of rows that each gains or loses.
        """
        last, version = self._updates()[-1], uuid.uuid4().hex
        rows = rows.select(*self.schema.names)
        if last.version != last.first:
            earlier = _marked(self._open(last, last.version), reports).where("NOT _listed").drop("_listed")
            rows = rows.unionByName(earlier)
            reports = reports.select(NUMBER).union(self._open(last, last.version, "reports")).distinct()
        store_buckets(rows, f"{self.path}/versions/{version}/rows", NUMBER, last.buckets)
        keys = reports.select(NUMBER).repartition(last.buckets, NUMBER)
        store_buckets(keys, f"{self.path}/versions/{version}/reports", NUMBER, last.buckets)
        self._list(version, last.first, last.buckets, basis, months)

    def buckets(self) -> int:
        return self._updates()[-1].buckets

    def _list(self, version: str, first: str, buckets: int, basis: int | None, months: dict[str, int] | None) -> None:
        entry = self.spark.createDataFrame([(self.number() + 1, version, first, buckets, basis, months or {})], UPDATES)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/updates")
