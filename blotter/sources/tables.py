"""Reading the stored incident tables and replacing them.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reads use the
declared schemas so that every job sees the same column types whatever wrote the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import (
    EXPORT_SCHEMA,
    EXPORT_TABLE,
    INCIDENTS_TABLE,
    OFFENSE_CODES_SCHEMA,
    OFFENSE_CODES_TABLE,
    RAW_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """A stored table, with the columns and types of ``schema`` if given; a column that it lacks is an error."""
    stored = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return stored
    if missing := [c for c in schema.names if c not in stored.columns]:
        raise ValueError(f"Table {name} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw incident table (27 columns), exactly as stored."""
    return read_table(spark, folder, INCIDENTS_TABLE, RAW_SCHEMA)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export: one row per CSV file with its whole text."""
    return read_table(spark, folder, EXPORT_TABLE, EXPORT_SCHEMA)


def read_offense_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The offense code dictionary."""
    return read_table(spark, folder, OFFENSE_CODES_TABLE, OFFENSE_CODES_SCHEMA)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make the rows of ``df`` the current version of the table at ``path`` and return it re-read.

    The rows go to a folder of their own, which ``history`` names only once it is complete. A job
    that stops half-way therefore leaves the earlier version current, running it again gives the
    same table, and ``df`` may read the version that it replaces. Earlier versions stay stored.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    entry = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.current_timestamp().alias("stored_at"))
    entry.write.mode("append").parquet(f"{path}/history")
    return spark.read.schema(df.schema).parquet(f"{path}/versions/{version}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that :func:`replace_table` stored at ``path``."""
    newest = spark.read.parquet(f"{path}/history").orderBy(F.desc("stored_at"), "version").first()
    return spark.read.parquet(f"{path}/versions/{newest.version}")


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark itself reaches them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any store that Spark can read holds ``path``."""
    hadoop_path, files = _hadoop_path(spark, path)
    return files.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder."""
    hadoop_path, files = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(hadoop_path)]


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a stored table.

    A table stored as a folder of files is watched as that folder. A table stored as a
    single file is watched through its parent folder, restricted to that file's name, since
    a file stream source always lists a folder.
    """
    hadoop_path, files = _hadoop_path(spark, path)
    if files.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return str(hadoop_path.getParent()), hadoop_path.getName()
