"""Loading CSV exports into stored tables, end to end.

``load_export`` parses every export file and replaces the raw incident table with the
result. ``export_to_clean`` then runs the repair steps over that table alone: it stores the
backfilled raw table and the cleansed working dataset next to it. Every store makes a new whole
version current, so a rerun after a stop rebuilds the same tables; rows are never appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.joins import DEFAULT_POLICY, JoinPolicy
from blotter.operators.sample import seeded_sample
from blotter.plans.cleansing import backfill_zips, cleanse, publish_clean
from blotter.schema import RAW_FIELDS
from blotter.session import table_folder
from blotter.sources.export_csv import parse_export
from blotter.sources.large_csv import read_large_export
from blotter.sources.tables import read_export_files, read_incidents, replace_table

# Sample size and seed of the inspection sample.
SAMPLE_ROWS = 5
SAMPLE_SEED = 10

# Columns whose text is the same before and after type conversion; the sample hashes these.
SAMPLE_KEYS = ["incident_number"] + [name for name, dtype in RAW_FIELDS if dtype.typeName() == "string"]


def spread_files(files: DataFrame) -> DataFrame:
    """Spread export files over all cores when the export arrived in fewer pieces.

    A large export is read in many splits already and is left as it is; a small one (a few
    files packed into one Parquet file) is redistributed so that parsing runs in parallel.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "file_name")


def load_export(files: DataFrame, target: str) -> DataFrame:
    """Parse export files into typed raw rows and replace the table at ``target`` with them."""
    return replace_table(parse_export(spread_files(files)), target)


def load_single_file(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Parse one CSV file of any size and replace the table at ``target`` with its rows."""
    return replace_table(parse_export(read_large_export(spark, path)), target)


def export_to_clean(files: DataFrame, target: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Load, backfill and cleanse an export, storing each table under ``target``.

    Writes ``raw/`` (the loaded export), ``backfilled/`` (the zip-repaired raw table) and
    ``clean/`` (the working dataset), each replacing any earlier version, and returns the
    cleansed rows read back from storage.
    """
    root = target.rstrip("/")
    raw = load_export(files, f"{root}/raw")
    backfilled = replace_table(backfill_zips(raw, policy), f"{root}/backfilled")
    return publish_clean(cleanse(backfilled, policy), f"{root}/clean")


def inspection_sample(df: DataFrame) -> DataFrame:
    """The fixed-seed sample of raw rows used to inspect a load before and after typing."""
    return seeded_sample(df, SAMPLE_ROWS, SAMPLE_SEED, SAMPLE_KEYS)


# Named jobs over a data folder. Each replaces its own tables under the shared folder.


def load_crime_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export files of ``folder`` loaded as the typed 27-column raw table."""
    return load_export(read_export_files(spark, folder), table_folder(spark, folder, "loaded_incidents"))


def export_to_clean_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The cleansed working dataset built from the export files of ``folder`` alone."""
    return export_to_clean(read_export_files(spark, folder), table_folder(spark, folder, "export_to_clean"))


def seeded_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five reproducible raw rows (seed 10) for inspection."""
    return inspection_sample(read_incidents(spark, folder))
