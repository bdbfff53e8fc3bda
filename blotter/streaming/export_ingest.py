"""Ingesting export files as they arrive.

A Structured Streaming query watches a folder of arriving export tables (Parquet files of
``file_name``, ``exported_at``, ``content`` rows), parses each new file with the same
parser as the batch load and appends the typed rows to the raw table. Each micro-batch is
written to its own folder (``batch_id=<n>``) with an overwrite, and the checkpoint records
which files each batch holds, so every file's rows land exactly once: after a stop, a
restart with the same checkpoint resumes at the first unprocessed file, and a batch
interrupted half-way is rewritten rather than duplicated. A batch of only a few files is
spread over all cores before parsing, as in the batch load. Malformed dates fail the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.ingest import spread_files
from blotter.schema import EXPORT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.session import work_folder
from blotter.sources.export_csv import parse_export
from blotter.sources.tables import stream_source

BATCH_COLUMN = "batch_id"


def start_export_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start appending the rows of export files arriving under ``source`` to ``table``.

    ``available_now`` processes what is there and stops (a scheduled catch-up run);
    otherwise the query keeps watching the folder. ``file_pattern`` restricts the files
    watched to matching names.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    root = table.rstrip("/")

    def append_batch(files: DataFrame, batch_id: int) -> None:
        parse_export(spread_files(files)).write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    writer = (
        reader.parquet(source).writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The raw rows a streaming ingest has committed so far (none before its first batch)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], RAW_SCHEMA)
    stored = T.StructType([*RAW_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(stored).parquet(table).select(*RAW_COLUMNS)


def ingest_exports(spark: SparkSession, table: str, target: str | None = None) -> DataFrame:
    """Catch up on every export file of the stored export ``table`` and return the rows."""
    root = (target or work_folder(spark, "stream_export_ingest")).rstrip("/")
    source, pattern = stream_source(spark, table)
    query = start_export_ingest(spark, source, f"{root}/table", f"{root}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_ingested(spark, f"{root}/table")
