"""Streams that stop and restart: files arriving in two waves, each row counted once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.plans.cleansing import clean_incidents
from blotter.schema import RAW_COLUMNS
from blotter.sources.export_csv import parse_export
from blotter.sources.tables import read_export_files, read_incidents
from blotter.streaming import running_counts
from blotter.streaming.export_ingest import read_ingested, start_export_ingest
from oracle import normalized, spark_rows


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_export_ingest_restart_appends_each_file_once(spark, data_root, scratch):
    files = read_export_files(spark, os.path.join(data_root, "sf0.01")).cache()
    names = sorted(r[0] for r in files.select("file_name").collect())
    first, second = names[: len(names) // 2], names[len(names) // 2 :]
    source, table, checkpoint = f"{scratch}/source", f"{scratch}/table", f"{scratch}/checkpoint"

    files.where(F.col("file_name").isin(first)).write.mode("append").parquet(source)
    _run(start_export_ingest(spark, source, table, checkpoint, files_per_trigger=1))
    after_first = read_ingested(spark, table).count()

    # A rerun with nothing new adds nothing.
    _run(start_export_ingest(spark, source, table, checkpoint))
    assert read_ingested(spark, table).count() == after_first

    files.where(F.col("file_name").isin(second)).write.mode("append").parquet(source)
    _run(start_export_ingest(spark, source, table, checkpoint))
    expected = spark_rows(parse_export(files))
    assert normalized(spark_rows(read_ingested(spark, table).select(*RAW_COLUMNS))) == normalized(expected)
    assert after_first < len(expected)


def test_running_counts_take_late_rows_across_restarts(spark, data_root, scratch):
    raw = read_incidents(spark, os.path.join(data_root, "sf0.01"))
    # The second wave holds the oldest reports, arriving after newer ones have been counted.
    cutoff = raw.agg(F.percentile_approx(F.unix_date("report_date"), 0.3)).scalar()
    late = F.unix_date("report_date") <= cutoff
    source, out, checkpoint = f"{scratch}/raw", f"{scratch}/out", f"{scratch}/checkpoint"

    for wave in (~late, late):
        raw.where(wave).write.mode("append").parquet(source)
        rows = running_counts.read_incident_stream(spark, source, files_per_trigger=2)
        _run(running_counts.start_running_counts(rows, running_counts.monthly_counts, out, checkpoint))

    got = running_counts.latest_snapshot(spark, out)
    expected = running_counts.monthly_counts(raw)
    assert normalized(spark_rows(got.select(*expected.columns))) == normalized(spark_rows(expected))
    total = clean_incidents(spark, os.path.join(data_root, "sf0.01")).count()
    assert got.agg(F.sum("incident_count")).first()[0] == total
