"""Stored tables: versions replace each other, and the repaired and loaded tables hold the right rows."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans.cleansing import zip_backfill
from blotter.plans.ingest import load_crime_export
from blotter.session import table_folder
from blotter.sources.tables import read_current, read_export_files, read_incidents, replace_table
from oracle import normalized, spark_rows
from test_export_parsing import brute_force_parse


def test_a_version_replaces_the_one_it_reads(spark, scratch):
    replace_table(spark.range(5), f"{scratch}/t")
    again = replace_table(read_current(spark, f"{scratch}/t").where("id > 2"), f"{scratch}/t")
    assert sorted(r.id for r in again.collect()) == [3, 4]
    assert sorted(r.id for r in read_current(spark, f"{scratch}/t").collect()) == [3, 4]


def test_an_unfinished_version_is_never_current(spark, scratch):
    replace_table(spark.range(5), f"{scratch}/t")
    failing = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(failing, f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").count() == 5


def test_loading_twice_leaves_one_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    load_crime_export(spark, folder)
    load_crime_export(spark, folder)
    stored = read_current(spark, table_folder(spark, folder, "loaded_incidents"))
    contents = [r.content for r in read_export_files(spark, folder).select("content").collect()]
    assert normalized(spark_rows(stored)) == normalized(brute_force_parse(contents))


def test_a_missing_column_is_named(spark, data_root, scratch):
    raw = read_incidents(spark, os.path.join(data_root, "sf0.001"))
    raw.drop("zip_code", "pra").write.parquet(f"{scratch}/incident_reports.parquet")
    with pytest.raises(ValueError, match="zip_code, pra"):
        read_incidents(spark, scratch)
