"""Exports merged delivery by delivery leave the same tables as one merge and one full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans.cleansing import backfill_zips, cleanse
from blotter.plans.deliveries import IncidentStore, split_deliveries
from blotter.schema import EXPORT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.sources.tables import read_current, read_export_files, read_incidents
from oracle import normalized, spark_rows
from test_export_parsing import HEADER, LINES, _file


def line(number, offense, date="01/05/2020", address="1 A ST", zip_code="78701"):
    """A made-up export line."""
    new = list(LINES[0])
    new[0], new[1], new[8], new[11], new[12] = number, offense, date, address, zip_code
    return new


def export(spark, name, day, *lines):
    row = (name, dt.datetime(2024, 1, day), _file(HEADER, lines))
    return spark.createDataFrame([row], EXPORT_SCHEMA)


def reports(store):
    return sorted((r.incident_number, r.highest_offense_description) for r in store.raw.read().collect())


@pytest.fixture()
def store(spark, scratch):
    first = [(n, "STORED", *[None] * 6, dt.date(2019, n, 1), *[None] * 18) for n in (1, 1, 2, 3)]
    store = IncidentStore(spark, f"{scratch}/incidents")
    store.begin(spark.createDataFrame(first, RAW_SCHEMA))
    return store


def test_each_report_comes_from_its_newest_file(spark, store):
    files = export(spark, "b.csv", 1, line("2", "OLD"), line("4", "FIRST SEEN"), line("3", "SAME DAY"))
    files = files.union(export(spark, "a.csv", 2, line("2", "NEW"), line("2", "NEW"), line("3", "SMALLER NAME"), line("", "NO NUMBER")))
    store.deliver(files.union(export(spark, "b2.csv", 2, line("3", "GREATER NAME"))))
    merged = [(1, "STORED")] * 2 + [(2, "NEW")] * 2 + [(3, "GREATER NAME"), (4, "FIRST SEEN")]
    assert reports(store) == merged
    assert [r.highest_offense_description for r in read_current(spark, f"{store.root}/unnumbered").collect()] == ["NO NUMBER"]
    # The same files again, and an older one that comes late, change nothing.
    assert store.deliver(files) == [] and reports(store) == merged
    assert store.deliver(export(spark, "late.csv", 1, line("2", "LATE"), line("5", "LATE"))) and (2, "LATE") not in reports(store)
    assert (5, "LATE") in reports(store)


def test_later_deliveries_keep_earlier_ones_and_untouched_months(spark, store):
    assert store.deliver(export(spark, "a.csv", 1, line("7", "ONE", "02/01/2020"), line("8", "ONE", "03/01/2020"))) == ["2020-02", "2020-03"]
    before = store.raw.folders()
    # Report 8 moves to another month, which leaves its own without rows.
    assert store.deliver(export(spark, "b.csv", 2, line("8", "TWO", "04/01/2020"))) == ["2020-03", "2020-04"]
    after = store.raw.folders()
    assert {m: f for m, f in after.items() if m != "2020-04"} == {m: f for m, f in before.items() if m != "2020-03"}
    assert {(1, "STORED"), (7, "ONE"), (8, "TWO")} < set(reports(store)) and (8, "ONE") not in reports(store)


def test_an_update_writes_only_changed_reports(spark, scratch):
    store = IncidentStore(spark, f"{scratch}/incidents")
    first = spark.range(1, 1001).select(F.col("id").alias("incident_number"), F.lit(dt.date(2020, 1, 5)).alias("report_date"))
    store.begin(first.select(*(F.col(f.name) if f.name in first.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA)))
    assert store.deliver(export(spark, "a.csv", 1, line("7", "CORRECTED"))) == ["2020-01"]
    written = spark.read.option("recursiveFileLookup", True).parquet(store.raw.folders()["2020-01"])
    assert written.count() < 10 and store.raw.read().count() == 1000 and (7, "CORRECTED") in reports(store)


def test_a_new_donor_reaches_old_months(spark, store):
    store.deliver(export(spark, "a.csv", 1, line("7", "X", "02/01/2020", zip_code="NA"), line("8", "X", "03/01/2020")))
    store.refresh()
    zips = lambda: {r.incident_number: r.zip_code for r in store.clean.read().collect()}
    assert zips()[7] == 78701
    store.deliver(export(spark, "b.csv", 2, line("8", "X", "03/01/2020", zip_code="78799")))
    assert store.clean.basis() == store.raw.number() and zips()[7] == 78799


def test_deliveries_equal_one_merge_and_a_full_build(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    files, raw = read_export_files(spark, folder), read_incidents(spark, folder)
    step, once = IncidentStore(spark, f"{scratch}/step"), IncidentStore(spark, f"{scratch}/once")
    for store in (step, once):
        store.begin(raw)
    once.deliver(files)
    step.refresh()
    parts = split_deliveries(files, 3)
    assert sum(p.count() for p in parts) == files.count()
    for part in parts:
        step.deliver(part)
    merged = once.raw.read().select(*RAW_COLUMNS)
    assert normalized(spark_rows(step.raw.read().select(*RAW_COLUMNS))) == normalized(spark_rows(merged))
    rebuilt = cleanse(backfill_zips(merged))
    assert normalized(spark_rows(step.refresh())) == normalized(spark_rows(rebuilt))
    assert step.clean.basis() == step.raw.number() and once.clean.basis() is None
    loaded = {r.incident_number for r in merged.collect()}
    assert {r.incident_number for r in raw.select("incident_number").where(F.col("incident_number").isNotNull()).collect()} <= loaded
