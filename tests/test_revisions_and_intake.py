"""Report histories, busiest hours, moving quartiles and places against SQL or plain Python."""

import datetime as dt
import os
import statistics
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.long_series import sliding_sum, with_position
from blotter.plans import intake, revisions
from blotter.plans.cleansing import clean_incidents
from blotter.schema import RAW_COLUMNS
from blotter.sources.tables import read_incidents, read_table
from oracle import assert_same_rows, normalized, spark_rows


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_history_matches_sql(spark, folder):
    assert_same_rows(revisions.report_history(spark, folder), revisions.REPORT_HISTORY_SQL, folder)
    assert_same_rows(revisions.published_clearance_ratio(spark, folder), revisions.PUBLISHED_CLEARANCE_RATIO_SQL, folder)


def test_corrected_fields(spark, folder):
    reports = {}
    for row in revisions.report_history(spark, folder).collect():
        reports.setdefault(row.incident_number, []).append(row)
    seen, steps = {c: [] for c in RAW_COLUMNS[1:]}, 0
    for number, versions in reports.items():
        versions.sort(key=lambda r: r.valid_from)
        for old, new in zip(versions, versions[1:]):
            steps += 1
            days = (new.valid_from.date() - versions[0].valid_from.date()).days
            for c in seen:
                if old[c] != new[c]:
                    seen[c].append(("filled" if old[c] is None else "emptied" if new[c] is None else "changed", number, days))
    expected = set()
    for c, found in seen.items():
        kinds = Counter(k for k, *_ in found)
        days = statistics.median([d for *_, d in found]) if found else None
        expected.add((c, steps, kinds["changed"], kinds["filled"], kinds["emptied"], len({n for _, n, _ in found}), days))
    assert {tuple(r) for r in revisions.corrected_fields(spark, folder).collect()} == expected


def test_loads_extend_the_stored_versions(spark, data_root, scratch):
    loads = read_table(spark, os.path.join(data_root, "odd"), revisions.REVISIONS_TABLE)
    cut = F.lit(dt.datetime(2020, 1, 6, 6)).cast("timestamp_ntz")
    revisions.extend_versions(spark, loads.where(F.col("loaded_at") <= cut), f"{scratch}/versions")
    for _ in range(2):
        extended = revisions.extend_versions(spark, loads, f"{scratch}/versions")
    assert normalized(spark_rows(extended)) == normalized(spark_rows(revisions.first_loads(loads)))


def test_busiest_hours(spark, folder):
    times = sorted(r[0] for r in read_incidents(spark, folder).select("report_date_time").collect())
    expected = {}
    for at in sorted(set(times)):
        load = bisect_left(times, at + dt.timedelta(hours=1)) - bisect_left(times, at)
        if load > expected.get(at.date(), (None, 0))[1]:
            expected[at.date()] = (at, load)
    assert {r[0]: tuple(r[1:]) for r in intake.peak_intake_by_day(spark, folder).collect()} == expected


def test_moving_quartiles_lie_within_their_error(spark, folder):
    days = {}
    for r in clean_incidents(spark, folder).collect():
        if r.ucr_category is not None and r.clearance_status not in (None, "N") and r.clearance_date is not None:
            own = days.setdefault(r.category_description, {})
            own.setdefault(r.report_date.replace(day=1), []).append((r.clearance_date - r.report_date).days)
    rows = intake.moving_duration_quartiles(spark, folder).collect()
    assert len(rows) == sum(map(len, days.values()))
    for r in rows:
        months = sorted(m for m in days[r.category_description] if m <= r.report_month)[-12:]
        window = [d for m in months for d in days[r.category_description][m]]
        assert r.cleared == len(window)
        for p, value in zip((0.25, 0.5, 0.75), r[3:]):
            below, upto = sum(d < value for d in window), sum(d <= value for d in window)
            assert value in window and below / len(window) <= p + 0.01 and upto / len(window) >= p - 0.01


def test_places_join_spellings(spark, folder):
    groups = {}
    for r in read_incidents(spark, folder).collect():
        name = " ".join((r.address or "").upper().split())
        if name.count(" / ") == 1:
            name = " / ".join(sorted(name.split(" / ")))
        if name:
            groups.setdefault(name, []).append(r)

    def usual(values):
        counts = Counter(v for v in values if v is not None)
        return min(counts, key=lambda v: (-counts[v], v), default=None)

    def middle(rows, c):
        located = [r[c] for r in rows if r.x_coordinate is not None and r.y_coordinate is not None and (r.x_coordinate or r.y_coordinate)]
        return pytest.approx(statistics.median(located)) if located else None

    expected = {
        name: (
            len({r.address for r in rows}), len(rows), *(usual(r[c] for r in rows) for c in ("zip_code", "council_district", "apd_sector", "apd_district")),
            middle(rows, "x_coordinate"), middle(rows, "y_coordinate"),
        )
        for name, rows in groups.items()
    }
    assert {r[0]: tuple(r[1:]) for r in intake.address_directory(spark, folder).collect()} == expected


def test_sliding_sums_and_positions_over_many_tasks(spark):
    rows = spark.range(500).select((F.pmod(F.xxhash64("id"), F.lit(900)) - 400).alias("at"), (F.col("id") % 7).alias("v"))
    held = [tuple(r) for r in rows.collect()]
    expected = sorted((a, v, sum(w for b, w in held if a - 30 <= b <= a + 5)) for a, v in held)
    for width in (1000, 40, 10):
        assert sorted(tuple(r) for r in sliding_sum(rows, "at", "v", 30, 5, "s", width).collect()) == expected
    placed = sorted((r.p, r.at) for r in with_position(rows, ["at"], "p").collect())
    assert placed == list(enumerate(sorted(a for a, _ in held)))
