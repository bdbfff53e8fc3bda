"""Open-time curves, clearance chances and map scores against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from blotter import jobs
from blotter.plans import clearance, cleansing
from blotter.sources.tables import read_incidents


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_time_to_clear_curve(spark, folder):
    clean = cleansing.clean_incidents(spark, folder).collect()
    latest = max(r.report_date for r in clean)
    seen = {}
    for r in clean:
        if r.ucr_category is None:
            continue
        cleared = r.clearance_status not in (None, "N")
        end = r.clearance_date if cleared else latest
        if end is not None:
            seen.setdefault(r.category_description, []).append(((end - r.report_date).days, cleared))
    expected = {}
    for category, rows in seen.items():
        share = 1.0
        for days in sorted({d for d, cleared in rows if cleared}):
            risk, gone = sum(d >= days for d, _ in rows), rows.count((days, True))
            share *= 1 - gone / risk
            expected[category, days] = (risk, gone, pytest.approx(share, abs=1e-12))
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.time_to_clear_curve(spark, folder).collect()}
    assert found == expected


def test_hotspot_grid(spark, folder):
    counts = Counter()
    for r in read_incidents(spark, folder).collect():
        x, y = r.x_coordinate, r.y_coordinate
        if x is not None and y is not None and math.isfinite(x) and math.isfinite(y) and (x or y):
            counts[r.category_description, x // 1000, y // 1000] += 1
    grid = {c[1:] for c in counts}
    expected = {}
    for category in {c[0] for c in counts} - {None}:
        values = [counts[category, *c] for c in grid]
        n, mean = len(grid), sum(values) / len(grid)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
        for x, y in grid:
            near = [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in grid]
            k = len(near)
            below = deviation * math.sqrt((n * k - k * k) / (n - 1)) if n > 1 else 0
            score = (sum(counts[category, *c] for c in near) - k * mean) / below if below else None
            expected[category, x, y] = (counts[category, x, y], score if score is None else pytest.approx(score, abs=1e-9))
    rows = jobs.hotspot_grid(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected


def test_sector_lags_cover_all_cleared_rows(spark, folder):
    found = jobs.clearance_lag_by_sector(spark, folder).collect()
    cleared = [r for r in cleansing.clean_incidents(spark, folder).collect() if r.clearance_status not in (None, "N")]
    assert sum(r.offense_count for r in found) == len(cleared)
    assert len({(r.apd_sector, r.apd_district) for r in found}) == len(found)
    days = [(r.clearance_date - r.report_date).days for r in cleared if r.clearance_date]
    assert max(r.max_days for r in found if r.max_days is not None) == max(days)
    assert min(r.min_days for r in found if r.min_days is not None) == min(days)


def test_prediction_is_no_worse_than_the_rate_of_the_code(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.clearance_prediction(spark, folder).collect()
    cleansed = cleansing.cleanse(read_incidents(spark, folder), extra=["highest_offense_code"])
    assert sorted(rows) == sorted(clearance.clearance_prediction(cleansed).collect())
    clean = cleansed.collect()
    latest = max(r.report_date for r in clean)
    old = [r for r in clean if (latest - r.report_date).days >= 365]
    recent = [r for r in clean if (latest - r.report_date).days < 365]
    assert len(rows) == len(recent) and all(0 <= r.probability <= 1 for r in rows)
    total, hits = Counter(), Counter()
    for r in old:
        for key in (r.highest_offense_code, "all"):
            total[key] += 1
            hits[key] += r.clearance_status not in (None, "N")
    plain = 0
    for r in recent:
        known = r.highest_offense_code is not None and total[r.highest_offense_code]
        key = r.highest_offense_code if known else "all"
        plain += (hits[key] / total[key] - (r.clearance_status not in (None, "N"))) ** 2
    assert sum((r.probability - r.cleared) ** 2 for r in rows) <= 1.02 * plain
