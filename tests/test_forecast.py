"""Forecasts against plain Python, and their error against repeating last year."""

import os
from collections import Counter

import pytest

from blotter.plans.cleansing import clean_incidents
from blotter.plans.forecast import offense_forecast, offense_forecast_of


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.1"])
def test_forecasts_and_their_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    number = lambda d: d.year * 12 + d.month - 1
    rows = clean_incidents(spark, folder).select("category_description", "ucr_category", "report_date").collect()
    counts = Counter((r[0], number(r[2])) for r in rows if r[1] is not None)
    last = max(number(r[2]) for r in rows) - 1
    found = {(r[0], number(r[1])): r for r in offense_forecast_of(spark, folder).collect()}
    assert set(found) == {(c, m) for c, _ in counts for m in range(last - 11, last + 13)}
    for (c, m), r in found.items():
        end = last - 12 if m <= last else last
        level = sum(counts[c, k] for k in range(end - 11, end + 1)) / 12
        assert r.report_month.day == 1 and r.forecast == pytest.approx((counts[c, m - 12] + level) / 2)
        assert r.reports == (counts[c, m] if m <= last else None)
    if scale == "sf0.1":
        past = [(r, counts[c, m - 12]) for (c, m), r in found.items() if m <= last]
        assert sum(abs(r.forecast - r.reports) for r, _ in past) <= sum(abs(before - r.reports) for r, before in past)


def test_the_last_year_does_not_change_its_own_forecast(spark, data_root):
    clean = clean_incidents(spark, os.path.join(data_root, "sf0.001"))
    latest = max(r[0] for r in clean.select("report_date").collect())
    past = lambda df: {(r[0], r[1]): r.forecast for r in offense_forecast(df).collect() if r.reports is not None}
    first = latest.replace(year=latest.year - 1, day=1)
    fewer = clean.where((clean.report_date < first) | (clean.report_date >= latest.replace(day=1)))
    assert past(fewer) == {k: v for k, v in past(clean).items() if k in past(fewer)}
