"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from blotter import jobs
from blotter.streaming import running_counts
from oracle import assert_same_rows

STREAM_CASES = [
    (jobs.stream_monthly_counts, running_counts.STREAM_MONTHLY_COUNTS_SQL),
    (jobs.stream_yearly_clearance, running_counts.STREAM_YEARLY_CLEARANCE_SQL),
    (jobs.stream_hour_distribution, running_counts.STREAM_HOUR_DISTRIBUTION_SQL),
    (jobs.stream_offense_year_counts, running_counts.STREAM_OFFENSE_YEAR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_counts_match_batch(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, folder), sql, folder)
