"""Wall-clock results do not depend on the session time zone.

Incident times are zone-free timestamps; these jobs must give the same rows under a zone
with daylight-saving gaps as in UTC.
"""

from __future__ import annotations

import os

import pytest

from blotter import jobs
from blotter.plans.cleansing import forget_published
from blotter.sources.export_csv import parse_export
from blotter.sources.tables import read_export_files
from oracle import normalized, spark_rows


@pytest.fixture()
def chicago(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    forget_published()
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)
    forget_published()


def test_export_parsing_ignores_session_zone(spark, data_root):
    files = read_export_files(spark, os.path.join(data_root, "sf0.001"))
    in_utc = normalized(spark_rows(parse_export(files)))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert normalized(spark_rows(parse_export(files))) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
