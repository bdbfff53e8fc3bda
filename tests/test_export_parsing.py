"""The export parser against a brute-force parse with Python's csv module.

The brute force reads each file with ``csv.reader``, normalises the header and converts each
field by the export formats; the Spark parser must give the same rows, on made-up files with
awkward quoting and on the stored export tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import types as T

from blotter.schema import EXPORT_SCHEMA, MISSING_TOKENS, RAW_FIELDS
from blotter.sources.export_csv import normalize_names, normalize_timestamps, parse_export, read_export_folder
from blotter.sources.tables import read_export_files
from oracle import normalized, spark_rows


def _convert(text, dtype):
    if text is None or text in MISSING_TOKENS:
        return None
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    if isinstance(dtype, T.DateType):
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    return text


def brute_force_parse(contents: list[str]) -> list[tuple]:
    rows = []
    for content in contents:
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = normalize_names(records[0])
        for record in records[1:]:
            by_name = dict(zip(header, record))
            rows.append(tuple(_convert(by_name.get(name), dtype) for name, dtype in RAW_FIELDS))
    return rows


HEADER = [
    "Incident Number", "Highest Offense Description", "Highest Offense Code", "Family Violence",
    "Occurred Date Time", "Occurred Date", "Occurred Time", "Report Date Time", "Report Date",
    "Report Time", "Location Type", "Address", "Zip Code", "Council District", "APD Sector",
    "APD District", "PRA", "Census Tract", "Clearance Status", "Clearance Date", "UCR Category",
    "Category Description", "X-coordinate", "Y-coordinate", "Latitude", "Longitude", "Location",
]

# Made-up export lines for the test: a quoted comma, a doubled quote, an address spanning two
# lines, missing-value tokens, unpadded dates and midnight/noon in 12-hour form.
LINES = [
    ["1001", "THEFT", "600", "N", "01/05/2020 12:05:00 AM", "01/05/2020", "5", "01/05/2020 12:30:00 PM",
     "01/05/2020", "1230", "STREET", "1 A ST, UNIT 2", "78701", "9", "GE", "1", "100", "11.02", "C",
     "01/06/2020", "23H", "Theft", "3100000", "10000000", "30.25", "-97.75", "(30.25, -97.75)"],
    ["1002", 'SAY "HELLO"', "601", "NULL", "3/1/2024 1:00:00 PM", "3/1/2024", "1300", "3/1/2024 11:59:59 PM",
     "3/1/2024", "2359", "", "2 B ST\nREAR", "NA", "", "N/A", "nan", "", "", "", "", "", "", "", "", "", "", ""],
    ["1003", "BURGLARY", "500", "y", "", "12/31/2019", "", "1/1/2020 12:00:00 PM", "1/1/2020", "1200",
     "RESIDENCE / HOME ", "3 C  ST", "7870", "10", "ID", "4", "5", "0.5", "9", "1/2/2020", "", "", "0", "0",
     "0", "0", "(0, 0)"],
]


def _file(header, lines, order=None):
    order = order or list(range(len(header)))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow([header[i] for i in order])
    for line in lines:
        writer.writerow([line[i] for i in order])
    return out.getvalue()


def test_made_up_files_match_brute_force(spark):
    reordered = list(reversed(range(len(HEADER))))
    contents = [
        _file(HEADER, LINES),
        _file(HEADER, LINES[1:], reordered),
        _file(HEADER, []),
        _file(HEADER, LINES[:1]).replace("\r\n", "\n") + "\n",
    ]
    files = spark.createDataFrame(
        [(f"f{i}.csv", dt.datetime(2024, 3, 25), c) for i, c in enumerate(contents)], EXPORT_SCHEMA
    )
    got = spark_rows(parse_export(files))
    assert len(got) == 6
    assert normalized(got) == normalized(brute_force_parse(contents))


def test_malformed_timestamp_fails(spark):
    bad = [list(LINES[0])]
    bad[0][4] = "2020-01-05 00:05"
    files = spark.createDataFrame([("bad.csv", dt.datetime(2024, 3, 25), _file(HEADER, bad))], EXPORT_SCHEMA)
    with pytest.raises(Exception, match="Malformed timestamp"):
        parse_export(files).collect()


def test_colliding_headers_fail(spark):
    header = list(HEADER)
    header[26] = "latitude"
    files = spark.createDataFrame(
        [("dup.csv", dt.datetime(2024, 3, 25), _file(header, LINES[:1]))], EXPORT_SCHEMA
    )
    with pytest.raises(Exception, match="collide"):
        parse_export(files).collect()


def test_wide_files_load_and_surplus_fields_fail(spark):
    # Made-up spare columns beside the export's own.
    header = HEADER + [f"Spare {i}" for i in range(13)]
    wide = _file(header, [line + ['a "b", c'] * 13 for line in LINES])
    surplus = _file(HEADER, LINES[:1]).rstrip("\r\n") + ",one more\r\n"
    made = [(n, dt.datetime(2024, 3, 25), c) for n, c in (("wide.csv", wide), ("surplus.csv", surplus))]
    assert normalized(spark_rows(parse_export(spark.createDataFrame(made[:1], EXPORT_SCHEMA)))) == normalized(
        brute_force_parse([wide])
    )
    with pytest.raises(Exception, match="more fields than its header"):
        parse_export(spark.createDataFrame(made[1:], EXPORT_SCHEMA)).collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stored_exports_match_brute_force(spark, data_root, scale):
    files = read_export_files(spark, os.path.join(data_root, scale))
    contents = [r["content"] for r in files.select("content").collect()]
    assert normalized(spark_rows(parse_export(files))) == normalized(brute_force_parse(contents))


def test_folder_of_csv_files_matches_brute_force(spark, scratch):
    contents = [_file(HEADER, LINES), _file(HEADER, LINES[1:], list(reversed(range(len(HEADER)))))]
    for i, content in enumerate(contents):
        with open(os.path.join(scratch, f"export_{i}.csv"), "w", newline="") as out:
            out.write(content)
    files = read_export_folder(spark, os.path.join(scratch, "*.csv"))
    assert sorted(os.path.basename(r[0]) for r in files.select("file_name").collect()) == [
        "export_0.csv", "export_1.csv"
    ]
    assert normalized(spark_rows(parse_export(files))) == normalized(brute_force_parse(contents))


def test_normalize_timestamps_keeps_whole_seconds_and_drops_fractions(spark):
    rows = [
        (dt.datetime(2020, 1, 5, 0, 5), dt.datetime(2020, 3, 8, 2, 30, 15)),
        (dt.datetime(2024, 3, 10, 2, 30, 0, 250000), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in normalize_timestamps(df, ["a", "b"]).collect()]
    assert got == [rows[0], (dt.datetime(2024, 3, 10, 2, 30, 0), None)]
    assert normalize_timestamps(df, ["a", "b"]).schema == df.schema
