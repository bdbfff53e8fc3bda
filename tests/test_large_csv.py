"""One CSV file cut into many splits gives the rows of a brute-force parser."""

import datetime as dt
import random

import pytest

from blotter.plans.ingest import load_single_file
from blotter.sources.export_csv import parse_export
from blotter.sources.large_csv import read_large_export
from oracle import normalized, spark_rows
from test_export_parsing import HEADER, LINES, _file, brute_force_parse


def made_up_lines(count):
    """Made-up reports, many with line breaks, quotes and commas inside quotes."""
    pick = random.Random(7)
    lines = []
    for i in range(count):
        line = list(pick.choice(LINES))
        line[0] = str(i)
        line[11] = "".join(pick.choices(["MAIN ST", "\n", "\r\n", '"', ", ", "REAR", "\n\n\n"], k=pick.randint(0, 9)))
        lines.append(line)
    lines[count // 2][1] = "\n".join(["A LONG TEXT, OF MANY LINES"] * 400)
    return lines


@pytest.mark.parametrize("split_bytes,per_text", [(1000, 1), (20_000, 50), (1 << 27, 50)])
def test_any_split_gives_the_same_rows(spark, scratch, split_bytes, per_text):
    header = [f'"{HEADER[0]}"', *HEADER[1:]]
    content = _file(HEADER, made_up_lines(300)).replace(HEADER[0], header[0], 1)
    with open(f"{scratch}/export.csv", "w", newline="") as out:
        out.write(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        texts = read_large_export(spark, f"{scratch}/export.csv", per_text)
        found = spark_rows(parse_export(texts))
        splits = spark.read.text(f"{scratch}/export.csv").selectExpr("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 50 if split_bytes == 1000 else splits < 10
    assert len(found) == 300 and normalized(found) == normalized(brute_force_parse([content]))


def test_small_and_odd_files(spark, scratch):
    for name, content, rows in [("none", "", 0), ("header", _file(HEADER, []), 0), ("blank", "\n\n" + _file(HEADER, LINES), 3)]:
        with open(f"{scratch}/{name}.csv", "w", newline="") as out:
            out.write(content)
        assert load_single_file(spark, f"{scratch}/{name}.csv", f"{scratch}/{name}").count() == rows
    with pytest.raises(ValueError, match="More than one file"):
        read_large_export(spark, f"{scratch}/*.csv")
    with open(f"{scratch}/bad.csv", "w", newline="") as out:
        out.write(_file(HEADER, LINES).replace("3/1/2024 1:00:00 PM", "yesterday"))
    with pytest.raises(Exception, match="Malformed timestamp"):
        load_single_file(spark, f"{scratch}/bad.csv", f"{scratch}/bad")
    assert dt.date(2020, 1, 5) in {r.report_date for r in load_single_file(spark, f"{scratch}/blank.csv", f"{scratch}/blank").collect()}
