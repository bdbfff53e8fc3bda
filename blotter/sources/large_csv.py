"""Reading one very large CSV file in parallel.

Spark cuts a text file into splits at line breaks, and a line break may lie inside quotes. Whether a split
begins inside quotes depends on all quotes before it: an odd number leaves a field open. So the quotes of
each split are counted first, and the sum over the splits before it tells each split how it begins. Every
split then finds its own whole records. Records that reach over a split's end are put together from their
pieces.

The records leave as small CSV texts, each below the file's header line, which is what the export parser
reads. No task ever holds a split as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import store_table
from blotter.sources.export_csv import RECORD_PATTERN

#: Lines that leave together as one text.
LINES_PER_TEXT = 1000


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with the place in the file where its split begins; a carriage return stays at its end."""
    place = F.col("_metadata.file_block_start").alias("split")
    return spark.read.option("lineSep", "\n").text(path).select(place, "value", F.col("_metadata.file_path").alias("file"))


def _open_splits(lines: DataFrame) -> dict[int, bool]:
    """For each split, whether it begins inside quotes. There is one entry per split, not per line."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    counts = sorted(map(tuple, lines.groupBy("file", "split").agg(quotes).collect()))
    if len({file for file, *_ in counts}) > 1:
        raise ValueError("More than one file; read them as a folder of exports.")
    begins, before = {}, 0
    for _, split, count in counts:
        begins[split], before = before % 2 == 1, before + count
    return begins


def _pieces(lines: DataFrame, begins: dict[int, bool], lines_per_text: int) -> DataFrame:
    """``split``, ``part`` (counted within it), ``kind`` and ``text``, without a shuffle.

    Kind ``whole`` has whole records, ``open`` has some and an unfinished last one, ``middle`` is the inside
    of a record, and ``close`` the end of one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, part, inside, behind, held = None, 0, False, False, []

        def leave(kind: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"split": split, "part": part, "kind": kind, "text": "\n".join(held)}], schema)

        def rest() -> str:
            return "whole" if not inside else "middle" if behind else "open"

        for batch in batches:
            turns = pc.bit_wise_and(pc.count_substring(batch.column(1), '"'), 1).to_pylist()
            for start, line, turn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), turns, strict=True):
                if start != split:
                    if held:
                        yield leave(rest())
                    split, part, inside, behind, held = start, 0, begins[start], begins[start], []
                held.append(line)
                inside ^= bool(turn)
                if not inside and (behind or len(held) >= lines_per_text):
                    yield leave("close" if behind else "whole")
                    part, behind, held = part + 1, False, []
        if held:
            yield leave(rest())

    schema = pa.schema([("split", pa.int64()), ("part", pa.int64()), ("kind", pa.string()), ("text", pa.string())])
    return lines.select("split", "value").mapInArrow(run, "split long, part long, kind string, text string")


def read_large_export(spark: SparkSession, path: str, lines_per_text: int = LINES_PER_TEXT) -> DataFrame:
    """The CSV file at ``path`` as texts (column ``content``), each the file's header with some whole records.

    Every record is in exactly one text, as it is written in the file. Where Spark cuts the file changes
    nothing. An empty file gives no rows. A quote that never closes leaves the rest of the file in one
    record, as standard quoting has it.
    """
    lines = _lines(spark, path)
    pieces = store_table(_pieces(lines, _open_splits(lines), lines_per_text), "csv-pieces")
    # At most two pieces of a split are parts of a record that crosses its ends.
    owner, owners = None, []
    for split, part, kind in sorted(map(tuple, pieces.where("kind != 'whole'").select("split", "part", "kind").collect())):
        owner = (split, part) if kind == "open" else owner
        owners.append((split, part, *owner))
    owned = spark.createDataFrame(owners, "split long, part long, first_split long, first_part long")
    order = F.struct("split", "part", "text")
    joined = (
        pieces.join(F.broadcast(owned), ["split", "part"])
        .groupBy(F.col("first_split").alias("split"), F.col("first_part").alias("part"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(order)), lambda p: p["text"]), "\n").alias("text"))
    )
    texts = store_table(pieces.where("kind = 'whole'").drop("kind").unionByName(joined), "csv-texts")
    header = F.regexp_extract("text", RECORD_PATTERN, 0)
    first = texts.where(header != "").agg(F.min(F.struct("split", "part", header.alias("header"))).alias("first")).first()[0]
    if first is None:
        return texts.select(F.col("text").alias("content"))
    begins = (F.col("split") == first.split) & (F.col("part") == first.part)
    return texts.select(F.when(begins, F.col("text")).otherwise(F.concat(F.lit(first.header + "\n"), "text")).alias("content"))
