"""Column expressions that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words and pads lines: space, tab, line feed, vertical tab,
#: form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def text_or_empty(text: Column | str) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint_pair(value: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they tell any two texts of a corpus apart."""
    return [F.xxhash64(value), F.xxhash64(F.lit(1), value)]
