"""Table profiling operators: structure, completeness, cardinality, ranges and conflicts.

They work on any DataFrame and column names. Each is a single aggregation or a pair of
pre-aggregated relations, so a key that holds a large share of the rows never reaches one
task unreduced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from blotter.functions.expressions import col


def list_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name and the type's short internal name."""
    rows = [(f.name, f.dataType.simpleString(), f.dataType.typeName()) for f in df.schema.fields]
    schema = "column_name string, data_type string, udt_name string"
    return spark.createDataFrame(rows, schema)


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def non_null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The row count beside the number of non-NULL values of each column, in one scan."""
    columns = columns or df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in columns])


def schema_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: position, name, SQL type, non-NULL count and the row count."""
    columns = columns or df.columns
    counts = non_null_counts(df, columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(c).cast("long").alias("non_null"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "row_count").select(
        "e.position", "e.column_name", "e.data_type", "e.non_null", F.col("row_count").cast("long")
    )


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct non-NULL values of each column (text compared exactly)."""
    return df.agg(*[F.count_distinct(c).alias(c) for c in columns])


def approx_distinct_counts(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct non-NULL values of each column.

    One pass with a fixed-size sketch per column and task (``2**lg_k`` registers, where
    the relative standard error ``1.04 / sqrt(2**lg_k)`` is at most ``rsd``); the sketches
    merge across tasks, so the estimate does not depend on row order or partitioning.
    """
    lg_k = max(4, min(21, math.ceil(math.log2((1.04 / rsd) ** 2))))
    return df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_hashed(c), lg_k)).cast("long").alias(c) for c in columns]
    )


def _hashed(column: str) -> Column:
    """A hash of each value: the sketch skips empty texts, but not their hash."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def value_ranges(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Minimum and maximum of each named expression (``min_<name>``, ``max_<name>``)."""
    aggs = []
    for name, expr in measures.items():
        aggs += [F.min(expr).alias(f"min_{name}"), F.max(expr).alias(f"max_{name}")]
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def count_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row holding, for each named condition, the number of rows where it is true.

    A single condition becomes a filter, which the Parquet scan can push down to skip row
    groups; several conditions share one scan.
    """
    if len(conditions) == 1:
        (name, condition), = conditions.items()
        return df.where(condition).agg(F.count(F.lit(1)).alias(name))
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def count_by(df: DataFrame, condition: Column, by: dict[str, Column], name: str) -> DataFrame:
    """Rows where ``condition`` holds, counted per group of the named expressions."""
    return (
        df.where(condition)
        .groupBy(*[e.alias(n) for n, e in by.items()])
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of a column, compared exactly, NULL included once."""
    return df.select(column).distinct()


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """Whole rows where ``column`` is NULL, repeats kept."""
    return df.where(F.col(column).isNull())


def missing_percent(df: DataFrame, column: str, name: str) -> DataFrame:
    """Unrounded percentage of rows where ``column`` is NULL; NULL for an empty table."""
    missing = F.count_if(F.col(column).isNull()).cast("double") * 100.0
    return df.agg(F.try_divide(missing, F.count(F.lit(1)).cast("double")).alias(name))


def fill_candidates(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (key, value) pairs with a known value at keys that also have missing values.

    Both sides are reduced to distinct keys before the semi join, so a key with many rows
    is a single row on each side.
    """
    known = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    wanting = df.where(F.col(key).isNotNull() & F.col(value).isNull()).select(key).distinct()
    return known.join(wanting, key, "left_semi")


def count_fillable(df: DataFrame, key: str, value: str, name: str = "count") -> DataFrame:
    """Rows with a missing value whose key has a known value elsewhere (each row once)."""
    wanting = (
        df.where(F.col(key).isNotNull() & F.col(value).isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    donors = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key).distinct()
    return wanting.join(donors, key, "left_semi").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias(name)
    )


def conflicting_values(df: DataFrame, key: str, value: str, name: str = "rows") -> DataFrame:
    """For keys seen with two or more distinct values, one row per (key, value) with its rows.

    Rows with a NULL key or value are ignored. The window runs over the (key, value)
    aggregate, one row per pair, so a key with many rows adds only a few window rows.
    """
    pairs = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias(name))
    )
    values_per_key = F.count(F.lit(1)).over(W.partitionBy(key))
    return pairs.withColumn("_values", values_per_key).where(F.col("_values") > 1).drop("_values")


def unknown_codes(df: DataFrame, dictionary: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Non-NULL codes used in ``df`` that ``dictionary`` lacks, with their row counts."""
    used = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return used.join(dictionary.select(key).distinct(), key, "left_anti")


def dictionary_drift(
    df: DataFrame, dictionary: DataFrame, key: str, value: str, canonical: str, name: str = "rows"
) -> DataFrame:
    """Texts of ``value`` that differ from the dictionary's text for the same ``key``.

    Rows are first reduced to one count per (key, text) pair, so only those few pairs meet
    the dictionary in the join. A NULL text counts as differing. ``case_or_spacing_only``
    tells whether the text matches once case and runs of spaces are normalised.
    """

    def squashed(c: Column) -> Column:
        return F.upper(F.trim(F.regexp_replace(c, " +", " ")))

    pairs = df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias(name))
    reference = dictionary.select(key, F.col(value).alias(canonical))
    return (
        pairs.join(reference, key, "inner")
        .where(~F.col(value).eqNullSafe(F.col(canonical)))
        .select(
            key,
            value,
            canonical,
            F.coalesce(squashed(F.col(value)) == squashed(F.col(canonical)), F.lit(False)).alias(
                "case_or_spacing_only"
            ),
            name,
        )
    )


def long_format(df: DataFrame, entries: list[tuple[str, str | None, str | Column]]) -> DataFrame:
    """Turn a one-row metrics frame into rows of (check, column_name, value double)."""
    structs = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            col(value).cast("double").alias("value"),
        )
        for check, column, value in entries
    ]
    return df.select(F.explode(F.array(*structs)).alias("e")).select("e.*")
