"""Joining fact rows to a lookup table that holds one row per key.

The lookup tables of the incident jobs (one donor zip per address, one median date per
report month and offense code) are aggregates, so their size grows with the data. They are
broadcast only after their row count has been measured against a bound; above it the join
shuffles, and keys that carry many fact rows (a station address can hold a third of all
reports) are salted so that no single task receives all of their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


@dataclass(frozen=True)
class JoinPolicy:
    """Limits for :func:`lookup_join`.

    ``broadcast_max_rows``: largest lookup (in rows) that is broadcast to every task.
    ``rows_per_task``: fact rows one key may send to a single task before it is salted.
    """

    broadcast_max_rows: int = 2_000_000
    rows_per_task: int = 2_000_000


DEFAULT_POLICY = JoinPolicy()

_SALT = "_salt"
_SALTS = "_salts"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight: str | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Left join ``facts`` to ``lookup`` (unique on ``keys``), keeping every fact row once.

    The result has the fact columns in their order, then the lookup's value columns, on
    either path.

    ``weight`` optionally names a lookup column holding the number of fact rows that will
    probe each key; it is used to find hot keys without another pass over the facts, and is
    not part of the result. Fact rows with a NULL key never match, as in SQL.
    """
    lookup = materialize(lookup)
    values = [c for c in lookup.columns if c not in keys and c != weight]
    if lookup.count() <= policy.broadcast_max_rows:
        joined = facts.join(F.broadcast(lookup.select(*keys, *values)), keys, "left")
        return joined.select(*facts.columns, *values)
    return _salted_join(facts, lookup, keys, values, weight, policy)


def fill_by_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    needed: Column,
    column: str,
    source: str,
    weight: str | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """``df`` with ``column`` taken from the lookup's ``source`` where ``needed`` holds, NULL if no key matches.

    ``needed`` is true or false for every row. A lookup small enough to broadcast fills all rows in one
    pass over ``df``. Above that size only the rows that need a value are shuffled, and all others pass by.
    """
    lookup = materialize(lookup)
    columns, kind = df.columns, df.schema[column].dataType
    if lookup.count() <= policy.broadcast_max_rows:
        joined = df.join(F.broadcast(lookup.select(*keys, source)), keys, "left")
        filled = F.when(needed, F.col(source).cast(kind)).otherwise(F.col(column))
        return joined.withColumn(column, filled).select(*columns)
    found = _salted_join(df.where(needed), lookup, keys, [source], weight, policy)
    filled = found.withColumn(column, F.col(source).cast(kind)).select(*columns)
    return df.where(~needed).unionByName(filled)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    values: list[str],
    weight: str | None,
    policy: JoinPolicy,
) -> DataFrame:
    if weight is None:
        counted = facts.where(_all_present(keys)).groupBy(*keys).count()
        weights = counted.withColumnRenamed("count", "_weight")
    else:
        weights = lookup.select(*keys, F.col(weight).alias("_weight"))
    hot = materialize(
        weights.where(F.col("_weight") > policy.rows_per_task).select(
            *keys, F.ceil(F.col("_weight") / policy.rows_per_task).cast("int").alias(_SALTS)
        )
    )
    fact_cols = facts.columns
    # NULL keys never match; keeping them out of the shuffle stops them landing in one task.
    missing = facts.where(~_all_present(keys)).select(
        *fact_cols, *[F.lit(None).cast(lookup.schema[v].dataType).alias(v) for v in values]
    )
    probe = (
        facts.where(_all_present(keys))
        .join(hot, keys, "left")
        .withColumn(_SALT, F.pmod(F.xxhash64(*fact_cols), F.coalesce(F.col(_SALTS), F.lit(1))).cast("int"))
        .drop(_SALTS)
    )
    build = (
        lookup.select(*keys, *values)
        .join(hot, keys, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
        .drop(_SALTS)
    )
    matched = probe.join(build, [*keys, _SALT], "left").select(*fact_cols, *values)
    return matched.unionByName(missing)


def _all_present(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
