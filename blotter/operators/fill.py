"""Repairing missing values from related rows.

``fill_from_peers`` fills a missing value from other rows sharing a key (the zip code of
other reports at the same address). ``group_median_date`` and ``impute_from_groups``
replace a missing date by the median of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import date_from_day_number, day_number
from blotter.operators.joins import DEFAULT_POLICY, JoinPolicy, fill_by_lookup


def peer_donors(df: DataFrame, key: str, value: str) -> DataFrame:
    """One donor value per key: the most frequent non-NULL value, ties to the lowest.

    Returns ``key``, ``donor`` (NULL when the key has no known value) and ``missing_rows``
    (rows at the key whose value is NULL, i.e. how many rows will ask for the donor). One
    shuffle; partial aggregation first reduces every task to one row per (key, value), so a
    key holding a large share of all rows adds no more than one row per task to the shuffle.
    """
    return donors_from_counts(value_counts(df, key, value), key, value)


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``value`` and ``_n``: the rows of each value, NULL included, at each non-NULL key."""
    return df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))


def donors_from_counts(per_value: DataFrame, key: str, value: str) -> DataFrame:
    """The donors of :func:`peer_donors` from the rows that :func:`value_counts` gives."""
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v"))))
    return per_value.groupBy(key).agg(
        best["v"].alias("donor"),
        F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col("_n"))), F.lit(0)).alias("missing_rows"),
    )


def peer_fill_audit(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key that has both rows with and rows without ``value``: what the peer fill does.

    Returns ``key``, ``chosen_<value>`` (the donor: most frequent known value, ties to the
    lowest), ``chosen_rows`` (rows carrying it), ``known_rows`` (rows with any value),
    ``distinct_values`` and ``rows_changed`` (rows the fill will give the donor). Built from
    the same per-(key, value) counts as :func:`peer_donors`, so a hot key adds at most one row
    per task and value to the shuffle.
    """
    per_value = df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col(value).isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v"))))
    audit = per_value.groupBy(key).agg(
        best.alias("_best"),
        F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).alias("known_rows"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("rows_changed"),
    )
    return audit.where(F.col("_best").isNotNull() & (F.col("rows_changed") > 0)).select(
        key,
        F.col("_best.v").alias(f"chosen_{value}"),
        (-F.col("_best.neg_n")).alias("chosen_rows"),
        "known_rows",
        "distinct_values",
        "rows_changed",
    )


def fill_from_peers(
    df: DataFrame, key: str, value: str, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill NULL ``value`` from the donor of rows with the same ``key``; nothing else changes.

    Rows whose key is NULL, or whose key has no known value, keep NULL. Known values never
    change and the row count is kept.
    """
    return fill_from_donors(df, peer_donors(df, key, value), key, value, policy)


def fill_from_donors(
    df: DataFrame, donors: DataFrame, key: str, value: str, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The same with ``donors`` given, such as ones kept from an earlier run."""
    useful = donors.where(F.col("donor").isNotNull() & (F.col("missing_rows") > 0))
    needed = F.col(value).isNull() & F.col(key).isNotNull()
    return fill_by_lookup(df, useful, [key], needed, value, "donor", "missing_rows", policy)


def group_median_date(df: DataFrame, by: list[Column], names: list[str], date: str, out: str) -> DataFrame:
    """Interpolated median of ``date`` per group, floored to a whole day.

    Dates are taken as day numbers; a median halfway between two days takes the earlier.
    Groups without dates get NULL. Rows are first counted per (group, day), so the exact
    median is computed from a frequency table whose size is bounded by the distinct days of
    each group, however many rows a group holds. Also returns ``rows``, the group size.
    """
    keyed = df.select(*[c.alias(n) for c, n in zip(by, names)], day_number(date).alias("_day"))
    per_day = keyed.groupBy(*names, "_day").agg(F.count(F.lit(1)).alias("_n"))
    med = F.percentile(F.col("_day"), F.lit(0.5), F.col("_n"))
    return per_day.groupBy(*names).agg(
        date_from_day_number(F.floor(med)).alias(out),
        F.sum("_n").alias("rows"),
    )


def impute_from_groups(
    df: DataFrame,
    medians: DataFrame,
    by: list[Column],
    names: list[str],
    date: str,
    median: str,
    when: Column,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace ``date`` by its group's ``median`` where ``when`` holds and the date is NULL.

    Group keys are matched with plain equality, so a NULL key never finds a median.
    """
    keys = [f"_k_{n}" for n in names]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(by, keys)])
    lookup = medians.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], F.col(median).alias("_median"), "rows")
    needed = F.coalesce(when & F.col(date).isNull(), F.lit(False))
    return fill_by_lookup(keyed, lookup, keys, needed, date, "_median", "rows", policy).select(*df.columns)
