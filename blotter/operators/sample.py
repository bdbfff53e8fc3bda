"""Reproducible exact-size samples.

Rows are ranked by a 64-bit hash of a seed and a set of key columns, and the ``n`` lowest
are kept. The choice depends only on the seed and the rows' content, never on file order or
partitioning, and it runs as a per-task top-n followed by a merge of those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, chosen by ``seed`` and the ``keys`` columns.

    Keys are hashed as text, so a table whose key columns still hold their raw text picks
    the same incidents as the typed table, provided the text is the canonical rendering
    (for example whole numbers without leading zeros). Remaining ties fall to the keys'
    text and then to every column, so the result is fully determined.
    """
    text_keys = [F.col(k).cast("string") for k in keys]
    rank = F.xxhash64(F.lit(seed), *text_keys)
    ordered = df.orderBy(rank, *[t.asc_nulls_last() for t in text_keys], *[F.col(c) for c in df.columns])
    return ordered.limit(n)
