"""Line deduplication with levelled sorted runs of line hashes.

A line index is a set of runs. A run is a Parquet table of line keys, range-partitioned and
sorted by key, each key with the document that holds it. Documents arrive in batches. A batch's
keys are merge-anti-joined with all runs, and the keys that no run holds yet become a new run on
level 0. When a level holds ``fanout`` runs they are compacted into one run of the next level, so
a corpus of n batches leaves about ``fanout * log(n)`` runs to probe.

Batches are taken from the largest document id down. The document that brings a key into the
index is therefore the key's holder: the largest document id with that line.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import SPACES, fingerprint_pair, lower_ascii, text_or_empty
from blotter.session import store_table

KEY = ["__line_a", "__line_b"]


class LineIndex:
    """Levelled sorted runs of ``(line key, holder)``; every key is in one run at most."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Add the keys (one row each, with ``__holder``) that no run holds yet as a new run."""
        fresh = reduce(
            lambda rest, run: rest.join(run.select(KEY).hint("merge"), KEY, "left_anti"), self.runs(), keys
        )
        self._put(fresh, 0)

    def _put(self, rows: DataFrame, level: int) -> None:
        run = store_table(rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY), "line-runs")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._put(reduce(DataFrame.union, merged), level + 1)

    def holders(self) -> DataFrame | None:
        """Every indexed key with its holder."""
        return reduce(DataFrame.union, self.runs()) if self.levels else None


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that is long enough: document, text hash, position and line key."""
    text = text_or_empty("text")
    lines = docs.select(
        F.col("doc_id").alias("__doc"),
        F.xxhash64(text).alias("__text_hash"),
        F.posexplode(F.split(lower_ascii(text), "\n", -1)).alias("__at", "__line"),
    ).withColumn("__line", F.btrim("__line", F.lit(SPACES)))
    a, b = fingerprint_pair(F.col("__line"))
    return lines.where(F.col("__doc").isNotNull() & (F.char_length("__line") >= min_chars)).select(
        "__doc", "__text_hash", "__at", a.alias(KEY[0]), b.alias(KEY[1])
    )


def _batches(keys: DataFrame, batches: int) -> Sequence[tuple[float | None, float | None]]:
    """Ranges ``(above, up to]`` of document ids with about equally many keys, largest first."""
    cuts = keys.agg(F.percentile_approx("__holder", [i / batches for i in range(1, batches)], 1000)).first()[0]
    edges = [None, *sorted(set(cuts or []), reverse=True), None]
    return [(low, high) for high, low in zip(edges, edges[1:], strict=False)]


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Drop lines that many documents share, except in the document that holds them.

    ``docs`` needs ``doc_id`` and ``text``; all its columns and rows stay, ``text`` is replaced,
    and ``n_lines`` (before dropping) and ``n_dropped`` are added. Lines are split at line feeds
    and compared without white space at their ends and without regard to the case of A-Z. A key
    of at least ``min_chars`` characters found in at least ``min_docs`` documents is dropped
    everywhere but in the largest ``doc_id`` with it, where all its repeats stay.

    NULL and empty texts are one empty line. Documents without a ``doc_id`` keep all lines and
    count for no key. Rows that repeat a ``doc_id`` count as one document. An empty table gives
    an empty table. Columns of ``docs`` named like the two added ones are replaced.
    """
    lines = store_table(_line_rows(docs, min_chars), "line-keys")
    # Lines inside one document are counted once before anything is shuffled by line key alone,
    # so a line found in a third of all documents never gathers in one task.
    shared = store_table(
        lines.groupBy(*KEY)
        .agg(F.count_distinct("__doc").alias("__docs"))
        .where(F.col("__docs") >= min_docs)
        .select(*KEY),
        "shared-lines",
    )
    occurrences = store_table(lines.join(shared, KEY, "left_semi"), "shared-line-rows")
    index = LineIndex(fanout)
    per_doc = occurrences.select(*KEY, F.col("__doc").alias("__holder"))
    for low, high in _batches(per_doc, batches):
        batch = per_doc
        if low is not None:
            batch = batch.where(F.col("__holder") > low)
        if high is not None:
            batch = batch.where(F.col("__holder") <= high)
        index.add(batch.groupBy(*KEY).agg(F.max("__holder").alias("__holder")))

    drops = (
        occurrences.join(index.holders(), KEY)
        .where(F.col("__doc") != F.col("__holder"))
        .groupBy("__doc", "__text_hash")
        .agg(F.collect_set("__at").alias("__drops"))
    )
    keyed = docs.withColumn("__text_hash", F.xxhash64(text_or_empty("text")))
    joined = keyed.join(
        drops.withColumnRenamed("__text_hash", "__dropped_from"),
        (F.col("doc_id") == F.col("__doc")) & (F.col("__text_hash") == F.col("__dropped_from")),
        "left",
    ).withColumn("__lines", F.split(text_or_empty("text"), "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drops"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("__lines", at)), "\n")
    untouched = F.col("__drops").isNull()
    return joined.withColumns(
        {
            "text": F.when(untouched, F.col("text")).otherwise(rest),
            "n_lines": F.size("__lines").cast("long"),
            "n_dropped": F.when(untouched, 0).otherwise(F.size("__drops")).cast("long"),
        }
    ).select(*(c for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")


def rewrite_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`drop_shared_lines` drops, in its own columns.

    ``n_chars``, where there is one, follows the new text. Documents that had text and lost all of
    it stay as empty documents.
    """
    counts = [c for c in ("n_lines", "n_dropped") if c in docs.columns]
    own = docs.withColumnsRenamed({c: f"__own_{c}" for c in counts})
    rest = drop_shared_lines(own).drop("n_lines", "n_dropped").withColumnsRenamed({f"__own_{c}": c for c in counts})
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        rest = rest.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))
    return rest
