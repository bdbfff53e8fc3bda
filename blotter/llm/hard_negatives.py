"""Mine hard negatives: rows of another label that score almost as well as an anchor's positives.

Vectors are whole numbers, so scores are exact and ties are real. A vector is cut into segments, and
each segment's mean and deviation are stored with it. For two segments of length m, the inner product
is m times the product of the means, plus or minus at most m times the product of the deviations.
Summed over the segments this bounds a score. Rows whose bounds rule them out are dropped, first by few
long segments, then by many short ones, and only the others are scored exactly.

The anchors are the stated query set. They are taken in blocks of bounded size, and each block is held
against all rows where they lie: the vectors are never shuffled. A task keeps only the best rows that it
has seen, so neither a frequent label nor a vector found in many rows gathers anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import store_table

#: Segments of a vector at each level of the summary, few to many.
LEVELS = (4, 16)
#: Anchors that one pass over the vectors takes.
BLOCK_ANCHORS = 2048
#: Vectors that a task holds at once.
ROWS_AT_ONCE = 8192
#: Whole-number scores up to this size are exact in double precision.
MAX_SCORE = float(1 << 53)


def segment_summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, both times the root of its length."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    if not len(length):
        return np.zeros((len(vectors), 0)), np.zeros((len(vectors), 0))
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / length
    spread = np.add.reduceat((vectors - np.repeat(mean, length, axis=1)) ** 2, edges[:-1], axis=1)
    return mean * np.sqrt(length), np.sqrt(spread)


def summarise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` (whole numbers: each component times ``scale``, rounded down) and
    ``summary`` (means and deviations of its segments, level by level), both as packed doubles.

    Rows without an id or label, or with a missing or non-finite component, are left out. Of rows that
    repeat an id, the one with the smallest label and vector counts. Shorter vectors are filled with zeros.
    """
    component = F.col("embedding").cast("array<double>")
    sound = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    kept = kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), component.alias("embedding"))).alias("row")
    )
    kept = store_table(kept.select("vec_id", "row.*"), "vectors")
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            values = np.zeros((batch.num_rows, width))
            values[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
            if len(values) and (values**2).sum(axis=1).max() >= MAX_SCORE:
                raise ValueError("Components are too large for exact scores; use a smaller scale.")
            summary = np.hstack([x for level in LEVELS for x in segment_summary(values, level)])
            packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (values, summary)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *packed], ["vec_id", "label", "vector", "summary"])

    return store_table(kept.mapInArrow(run, "vec_id long, label long, vector binary, summary binary"), "vector-summaries")


class Vectors:
    """Rows of :func:`summarise` as arrays: ids, labels, vectors and each level's means and deviations."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        widths = [min(level, vectors.shape[1]) for level in LEVELS]
        parts = np.split(summary, np.cumsum([w for w in widths for _ in "md"])[:-1], axis=1)
        self.levels = list(zip(parts[::2], parts[1::2], strict=True))

    @classmethod
    def unpack(cls, ids, labels, vectors: list[bytes], summary: list[bytes]) -> Vectors:
        array = lambda rows: np.frombuffer(b"".join(rows)).reshape(len(rows), -1)
        return cls(np.asarray(ids, np.int64), np.asarray(labels, np.int64), array(vectors), array(summary))

    def scores(self, anchor: int, rows: Vectors, wanted: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``rows``, of those ``wanted``, that score from ``low`` to ``high``, and their scores."""
        slack = 0.5  # scores are whole numbers, bounds are rounded
        for (mean, spread), (means, spreads) in zip(self.levels, rows.levels, strict=True):
            middle, width = means[wanted] @ mean[anchor], spreads[wanted] @ spread[anchor]
            wanted = wanted[(middle + width >= low - slack) & (middle - width <= high + slack)]
        exact = rows.vectors[wanted] @ self.vectors[anchor]
        within = (exact >= low) & (exact <= high)
        return wanted[within], exact[within]


class Best:
    """The ``size`` best ``(score, id)`` seen so far, the smaller id first among equal scores."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0), np.empty(0, np.int64)

    def least(self, floor: float) -> float:
        """The score that a further row needs."""
        return max(floor, self.scores[-1]) if len(self.scores) == self.size else floor

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.size:
            # Rows that tie with the last place stay in until the ids decide.
            enough = scores >= np.partition(scores, -self.size)[-self.size]
            scores, ids = scores[enough], ids[enough]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def _search(rows: DataFrame, anchors: Vectors, wants: list[list[tuple[int, float, float]]], same: bool, size: int) -> DataFrame:
    """Each task's best rows for every want ``(number, low, high)`` of every anchor.

    Rows have the anchor's label if ``same``, another one if not. Returns ``anchor_id``, ``want``,
    ``found_id`` and ``score``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(size) for _ in want] for want in wants]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                held = Vectors.unpack(*(c.slice(start, ROWS_AT_ONCE).to_pylist() for c in whole.columns))
                by_label = {label: np.flatnonzero((held.labels == label) == same) for label in set(anchors.labels.tolist())}
                for at, (want, tops) in enumerate(zip(wants, best, strict=True)):
                    if not want:
                        continue
                    low = min(top.least(floor) for top, (_, floor, _) in zip(tops, want, strict=True))
                    found, scores = anchors.scores(at, held, by_label[int(anchors.labels[at])], low, max(h for *_, h in want))
                    ids = held.ids[found]
                    for top, (_, floor, ceiling) in zip(tops, want, strict=True):
                        fits = (scores >= top.least(floor)) & (scores <= ceiling) & (ids != anchors.ids[at])
                        if fits.any():
                            top.add(scores[fits], ids[fits])
        flat = [
            (anchors.ids[at], number, top.ids, top.scores)
            for at, want in enumerate(wants)
            for (number, *_), top in zip(want, best[at], strict=True)
            if len(top.ids)
        ]
        if flat:
            counts = [len(ids) for *_, ids, _ in flat]
            columns = [np.repeat([f[i] for f in flat], counts) for i in (0, 1)]
            columns += [np.concatenate([f[i] for f in flat]) for i in (2, 3)]
            arrays = [pa.array(c.astype(np.int64)) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["anchor_id", "want", "found_id", "score"])

    found = rows.mapInArrow(run, "anchor_id long, want long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _anchor_blocks(rows: DataFrame, anchor: Column) -> Iterator[Vectors]:
    """The anchors in blocks of about :data:`BLOCK_ANCHORS`."""
    chosen = rows.where(anchor)
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    for block in range(blocks):
        held = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if held:
            yield Vectors.unpack(*zip(*held, strict=True))


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score less.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a condition on ``vec_id`` or
    ``label``. An anchor's positives are the ``positives`` best other rows of its label. A negative scores
    between ``band`` per cent of the positive. Scores are inner products of the whole-number vectors; of
    equal scores the smaller id comes first. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    :func:`summarise` says which rows take part. Anchors without another row of their label, and positives
    without a row in the band, give no rows. An empty table gives an empty table. Scores beyond 2^53
    could not be exact and fail the job.
    """
    rows = summarise(vectors, scale)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = []
    for block in _anchor_blocks(rows, anchor):
        everything = [[(0, -MAX_SCORE, MAX_SCORE)]] * len(block.ids)
        best = _search(rows, block, everything, True, positives).select(
            "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        best = store_table(best, "positives")
        place = {anchor_id: at for at, anchor_id in enumerate(block.ids.tolist())}
        wants: list[list[tuple[int, float, float]]] = [[] for _ in place]
        for anchor_id, positive_id, score in best.collect():
            low, high = -(-band[0] * score // 100), band[1] * score // 100
            if low <= high:
                wants[place[anchor_id]].append((positive_id, low, high))
        negative = _search(rows, block, wants, False, negatives)
        found.append(
            negative.withColumnRenamed("want", "positive_id")
            .join(best, ["anchor_id", "positive_id"])
            .select(
                "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"),
            )
        )
    return reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], schema)
