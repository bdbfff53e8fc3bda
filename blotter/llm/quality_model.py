"""A quality classifier: kernel ridge scores with isotonic calibration.

Random Fourier features approximate a Gaussian kernel over a few document statistics. Tasks sum
the normal equations of their own labelled rows; only these sums, as large at any corpus size,
reach the session, where the ridge weights are solved for. A fifth of the labelled rows is kept
out of the fit and calibrates the scores: pooled adjacent violators over a histogram of scores
make them rise with the share of good documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import store_table

STATISTICS = [
    "log_bytes",
    "mean_word_bytes",
    "distinct_word_share",
    "repeated_next_word_share",
    "distinct_line_share",
    "words_per_line",
    "upper_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "punctuation_share",
    "bar_share",
]
#: Random features, kernel width (in standard deviations over the root of the number of
#: statistics) and ridge penalty for each labelled row.
FEATURES, WIDTH, PENALTY = 192, 1.0, 1e-4
#: Cells of the score histogram that calibration pools.
CELLS = 512
#: Groups in which tasks' sums meet before they are sent to the session.
SUM_GROUPS = 16


def statistics_of(raw: bytes) -> list[float]:
    """:data:`STATISTICS` of a UTF-8 text; shares are of its bytes without white space."""
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size, n = sum(map(len, words)) or 1, len(words) or 1
    share = lambda characters: (len(raw) - len(raw.translate(None, characters))) / size
    return [
        np.log1p(len(raw)),
        size / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / (len(lines) or 1),
        np.log1p(n / (len(lines) or 1)),
        share(string.ascii_uppercase.encode()),
        share(string.digits.encode()),
        share(b"#*$%&<>"),
        share(b"!"),
        share(b".,;:?"),
        share(b"|"),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; NULL counts as the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics_of(x.as_py() or b"") for x in batch.column(1)]
            found = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, statistics array<double>")


@dataclass
class QualityModel:
    """Scores of statistics, 0 to 1; ``steps`` and ``shares`` are the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.shares)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _summed(rows: DataFrame, terms) -> np.ndarray:
    """The sum of ``terms(statistics, labels)``, an array, over all batches of ``rows``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(_matrix(b.column(0)), b.column(1).to_numpy()) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_py()) for b in batches for x in b.column(0))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = rows.mapInArrow(partial, "part binary").repartition(SUM_GROUPS).mapInArrow(joined, "part binary")
    return sum(np.frombuffer(row[0]) for row in parts.collect())


def _isotonic(good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Middle cell and share of good rows of each pool, shares rising."""
    pools: list[list[float]] = []
    for cell in np.flatnonzero(total):
        pools.append([good[cell], total[cell], cell * total[cell]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    good, total, cells = np.array(pools).T
    # One row of either kind is added to each pool, so that few rows never mean certainty.
    return cells / total, np.maximum.accumulate((good + good.sum() / total.sum()) / (total + 1))


def fit_quality_model(labelled: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit on all rows of ``labelled`` (``statistics``, ``quality``, ``calibrates``); None without rows."""
    count = len(STATISTICS)
    moments = labelled.agg(
        *(f(F.get("statistics", F.lit(i))) for i in range(count) for f in (F.avg, F.stddev_pop)), F.count("*")
    ).first()
    if not moments[-1]:
        return None
    random = np.random.default_rng(seed)
    deviation = np.array(moments[1:-1:2])
    model = QualityModel(
        mean=np.array(moments[0:-1:2]),
        deviation=np.where(deviation > 1e-9, deviation, 1.0),
        directions=random.normal(size=(count, FEATURES)) / (WIDTH * np.sqrt(count)),
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        steps=np.array([0.0, 1.0]),
        shares=np.array([0.0, 1.0]),
    )

    def equations(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        x = model.features(rows)
        return np.hstack([x.T @ x, (x.T @ labels)[:, None], np.full((x.shape[1], 1), len(rows))]).ravel()

    columns = ["statistics", F.col("quality").cast("double")]
    fits = labelled.where("not calibrates").select(columns)
    sums = _summed(fits, equations)
    if np.isscalar(sums):
        return None
    sums = sums.reshape(FEATURES + 1, -1)
    penalty = PENALTY * sums[0, -1] * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(sums[:, :-2] + penalty, sums[:, -2])

    def histogram(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        cells = np.clip((model.raw(rows) + 0.5) / 2 * CELLS, 0, CELLS - 1).astype(int)
        return np.concatenate([np.bincount(cells, labels, CELLS), np.bincount(cells, minlength=CELLS)]).astype(float)

    held = _summed(labelled.where("calibrates").select(columns), histogram)
    if not np.isscalar(held):
        cells, shares = _isotonic(held[:CELLS], held[CELLS:])
        steps = (cells + 0.5) / CELLS * 2 - 0.5
        # Beyond the outer pools the curve runs on to 0 and 1, so that scores still tell rows apart.
        model.steps = np.concatenate([[steps[0] - 1], steps, [steps[-1] + 1]])
        model.shares = np.concatenate([[0], shares, [1]])
    return model


def held_out(doc_id: Column | str, parts: int = 4, part: int = 2) -> Column:
    """Whether a document's label is kept from the model: by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % parts == part


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents that are not
    held out, and from their texts alone. Higher scores mean that quality 1 is likelier. NULL and
    empty texts are scored like any other. Labels that are NULL teach nothing; with nothing to
    learn from, every score is 0.5.
    """
    found = store_table(document_statistics(docs), "quality-statistics")
    labelled = found.join(labels.select("doc_id", "quality"), "doc_id").where(
        F.col("quality").isNotNull() & ~held_out("doc_id")
    )
    calibrates = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0
    model = fit_quality_model(store_table(labelled.withColumn("calibrates", calibrates), "labelled-quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(1))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = found.mapInArrow(run, f"doc_id {found.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
