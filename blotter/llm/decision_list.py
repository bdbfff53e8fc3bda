"""Decision lists learned by sequential covering, and the quality rules made from one.

Each rule is a conjunction of thresholds that marks rows for rejection. A rule grows one
threshold at a time by information gain on one part of the labelled rows and is then cut back to
the prefix that does best on the other part. The rows it covers leave the training set, and the
next rule is grown on the rest. Spark counts the rows of each threshold; the session only ever
sees those counts, which are as many at any corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text_statistics import RATIOS, with_text_statistics
from blotter.session import store_table


@dataclass(frozen=True)
class Threshold:
    """``feature > bound`` if above, else ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        return F.col(self.feature) > self.bound if self.above else F.col(self.feature) <= self.bound

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound:.4g}"


@dataclass
class DecisionList:
    """Conjunctions tried in order; a row that none covers gets the verdict True."""

    rules: list[list[Threshold]] = field(default_factory=list)

    def verdict(self) -> Column:
        """The list as one ordered conditional expression: False where a rule rejects the row."""
        cases = None
        for rule in self.rules:
            covers = reduce(Column.__and__, (t.column() for t in rule))
            cases = F.when(covers, False) if cases is None else cases.when(covers, False)
        return F.lit(True) if cases is None else cases.otherwise(True)

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, rule)) for rule in self.rules) or "keep all"


def _gain(good: int, bad: int, before: float) -> float:
    """Information gained on the rows to reject by narrowing the cover to these counts."""
    return bad * (math.log2(bad / (good + bad)) - before) if bad else 0.0


def learn_decision_list(
    rows: DataFrame,
    features: list[str],
    keep: str,
    split_by: str,
    cuts: int = 32,
    max_rules: int = 12,
    max_thresholds: int = 4,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn which rows to reject from ``keep`` (1 or True: keep, 0 or False: reject).

    Thresholds lie between ``cuts`` quantiles of each feature in either class. A third of the rows, chosen by the hash of
    ``split_by``, prunes. Covering ends when the next rule rejects fewer than ``min_precision``
    rightly on the pruning part, or after ``max_rules``. Rows without a label are left out; with
    no row to reject the list is empty and keeps everything.
    """
    rows = rows.where(F.col(keep).isNotNull()).select(
        *features,
        F.col(keep).cast("int").alias("__keep"),
        (F.pmod(F.xxhash64(F.lit("prune"), split_by), F.lit(3)) == 0).alias("__prunes"),
    )
    marks = [(i + 0.5) / cuts for i in range(cuts)]
    # Quantiles of both classes, so that a rare class has thresholds of its own.
    found = rows.groupBy("__keep").agg(*(F.percentile_approx(f, marks, 10_000).alias(f) for f in features)).collect()
    seen = {f: sorted({b for row in found for b in row[f] or [] if b is not None}) for f in features}
    # A threshold lies halfway between two values, so that it favours neither side.
    bounds = {f: [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)] for f, values in seen.items()}
    # From here on a feature is the number of bounds below its value.
    bounds = {f: bs for f, bs in bounds.items() if bs}
    rows = store_table(
        rows.select("__keep", "__prunes", *(_bin(f, bs).alias(f) for f, bs in bounds.items())), "binned-statistics"
    )
    rules: list[list[Threshold]] = []
    rest = rows
    for _ in range(max_rules):
        rule: list[Threshold] = []
        covered: list[Column] = []
        steps: list[tuple[int, int]] = []  # rightly and wrongly rejected rows of the pruning part
        before = None
        while len(rule) < max_thresholds:
            counts = _count_below(reduce(DataFrame.where, covered, rest), {f: len(bs) for f, bs in bounds.items()})
            if not counts:
                break
            (bad, good), _ = next(iter(counts.values()))[-1]
            if not bad:
                break
            before = math.log2(bad / (bad + good)) if before is None else before
            options = []
            for feature, below in counts.items():
                for at, part in enumerate(below[:-1]):
                    over = [[w - p for w, p in zip(*x, strict=True)] for x in zip(below[-1], part, strict=True)]
                    for above, ((bad, good), prune) in ((False, part), (True, over)):
                        options.append((_gain(good, bad, before), feature, above, at, bad, good, prune))
            # Among equals, the threshold that rejects the fewest good rows of the other part wins,
            # then the one that rejects least beyond the rows seen.
            gain, feature, above, at, bad, good, prune = max(
                options, key=lambda x: (x[0], -x[6][1], x[3] if x[2] else -x[3], x[1])
            )
            if gain <= 1e-9:
                break
            rule.append(Threshold(feature, above, bounds[feature][at]))
            covered.append(F.col(feature) > at if above else F.col(feature) <= at)
            steps.append(tuple(prune))
            before = math.log2(bad / (bad + good))
            if not good:
                break
        if not rule:
            break
        worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in steps]
        best = max(range(len(rule)), key=lambda i: (round(worth[i], 3), -i))
        bad, good = steps[best]
        if not bad or bad < min_precision * (bad + good):
            break
        rules.append(rule[: best + 1])
        rest = rest.where(~reduce(Column.__and__, covered[: best + 1]))
    return DecisionList(rules)


def _bin(feature: str, bounds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col(feature)))


def _count_below(rows: DataFrame, bounds: dict[str, int]) -> dict[str, list]:
    """For each feature and bound, and last for all rows: ``((bad, good), (bad, good))`` of the
    growing and the pruning part among rows at or below the bound."""
    cell = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in bounds)))
    counted = rows.select(cell.alias("cell"), "__prunes", "__keep").groupBy("cell", "__prunes", "__keep").count()
    found = {(*r["cell"], r["__prunes"], r["__keep"]): r["count"] for r in counted.collect()}
    out = {}
    for feature, n in bounds.items() if found else ():
        total, out[feature] = [[0, 0], [0, 0]], []
        for at in range(n + 1):
            total = [[total[p][k] + found.get((feature, at, bool(p), k), 0) for k in (0, 1)] for p in (0, 1)]
            out[feature].append(total)
    return out


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn when to reject a document from ``labels`` (``doc_id``, ``quality``)."""
    labelled = statistics.join(labels.select("doc_id", "quality"), "doc_id")
    return learn_decision_list(store_table(labelled, "labelled-statistics"), RATIOS, "quality", "doc_id")


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def judge_quality(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents' statistics.

    A document is kept if it passes the fixed limits and no learned rule rejects it. Documents
    without labels are judged like the others. Without any labels only the fixed limits hold.
    """
    rules = learn_quality_rules(statistics, labels)
    judged = statistics.withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & rules.verdict())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with their own columns only.

    Rules are learned from the statistics alone. The documents are then filtered in place by one
    conditional expression, so their texts are never shuffled.
    """
    ids = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    statistics = store_table(with_text_statistics(ids).drop("text"), "text-statistics")
    rules = learn_quality_rules(statistics, labels)
    own = docs.select(F.col("text"), F.struct("*").alias("__row"))
    # The verdict is exploded because a filter on it would be pushed below the statistics, which
    # would then be computed anew inside the filter for each of their uses.
    kept = F.explode(F.array(~base_failed() & rules.verdict())).alias("__kept")
    return with_text_statistics(own).select("__row", kept).where("__kept").select("__row.*")
