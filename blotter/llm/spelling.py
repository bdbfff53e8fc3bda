"""Group the spellings of a word by composing automata.

The near pairs of a vocabulary are what the composition of three machines accepts: the vocabulary's
minimised acceptor, a transducer that makes exactly one edit, and the acceptor again. Before the
edit both words follow the same arcs, so all pairs that share their first letters lie behind one
state. The vocabulary is dealt out by these states, and each part composes its own acceptor. Pairs
whose edit comes earlier agree on everything after it and are found in parts by that common end.

A part that is too large is dealt out again by more letters, so no task holds more than a bounded
number of words with the same beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import lower_ascii
from blotter.session import store_table

RUN = r"[A-Za-zÀ-ÿ]{%d,}+"
#: Letters by which each level of parts is told apart.
STEP = 4
#: A part with more words than this is dealt out again.
PART_WORDS = 20_000


class Acceptor:
    """The minimised acceptor of sorted, distinct words. Unbranched chains are one arc.

    ``states[i]`` is ``(final, {first letter: (label, target state)})``; equal states are merged.
    """

    def __init__(self, words: list[str]):
        self.states: list[tuple[bool, dict[str, tuple[str, int]]]] = []
        self._known: dict[tuple, int] = {}
        path: list[list] = [[0, False, {}]]  # depth, final, arcs of the states along the last word
        last = ""
        for word in words:
            self._close(path, last, len(commonprefix([last, word])))
            if len(word) > path[-1][0]:
                path.append([len(word), True, {}])
            else:
                path[-1][1] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0][1:])

    def _state(self, final: bool, arcs: dict[str, tuple[str, int]]) -> int:
        key = final, tuple(arcs.values())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append((final, arcs))
        return self._known[key]

    def _close(self, path: list[list], word: str, depth: int) -> None:
        """Finish the states of the last word that lie deeper than ``depth``."""
        while path[-1][0] > depth:
            end, final, arcs = path.pop()
            if path[-1][0] < depth:
                path.append([depth, False, {}])
            start = path[-1][0]
            path[-1][2][word[start]] = word[start:end], self._state(final, arcs)

    def common(self, a: tuple[str, int], b: tuple[str, int], but: str = "") -> Iterator[str]:
        """The endings that both places accept, a place being the rest of an arc and its target.

        ``but`` is a letter with which they must not begin.
        """
        work = [("", a, b)]
        while work:
            so_far, (left, p), (right, q) = work.pop()
            n = min(len(left), len(right))
            if left[:n] != right[:n]:
                continue
            so_far, left, right = so_far + left[:n], left[n:], right[n:]
            if but and so_far[:1] == but:
                continue
            (final_p, arcs_p), (final_q, arcs_q) = self.states[p], self.states[q]
            if left or right:
                # One place is inside an arc, the other at a state.
                rest, arcs = (left, arcs_q) if left else (right, arcs_p)
                if rest[0] in arcs:
                    work.append((so_far, (left, p) if left else arcs_p[rest[0]], (right, q) if right else arcs_q[rest[0]]))
                continue
            if final_p and final_q:
                yield so_far
            work += [(so_far, arc, arcs_q[letter]) for letter, arc in arcs_p.items() if letter in arcs_q]

    def one_edit(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from ``state`` that differ in one edit at its very beginning."""
        arcs, found = list(self.states[state][1].items()), []
        for i, (letter, (label, target)) in enumerate(arcs):
            after = label[1:], target
            for other, (label_b, target_b) in arcs[:i]:
                found += [(letter + end, other + end) for end in self.common(after, (label_b[1:], target_b))]
            # The longer word has the letter once more. If its next letter is the same, the pair is
            # found where the repeat ends.
            found += [(letter + end, end) for end in self.common(after, ("", state), but=letter)]
        return found

    def pairs(self) -> Iterator[tuple[str, str]]:
        """All unordered pairs of accepted words that are exactly one edit apart."""
        edits: dict[int, list[tuple[str, str]]] = {}
        work = [("", self.start)]
        while work:
            so_far, state = work.pop()
            if state not in edits:
                edits[state] = self.one_edit(state)
            for a, b in edits[state]:
                yield so_far + a, so_far + b
            work += [(so_far + label, target) for label, target in self.states[state][1].values()]


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in ``text``, A-Z lower-cased, and how often each occurs."""
    runs = F.regexp_extract_all("text", F.lit(RUN % min_letters), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return words.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _dealt(words: DataFrame, shared: int) -> DataFrame:
    """The parts of each word whose first ``shared`` letters are dealt with: ``part``, ``deeper`` and the ``rest``.

    Words near each other meet in the part of their next letters if these agree. Otherwise the edit lies
    in them, and the words agree on all that follows, one letter later in the longer word.
    """
    word, until = F.col("word"), shared + STEP
    first = F.substring(word, 1, shared)

    def part(deeper: bool, key, rest):
        return F.struct(key.alias("part"), F.lit(deeper).alias("deeper"), rest.alias("rest"))

    def behind(letters: int):
        key = F.concat(F.lit("-"), first, F.lit("-"), F.substring(word, F.lit(letters + 1), F.char_length(word)))
        return part(False, key, F.substring(word, shared + 1, letters - shared))

    ahead = part(True, F.substring(word, 1, until), F.substring(word, F.lit(until + 1), F.char_length(word)))
    parts = F.array(behind(until), behind(until + 1))
    parts = F.when(F.char_length(word) > until, F.concat(parts, F.array(ahead))).otherwise(parts)
    return words.select("word", "n", F.explode(parts).alias("p")).select("word", "n", "p.*")


def _compose(parts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all near words, each part's words being composed together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                held = rows if held is None else pa.concat_tables([held, rows])
            if held is None or not held.num_rows:
                continue
            keys = held.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            # The last part may go on in the next batch.
            edges = [0, *cuts.tolist(), *([] if batch is not None else [len(keys)])]
            whole = held.slice(0, edges[-1]).to_pydict()
            held = held.slice(edges[-1])
            found: list[tuple[str, str, int]] = []
            for start, end in zip(edges, edges[1:], strict=False):
                if end - start > 1:
                    own = {whole["rest"][i]: (whole["word"][i], whole["n"][i]) for i in range(start, end)}
                    for a, b in Acceptor(sorted(own)).pairs():
                        (word, n), (near, near_n) = own[a], own[b]
                        found += [(word, near, near_n), (near, word, n)]
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            types = pa.string(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "near_n"]
            )

    dealt = parts.select("word", "n", "part", "rest").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that are exactly one edit apart, both ways.

    ``words`` has distinct ``word`` and its count ``n``. An edit inserts, deletes or replaces one code point.
    """
    found, shared = [], 0
    while True:
        parts = _dealt(words, shared)
        sizes = parts.where("deeper").groupBy("part").count().where(F.col("count") > part_words).select("part")
        crowded = store_table(sizes, "crowded-parts")
        if crowded.isEmpty():
            found.append(_compose(parts))
            break
        found.append(_compose(parts.join(crowded, "part", "left_anti")))
        words = store_table(parts.where("deeper").join(crowded, "part", "left_semi").select("word", "n"), "crowded-words")
        shared += STEP
    # A pair whose edit can be read in two places may lie in two parts.
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole.distinct()


def group_spellings(words: DataFrame, times: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """Every word with the spelling that it is probably a variant of.

    ``words`` has ``word`` and ``n``, such as :func:`word_counts` gives. Returns ``word``, ``form`` (its
    most frequent near word, the smallest in code-point order of equals, if that is at least ``times`` as
    frequent), ``root`` (the last word reached by following forms), ``n``, ``n_near`` and ``form_n``.
    Words without a form are their own root. Rows that repeat a word are added up, and NULL words are left
    out. An empty table gives an empty table.
    """
    words = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
    words = store_table(words, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    nearest = near_words(words, part_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(nearest, "word", "left")
    frequent = -F.col("best.rank") >= times * F.col("n")
    found = store_table(
        found.select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the way covered; a form is ``times`` as frequent, so ways are short.
        roots = store_table(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
