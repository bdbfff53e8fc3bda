"""Find passages of benchmark items in a corpus.

A document is read in windows as long as each benchmark item. Windows and items get SimHash
fingerprints over their words, and the items' fingerprints are indexed by blocks of bits: two
fingerprints within the radius differ in at most two bits of some block, so the index finds every such
pair. The candidates are then verified by the exact weighted similarity of their five-word shingles.
The part of a window that surrounds a passage is left out of it, so a passage cut short by a few words
is found in a long text as it is on its own. A window that shares no shingle with any item of its length
has similarity zero, so only windows around shared shingles are fingerprinted. A document shorter than
an item that it shares a shingle with is one window, verified by the same similarity.

Documents are never shuffled. The benchmark is the stated query set: it is read in blocks of
bounded size, and each block is held against the whole corpus. Shingles are weighed over all items, so
the blocks do not change any similarity.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import store_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Fingerprint bits in which a window with the least similarity may differ from its item. Such a
#: window shares about nine words in ten, which puts 9 of 64 bits apart on average; 17 leaves
#: more than two standard deviations.
RADIUS = 17
#: Benchmark items that one pass over the corpus takes.
BLOCK_ITEMS = 20_000

_SEPARATORS = bytes(range(33)) + string.punctuation.encode() + b"\x7f"
_TO_SPACE = bytes(32 if i in _SEPARATORS else i for i in range(256))
#: The same words in a text as it stands: anything between ASCII white space and punctuation.
WORD = re.compile(f"[^\\x00-\\x20\\x7f{re.escape(string.punctuation)}]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().encode().translate(_TO_SPACE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * _ODD
        out ^= out >> np.uint64(29)
    return out


def item_shingles(hashes: np.ndarray) -> Counter:
    """The shingles of an item and their counts; an item under five words is one shingle."""
    return Counter(shingle_hashes(hashes, min(SHINGLE, len(hashes))).tolist())


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes."""
    bits = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(*windows.shape, 8), axis=2)
    majority = bits.sum(axis=1, dtype=np.int32) * 2 > windows.shape[1]
    return np.packbits(majority.reshape(len(windows), -1), axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Fingerprints by blocks of bits, each listed under all block values up to two bits away."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        n = radius // 3 + 1
        edges = [64 * i // n for i in range(n + 1)]
        self.blocks = []
        for low, high in zip(edges, edges[1:], strict=False):
            mask = np.uint64(((1 << high) - 1) ^ ((1 << low) - 1))
            bits = [1 << b for b in range(low, high)]
            changes = np.array([0, *bits, *(a | b for a, b in combinations(bits, 2))], np.uint64)
            keys = ((prints & mask)[:, None] ^ changes).ravel()
            order = np.argsort(keys)
            self.blocks.append((mask, (order // len(changes)).astype(np.int32), keys[order]))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, print) of positions that differ in ``radius`` bits or fewer."""
        pairs = [np.empty(0, np.int64)]
        for mask, order, keys in self.blocks:
            at = np.searchsorted(keys, queries & mask)
            count = np.searchsorted(keys, queries & mask, "right") - at
            query = np.repeat(np.arange(len(queries)), count)
            within = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(query * len(self.prints) + order[np.repeat(at, count) + within])
        query, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        near = np.bitwise_count(queries[query] ^ self.prints[item]) <= self.radius
        return query[near], item[near]


class Benchmark:
    """A block of benchmark items, indexed by length.

    ``total`` is the number of items in the whole benchmark, and ``shared`` gives the number of them
    that hold a shingle, for the block's shingles that more than one holds.
    """

    def __init__(self, items: Sequence[str], total: int, shared: Iterable[tuple[int, int]], radius: int = RADIUS):
        words = [hash_words(words_of(text)) for text in items]
        self.shingles = [item_shingles(w) for w in words]
        self.rare = math.log(1 + total)
        #: Shingles that many items share say less about any one of them.
        self.weights = dict.fromkeys((s for shingles in self.shingles for s in shingles), self.rare)
        self.weights |= {s: math.log(1 + total / n) for s, n in shared}
        self.members: dict[int, np.ndarray] = {}
        self.indexes: dict[int, HammingIndex] = {}
        for length in sorted({len(w) for w in words} - {0}):
            members = [i for i, w in enumerate(words) if len(w) == length]
            self.members[length] = np.array(members)
            self.indexes[length] = HammingIndex(fingerprints(np.stack([words[i] for i in members])), radius)
        # For each shingle size: the shingles, and the item length of each.
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {min(SHINGLE, n) for n in self.members}:
            own = [(len(w), c) for w, c in zip(words, self.shingles, strict=True) if len(w) and min(SHINGLE, len(w)) == size]
            keys, lengths = zip(*sorted({(shingle, length) for length, c in own for shingle in c}), strict=True)
            self.known[size] = np.array(keys, np.uint64), np.array(lengths)
        # The items that hold each full-sized shingle, and every item's length and weight.
        self.lengths = np.array([len(w) for w in words])
        self.totals = np.array([sum(n * self.weights[s] for s, n in c.items()) for c in self.shingles])
        held = sorted((s, i) for i, c in enumerate(self.shingles) if len(words[i]) >= SHINGLE for s in c)
        self.held = np.array([s for s, _ in held], np.uint64)
        self.holders = np.array([i for _, i in held], np.int64)
        self.held_weights = np.array([self.weights[s] for s, _ in held])

    def similarity(self, window: np.ndarray, item: int) -> tuple[float, int, int]:
        """Weighted Jaccard similarity of the item's shingles and those of the passage in the window.

        The passage reaches from the first to the last shingle that both have; its words' places in
        the window follow the similarity. Shingles that the item lacks weigh as much as the rarest.
        """
        size, theirs = min(SHINGLE, len(window)), self.shingles[item]
        own = shingle_hashes(window, size).tolist()
        common = [at for at, shingle in enumerate(own) if shingle in theirs]
        if not common:
            return 0.0, 0, 0
        passage = Counter(own[common[0] : common[-1] + 1])
        both = sum(n * self.weights[s] for s, n in (passage & theirs).items())
        more = sum(n * (self.weights[s] if s in theirs else self.rare) for s, n in (passage - theirs).items())
        return both / (self.totals[item] + more), common[0], common[-1] + size

    def longer_items(self, hashes: np.ndarray) -> list[int]:
        """Items longer than a document that share enough weight with it to be similar."""
        if len(hashes) >= self.lengths.max(initial=0):
            return []
        own = shingle_hashes(hashes, SHINGLE)
        low = np.searchsorted(self.held, own)
        count = np.searchsorted(self.held, own, "right") - low
        if not count.any():
            return []
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        # At least what both have in common, which must reach that share of the item alone.
        shared = np.bincount(self.holders[at], self.held_weights[at], len(self.lengths))
        enough = (shared > 0) & (shared >= (MIN_SIMILARITY - 1e-9) * self.totals)
        return np.flatnonzero(enough & (self.lengths > len(hashes))).tolist()

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``(item, first word, end word, similarity)``: each item's best window in a document."""
        best: dict[int, tuple[float, int, int]] = {}
        starts: dict[int, set[int]] = {}
        for size, (keys, lengths) in self.known.items():
            own = shingle_hashes(hashes, size)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            for at in np.flatnonzero(high > low).tolist():
                for length in set(lengths[low[at] : high[at]].tolist()):
                    starts.setdefault(length, set()).update(range(at + size - length, at + 1))
        for length, found in starts.items():
            # A longer text that ends inside an item is compared through its last whole window.
            first = np.array(sorted(s for s in found if 0 <= s <= len(hashes) - length), np.int64)
            for k in range(0, len(first), 4096):
                block = first[k : k + 4096]
                windows = hashes[block[:, None] + np.arange(length)]
                for query, near in zip(*self.indexes[length].search(fingerprints(windows)), strict=True):
                    item = int(self.members[length][near])
                    if (known := best.get(item, (0,))[0]) < 1:
                        alike, start, end = self.similarity(windows[query], item)
                        if alike > known:
                            best[item] = alike, int(block[query]) + start, int(block[query]) + end
        for item in self.longer_items(hashes):
            best[item] = max(best.get(item, (0.0, 0, 0)), self.similarity(hashes, item))
        return [(i, a, b, s) for i, (s, a, b) in best.items() if s >= MIN_SIMILARITY]


@lru_cache(maxsize=4)
def _benchmark(items: tuple[str, ...], total: int, shared: tuple[tuple[int, int], ...]) -> Benchmark:
    """One index for all tasks that a Python worker runs."""
    return Benchmark(items, total, shared)


def _held_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block`` and ``shingle`` for each distinct shingle of each item."""
    for batch in batches:
        for block, text in zip(batch.column("block").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held = np.array(list(item_shingles(hash_words(words_of(text)))), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(held), pa.int32()), pa.array(held)], ["block", "shingle"])


def _item_blocks(benchmark: DataFrame, block_items: int) -> Iterator[tuple[list, tuple]]:
    """Blocks of about ``block_items`` items: their ids, and what :func:`_benchmark` takes."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = items.count()
    blocks = -(-total // block_items)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))).cast("int"))
    shared = store_table(
        items.select("block", "text")
        .mapInArrow(_held_shingles, "block int, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
        .where("n > 1"),
        "shared-shingles",
    )
    for block in range(blocks):
        mine = sorted(map(tuple, items.where(F.col("block") == block).drop("block").collect()), key=str)
        counts = shared.where(F.array_contains("blocks", block)).select("shingle", "n").collect()
        # Shingle hashes are unsigned; Spark's integers are not.
        unsigned = tuple(sorted((shingle % 2**64, n) for shingle, n in counts))
        yield [i for i, _ in mine], (tuple(text for _, text in mine), total, unsigned)


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and benchmark item whose passage the document holds.

    Returns ``doc_id``, ``item_id``, ``similarity`` (0.8 to 1) and the passage's place in the
    text, ``start`` and ``end`` in characters. The best window of each pair is returned. NULL and
    empty texts and items match nothing. Items under five words are one shingle. Repeated rows of
    ``docs`` are each searched; repeated items count once. One pass over ``docs`` takes ``block_items``
    items, which changes no result.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, start long, end long"

    def search(ids: list, items: tuple):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _benchmark(*items)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    text = text.as_py() or ""
                    if found := index.find(hash_words(words_of(text))):
                        spans = [m.span() for m in WORD.finditer(text)]
                        rows += [(doc_id.as_py(), ids[i], s, spans[a][0], spans[b - 1][1]) for i, a, b, s in found]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                types = [batch.schema.field(0).type, id_type, pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "item_id", "similarity", "start", "end"],
                )

        id_type = pa.array(ids).type if kinds[1] not in ("int", "smallint", "tinyint") else pa.int32()
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(ids, items) for ids, items in _item_blocks(benchmark, block_items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that hold no passage of any benchmark item, with all their columns."""

    def clean(items: tuple):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _benchmark(*items)
            for batch in batches:
                keep = [not index.find(hash_words(words_of(x.as_py() or ""))) for x in batch.column("text")]
                yield batch.filter(pa.array(keep, pa.bool_()))

        return run

    for _, items in _item_blocks(benchmark, block_items):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
