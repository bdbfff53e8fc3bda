"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority over the hashes of its word shingles. Two
fingerprints link if they differ in ``radius`` bits or fewer. Structured bit masks find all links:
give each bit position a vector of radius + 1 bits, and let mask v hold the positions whose vector
has an odd product with v. Any ``radius`` differing positions leave some v that misses all of
them, so every linked pair agrees on all bits of at least one of the 2^(radius+1) - 1 masks.

Copies share one fingerprint and are joined before anything else. A mask's bucket that is still
crowded is dealt out again by a second family of masks over the bits its first mask left open.
About 15 open bits are left then, so no task ever compares more than some ten thousand
fingerprints, and still no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import fingerprint_pair, text_or_empty
from blotter.operators.components import connected_components
from blotter.session import store_table

BITS = 64
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Shingles count as often as they occur. A text with fewer words is one shingle; a text without
    words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = len(words) - shingle_words + 1
    spans = zip(starts[:last].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, 65_536):
        block = hashes[at : at + 65_536]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(counts * 2 > last, bitorder="little").tobytes(), "little")


def document_fingerprints(docs: DataFrame, shingle_words: int, *carried: str) -> DataFrame:
    """``doc_id``, ``carried`` columns and ``__print`` (the fingerprint's bits as a signed long) of every document."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            found = np.fromiter((simhash(x.as_py() or b"", shingle_words) for x in texts), np.uint64)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found.view(np.int64))], [*names, "__print"])

    names = ["doc_id", *carried]
    types = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(*names, F.col("text").cast("binary")).mapInArrow(prints, f"{types}, __print long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``: for any ``radius`` of them, some mask holds none."""
    size = 2 ** (radius + 1) - 1
    vectors = {p: 1 + i % size for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (vectors[p] & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _buckets(prints: DataFrame, radius: int, crowded: int) -> DataFrame:
    """``__mask``, ``__bits`` and ``__print``: the buckets in which links are to be looked for."""
    masks = covering_masks(list(range(BITS)), radius)
    first = prints.select(
        "__print", F.posexplode(F.array(*(F.col("__print").bitwiseAND(_signed(m)) for m in masks))).alias("__mask", "__bits")
    )
    sizes = first.groupBy("__mask", "__bits").count().where("count > 1")
    first = first.join(store_table(sizes, "bucket-sizes"), ["__mask", "__bits"])
    # A second family for each first mask, over the bits that it leaves open.
    finer = F.array(
        *(
            F.array(*(F.lit(_signed(m | f)) for f in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)))
            for m in masks
        )
    )
    second = first.where(F.col("count") > crowded).select(
        "__print", "__mask", F.posexplode(F.get(finer, F.col("__mask"))).alias("__finer", "__kept")
    )
    return (
        first.where(F.col("count") <= crowded)
        .select("__mask", "__bits", "__print")
        .union(
            second.select(
                (1000 * (F.col("__mask") + 1) + F.col("__finer")).alias("__mask"),
                F.col("__print").bitwiseAND(F.col("__kept")).alias("__bits"),
                "__print",
            )
        )
    )


def linking_forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges, fewer than there are fingerprints, that connect all that links of ``radius`` connect."""
    left, right = [], []
    rest = prints
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            at, reached = reached[-1], reached[:-1]
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                right.append(rest[near])
                left.append(np.full(len(right[-1]), at))
                reached, rest = np.concatenate([reached, right[-1]]), rest[~near]
    none = np.empty(0, prints.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """Edges between fingerprints of a bucket; buckets arrive whole and one after the other."""

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            mask, bits, prints = held
            if not len(mask):
                continue
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])) + 1
            # The last bucket may go on in the next batch.
            edges = np.concatenate([[0], cuts, [] if batch is not None else [len(mask)]]).astype(np.int64)
            held = [h[edges[-1] :] for h in held]
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius
            left, right = [prints[pairs[near]]], [prints[pairs[near] + 1]]
            for k in np.flatnonzero(sizes > 2):
                a, b = linking_forest(prints[edges[k] : edges[k + 1]], radius)
                left.append(a)
                right.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    return (
        buckets.repartition("__mask", "__bits")
        .sortWithinPartitions("__mask", "__bits")
        .select(F.col("__mask").cast("long"), "__bits", "__print")
        .mapInArrow(forests, "a long, b long")
        .distinct()
    )


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, crowded: int = 4096) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the document itself
    included. NULL and empty texts have fingerprint zero and link like any other. A row without a
    ``doc_id`` takes no part in linking and gets the component of its fingerprint, if there is
    one. Rows that repeat a ``doc_id`` are all returned. An empty table gives an empty table.
    """
    return _grouped(document_fingerprints(docs, shingle_words), radius, crowded).select(
        "doc_id", F.lpad(F.lower(F.hex("__print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _grouped(prints: DataFrame, radius: int, crowded: int = 4096) -> DataFrame:
    """The rows of :func:`document_fingerprints` with their ``component_id``."""
    prints = store_table(prints, "fingerprints")
    # One node per fingerprint, named by its smallest document; copies need no links.
    nodes = store_table(
        prints.where(F.col("doc_id").isNotNull()).groupBy("__print").agg(F.min("doc_id").alias("__node")),
        "fingerprint-nodes",
    )
    links = _links(_buckets(nodes.select("__print"), radius, crowded), radius)
    edges = links.join(nodes.toDF("a", "__a"), "a").join(nodes.toDF("b", "__b"), "b").select("__a", "__b")
    members = connected_components(edges)
    named = nodes.join(members.toDF("__node", "__smallest"), "__node", "left").select(
        "__print", F.coalesce("__smallest", "__node").alias("component_id")
    )
    return prints.join(named, "__print", "left")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ``doc_id``, all columns kept.

    Rows are told apart by their id and text together. So rows that repeat an id with other texts are judged
    each by its own text, and of rows that repeat both, one stays. Documents without a ``doc_id`` belong to
    no group and stay.
    """
    key = ["doc_id", "__text_a", "__text_b"]
    columns = dict(zip(key[1:], fingerprint_pair(text_or_empty("text")), strict=True))
    keyed = docs.withColumns(columns)
    rows = _grouped(document_fingerprints(keyed, shingle_words, *key[1:]), radius).where(F.col("doc_id").isNotNull())
    rows = rows.groupBy("component_id", *key).agg(F.count("*").alias("__rows"))
    first = rows.groupBy(F.col("component_id").alias("__group")).agg(F.min(F.struct(*key)).alias("__first"))
    judged = rows.join(first, F.col("component_id") == F.col("__group"))
    stays = F.struct(*key) == F.col("__first")
    judged = store_table(judged.select(*key, stays.alias("__stays"), "__rows").where("NOT __stays OR __rows > 1"), "copies")
    kept = keyed.join(judged.where("NOT __stays"), key, "left_anti")
    repeated = judged.where("__stays").select(*key)
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_semi").dropDuplicates(key)
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(docs.columns)
