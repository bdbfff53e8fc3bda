"""Pack indivisible groups of rows into shards by best-fit decreasing.

Groups are taken from the largest to the smallest, and each goes to the shard with the least room
that still holds it. The shards with room stand in a balanced tree ordered by what is left in
them. Groups of equal size are placed together, so the plan is made from a histogram of group
sizes, which stays small for any number of groups. Only a group that no shard could hold is split first,
such as one text copied into a third of all rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import fingerprint_pair, text_or_empty
from blotter.session import store_table

GROUP = ["__group_a", "__group_b"]
#: Sizes are rounded up to this many steps within each power of two; below it they are exact.
SIZE_STEPS = 4096
#: Pieces of a group that exceeds a shard hold at most this part of one.
PIECE_PART = 0.125


@dataclass
class _Node:
    key: tuple[int, int]
    weight: float
    left: _Node | None = None
    right: _Node | None = None


class RoomTree:
    """Shards ordered by their room in a treap, which random weights keep balanced."""

    def __init__(self, seed: int = 1):
        self.root: _Node | None = None
        self._weights = random.Random(seed)

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        rest, node.left = self._split(node.left, key)
        return rest, node

    def _join(self, a: _Node | None, b: _Node | None) -> _Node | None:
        if a is None or b is None:
            return a or b
        if a.weight > b.weight:
            a.right = self._join(a.right, b)
            return a
        b.left = self._join(a, b.left)
        return b

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, _Node((room, shard), self._weights.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that ``size`` fits in."""
        node, found = self.root, None
        while node:
            if node.key[0] >= size:
                node, found = node.left, node.key
            else:
                node = node.right
        if found:
            low, rest = self._split(self.root, found)
            _, high = self._split(rest, (found[0], found[1] + 1))
            self.root = self._join(low, high)
        return found


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """Pack ``(size, count)`` classes, largest first, into shards of fixed capacity.

    Returns ``(count, shard)`` runs in the order of the classes: so many groups in a row go to
    that shard. No shard holds more than ``capacity``.
    """
    tree, shards, runs = RoomTree(), 0, []
    for size, count in sizes:
        while count:
            room, shard = tree.take_tightest(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            fits = min(count, room // size)
            if not fits:
                raise ValueError(f"A group of {size} is larger than a shard of {capacity}.")
            runs.append((fits, shard))
            count -= fits
            tree.add(room - fits * size, shard)
    return runs


def pack_into(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """The runs of :func:`best_fit_decreasing` at the least capacity that needs no more shards."""
    total = sum(s * n for s, n in sizes)
    low = max([-(-total // shards), *(s for s, _ in sizes[:1])])
    high = low + max((s for s, _ in sizes[:1]), default=0)
    best = None
    while low <= high:
        middle = (low + high) // 2
        runs = best_fit_decreasing(sizes, max(1, middle))
        if max((shard for _, shard in runs), default=0) < shards:
            best, high = runs, middle - 1
        else:
            low = middle + 1
            high = high if best or low <= high else 2 * low
    return best


def size_class(size: Column) -> Column:
    """The size rounded up to :data:`SIZE_STEPS` steps within its power of two."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(size.cast("double")))) / SIZE_STEPS)
    return (F.ceil(size / step) * step).cast("long")


def numbered(rows: DataFrame, column: str, *order: Column | str) -> DataFrame:
    """Number all rows from 0 in ``order`` without gathering them: ranges are sorted by separate
    tasks, and each adds the number of rows in the ranges before its own."""
    at = F.monotonically_increasing_id()
    held = store_table(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", at), "numbered-rows"
    )
    part = F.shiftright("__at", 33)
    before, offsets = 0, {}
    for number, count in sorted(map(tuple, held.groupBy(part).count().collect())):
        offsets[number] = before
        before += count
    frame = held.sparkSession.createDataFrame(sorted(offsets.items()), "__part long, __before long")
    return (
        held.join(F.broadcast(frame), part == F.col("__part"))
        .withColumn(column, F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1))
        .drop("__at", "__part", "__before")
    )


def pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for its record), ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard, without gaps from 0. Equal texts stay together
    unless they exceed a shard's fair share of all bytes. NULL texts have no bytes and are equal to
    empty ones. Every row of a repeated ``doc_id`` is packed. An empty table gives an empty table.
    """
    text = text_or_empty("text")
    a, b = fingerprint_pair(text)
    rows = store_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            a.alias(GROUP[0]),
            b.alias(GROUP[1]),
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = total / shards
    piece_bytes = max(1.0, fair * PIECE_PART)
    groups = rows.groupBy(*GROUP).agg(F.sum("size").alias("__bytes"))
    split = groups.where(F.col("__bytes") > fair).select(
        *GROUP, F.ceil(2 * F.col("__bytes") / piece_bytes).cast("long").alias("__pieces")
    )
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.col("__pieces")), F.lit(0))
    pieced = rows.join(store_table(split, "split-groups"), GROUP, "left").withColumn("__piece", piece).drop("__pieces")
    pieced = store_table(pieced, "group-pieces")
    items = pieced.groupBy(*GROUP, "__piece").agg(size_class(F.sum("size")).alias("__class"))
    items = numbered(items, "__rank", F.col("__class").desc(), *GROUP, "__piece")

    sizes = sorted(map(tuple, items.groupBy("__class").count().collect()), reverse=True)
    runs = pack_into(sizes, shards) if sizes else []
    ends, homes = np.cumsum([n for n, _ in runs]), np.array([s for _, s in runs], np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = homes[np.searchsorted(ends, batch.column("__rank").to_numpy(), "right")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shard)], [*GROUP, "__piece", "shard"])

    placed = items.select(*GROUP, "__piece", "__rank").mapInArrow(
        place, f"{GROUP[0]} long, {GROUP[1]} long, __piece long, shard int"
    )
    sharded = pieced.join(placed, [*GROUP, "__piece"]).select("doc_id", "size", "text_crc32", "shard")
    slots = numbered(sharded, "__slot", "shard", F.xxhash64("doc_id"), "doc_id")
    firsts = slots.groupBy("shard").agg(F.min("__slot").alias("__first"))
    return slots.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("__slot") - F.col("__first")).alias("slot")
    )
