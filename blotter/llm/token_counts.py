"""Exact token counts of whole documents without making their token ids.

A byte-level tokenizer never merges across pre-tokens, so a document has as many tokens as its
pre-tokens have together. Texts repeat most of their pre-tokens. Each distinct one is therefore
tokenized once for the whole corpus, and the counts are joined to how often each document holds it.

Documents are taken in chunks that share a list of pre-tokens. Only these lists are shuffled, so a
word that stands in every document adds one row per chunk, not one per document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.byte_bpe import SPLIT_PATTERN
from blotter.session import store_table

#: Characters of text after which a chunk is closed.
CHUNK_CHARACTERS = 16_000_000
#: Characters that every Unicode version since 6 puts in the same class, so that any regex library
#: splits around them alike. Texts with others are split by the tokenizer itself, at a sixth of the speed.
SETTLED = re.compile("[\x00-ͷ΄-ԧ‐-⁰₠-₹←-⏳ぁ-ゖ一-龥가-힣]*")


class PreTokens:
    """A tokenizer's own division of text into parts that merges never cross."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.normalizer or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("Only byte-level tokenizers that leave the text as it is are supported.")
        contents = sorted((re.escape(t.content) for t in added), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(contents)})") if contents else None
        self._find = regex.compile(SPLIT_PATTERN).findall

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text``; a special token's string is one of its own."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        parts = self._special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self._find(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def tokens(self, pieces: list[str]) -> list[int]:
        """How many tokens each pre-token has."""
        return [len(found) for found in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _pre_tokens(definition: str) -> PreTokens:
    """One tokenizer for all tasks that a Python worker runs."""
    return PreTokens(definition)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes, all first bytes first, which suits small numbers."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(columns.T).view("<i4").ravel()


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column with one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _frequency_chunks(docs: DataFrame, definition: str) -> DataFrame:
    """Chunks of documents: which of the chunk's pre-tokens each one holds, and how often."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _pre_tokens(definition).split

        def closed(ids: list, sizes: list, kinds: list, at: list, times: list, index: dict) -> pa.RecordBatch:
            lists = pa.array(ids, id_arrow), pa.array(sizes, pa.int64()), pa.array(kinds, pa.int32()), pa.array(list(index), pa.string())
            # Places rise within a document, so the steps between them are small.
            steps = np.diff(np.concatenate([[0], *at]))
            packed = [pa.array([_packed(x)], pa.binary()) for x in (steps, np.concatenate([[0], *times])[1:])]
            return pa.RecordBatch.from_arrays([*map(_one_list, lists), *packed], names)

        names, id_arrow = ["doc_ids", "bytes", "kinds", "pieces", "steps", "times"], None
        held, index, characters = ([], [], [], [], []), {}, 0
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                counts = Counter(find(text))
                at = np.fromiter((index.setdefault(p, len(index)) for p in counts), np.int32, len(counts))
                times = np.fromiter(counts.values(), np.int32, len(counts))
                order = np.argsort(at)
                row = doc_id.as_py(), len(text.encode()), len(counts), at[order], times[order]
                for column, value in zip(held, row, strict=True):
                    column.append(value)
                characters += len(text)
                if characters >= CHUNK_CHARACTERS:
                    yield closed(*held, index)
                    held, index, characters = ([], [], [], [], []), {}, 0
        if held[0]:
            yield closed(*held, index)

    schema = f"doc_ids array<{id_type}>, bytes array<long>, kinds array<int>, pieces array<string>, steps binary, times binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _tokens_per_place(listed: DataFrame, definition: str) -> DataFrame:
    """``chunk`` and ``counted`` of every listed pre-token: its tokens, times 2^32, plus its place.

    Equal ones arrive one after the other, so each is tokenized once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _pre_tokens(definition).tokens
        for batch in batches:
            pieces = batch.column("piece").dictionary_encode()
            tokens = np.array(count(pieces.dictionary.to_pylist()), np.int64)[pieces.indices.to_numpy()]
            counted = pa.array((tokens << 32) + batch.column("place").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), counted], ["chunk", "counted"])

    sorted_pieces = listed.select("chunk", "place", "piece").repartition("piece").sortWithinPartitions("piece")
    return sorted_pieces.mapInArrow(run, "chunk long, counted long")


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole ``text``.

    ``definition`` is the content of a byte-level tokenizer's JSON file. The counts are those of its
    own library without begin, end or padding tokens; the string of a special token inside a text is
    that one token. NULL and empty texts have no tokens. Rows that repeat a ``doc_id``, or lack one,
    are each counted. An empty table gives an empty table.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = _frequency_chunks(docs, definition).withColumn("chunk", F.monotonically_increasing_id())
    chunks = store_table(chunks, "pre-token-frequencies")
    listed = chunks.select("chunk", F.posexplode("pieces").alias("place", "piece"))
    counted = _tokens_per_place(listed, definition).groupBy("chunk").agg(F.collect_list("counted").alias("counts"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, kinds, counts = (batch.column(i)[row].values for i in range(4))
                kinds = kinds.to_numpy()
                steps, times = (_unpacked(batch.column(i)[row].as_py(), kinds.sum()) for i in (4, 5))
                per_piece = np.zeros(0 if counts is None else len(counts), np.int64)
                if counts is not None:
                    counts = counts.to_numpy()
                    per_piece[counts & 0xFFFFFFFF] = counts >> 32
                sums = np.cumsum(np.append(0, per_piece[np.cumsum(steps)] * times))
                ends = np.cumsum(np.append(0, kinds))
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(np.diff(sums[ends]))], ["doc_id", "n_bytes", "n_tokens"])

    return (
        chunks.drop("pieces")
        .join(counted, "chunk", "left")
        .select("doc_ids", "bytes", "kinds", "counts", "steps", "times")
        .mapInArrow(total, f"doc_id {id_type}, n_bytes long, n_tokens long")
    )
