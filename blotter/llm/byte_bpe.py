"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Pre-tokens start as single bytes in a linked list. Every adjacent pair that the vocabulary can
merge waits in the bucket of its rank. Two levels of bitmaps say which buckets hold positions, so
the next rank is the first set bit of the first non-empty block. A merge changes its neighbours'
pairs; their old entries stay in the queue and are skipped when they come up. The work is close to
linear in the number of bytes, so a pre-token of a million characters is encoded like any other, and
the new pre-tokens of many texts go through one queue together. Short ones, which are by far the most,
need no queue: they are the columns of a matrix, and each step merges one pair in every column.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import filterfalse, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pre-tokens, as the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The same for ASCII text, where the standard library's patterns are faster. Most pre-tokens are words, so these come first.
ASCII_PATTERN = (
    r""" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
)
#: Pre-tokens of at most so many bytes are merged without a queue, so many at once.
SHORT_BYTES, SHORT_AT_ONCE = 32, 2000
#: The lower bitmap level has blocks of 256 ranks.
BLOCK_BITS, BLOCK_MASK = 8, 255
#: Texts are encoded together until they have so many characters.
GROUP_CHARACTERS = 200_000
#: Rows of an Arrow batch whose results are held at once.
ROWS_AT_ONCE = 1000


def basic_plane_pattern() -> str:
    """``SPLIT_PATTERN`` for text below U+10000, with listed characters as the standard library has no properties."""
    characters = "".join(map(chr, range(0x10000)))

    def listed(kind: str) -> str:
        runs = regex.findall(f"{kind}+", characters)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    letter, number, space = map(listed, (r"\p{L}", r"\p{N}", r"\s"))
    other = rf" ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return rf" ?[{letter}]+| ?[{number}]+|'(?:s|t|re|ve|m|ll|d)|{other}"


class Vocabulary:
    """Merge ranks with an encoder that remembers about ``remembered`` pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.blocks = (max(self.tokens, default=0) >> BLOCK_BITS) + 1
        self.remembered = remembered
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._split_any, self._split_ascii = regex.compile(SPLIT_PATTERN).findall, re.compile(ASCII_PATTERN).findall
        self._split_basic = re.compile(basic_plane_pattern()).findall
        self._byte_ids = np.array([ranks.get(bytes([value]), 0) for value in range(256)])
        # The rank of each two bytes, or -1.
        self._byte_pairs = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._byte_pairs[token[0] << 8 | token[1]] = rank

        # Tokens by number for merging in a matrix: the rank, or a number above all ranks for a byte without one.
        top = max(self.tokens, default=0) + 1
        numbers = {bytes([value]): top + value for value in range(256)} | ranks
        self._none = top + 256
        self._byte_numbers = np.array([numbers[bytes([value])] for value in range(256)])
        splits = sorted(
            (numbers[token[:at]] << 32 | numbers[token[at:]], rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in numbers and token[at:] in numbers
        )
        self._pairs, self._pairs_merged = np.array([*splits, (1 << 62, 0)]).T.copy()

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in rank_file.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self._split_ascii(text)
        # Characters from U+10000 on take two units of UTF-16.
        basic = len(text.encode("utf-16-le")) == 2 * len(text)
        return self._split_basic(text) if basic else self._split_any(text)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers.

        Texts are taken in groups of about ``GROUP_CHARACTERS``, whose new pre-tokens share a queue.
        """
        group, characters = [], 0
        for text in texts:
            group.append(self._split(text))
            characters += len(text)
            if characters >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, characters = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        if len(self._known) >= self.remembered // 2:
            # Pieces in use come back from the older half; the rest is forgotten.
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        short, merged = [], []
        # Looked up one by one: subtracting the keys would walk through all that is remembered.
        for piece in filterfalse(known.__contains__, set().union(*group)):
            if (ids := older.get(piece)) is not None:
                known[piece] = ids
                continue
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                known[piece] = rank.to_bytes(4, "little")
            elif len(data) <= SHORT_BYTES:
                short.append((len(data), piece, data))
            else:
                merged.append(piece)
        short.sort(key=itemgetter(0))
        for at in range(0, len(short), SHORT_AT_ONCE):
            _, part, data = zip(*short[at : at + SHORT_AT_ONCE])
            known.update(zip(part, self.merge_short(data)))
        known.update(zip(merged, self.merge([piece.encode() for piece in merged])))
        encoded = [b"".join(map(known.__getitem__, pieces)) for pieces in group]
        for piece in merged:
            if len(piece) >= 64:
                del known[piece]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge_short(self, pieces: Sequence[bytes]) -> Iterator[bytes]:
        """The same ids as :meth:`merge` gives, for pre-tokens of few bytes: one column of a matrix for each.

        Every step merges the lowest, leftmost pair of all columns at once. Tokens stay in the row of their
        first byte and are linked to their neighbours, so a step touches few cells of a column.
        """
        if not pieces:
            return
        none, lengths = self._none, np.fromiter(map(len, pieces), np.int64, len(pieces))
        border = lengths.max()  # the last row stays free: it lies before the first and after the last token
        height, rows = border + 1, np.arange(border + 1)[:, None]
        filled = (rows < lengths).T
        values = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ranks = np.full(len(values), none, np.int64)
        ranks[:-1] = self._byte_pairs[values[:-1] << 8 | values[1:]]
        ranks[ranks < 0] = none
        ranks[lengths.cumsum() - 1] = none
        tokens, pairs, after, before = (np.full((height, len(pieces)), none, np.int64) for _ in range(4))
        tokens.T[filled], pairs.T[filled] = self._byte_numbers[values], ranks
        pairs = pairs * height + rows  # the least of a column is its lowest pair, leftmost among equals
        after[:], before[:] = rows + 1, rows - 1
        after[lengths - 1, np.arange(len(pieces))] = before[0] = border
        while True:
            lowest, at = np.divmod(pairs.min(0), height)
            column = np.flatnonzero(lowest < none)
            if not len(column):
                break
            lowest, at = lowest[column], at[column]
            second, left = after[at, column], before[at, column]
            end = after[second, column]
            tokens[at, column], tokens[second, column] = lowest, none
            after[at, column], before[end, column] = end, at
            pairs[second, column] = none * height
            pairs[at, column] = self._pair_ranks(lowest, tokens[end, column]) * height + at
            pairs[left, column] = self._pair_ranks(tokens[left, column], lowest) * height + left
        filled = tokens.T < none
        numbers = tokens.T[filled]
        ids = np.where(numbers < none - 256, numbers, 0).astype("<u4").tobytes()
        yield from (ids[a:b] for a, b in pairwise([0, *(4 * filled.sum(1).cumsum()).tolist()]))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbouring tokens, or a number above all ranks."""
        wanted = left << 32 | right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._pairs_merged[at], self._none)

    def merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Merge the bytes of each pre-token, lowest rank first and leftmost first within a rank.

        All pieces lie in one linked list with no pair across their borders, so each is merged as if
        it were alone. Yields the ids of each piece, in order.
        """
        data, n = b"".join(pieces), sum(map(len, pieces))
        if not n:
            return
        starts = np.cumsum([0, *map(len, pieces)])
        after = list(range(1, n + 2))  # where the token after the one at i starts
        links = np.arange(-1, n)
        links[starts] = -1
        before = links.tolist()  # where the token before it starts; -1 at the start of a piece
        values = np.frombuffer(data, np.uint8).astype(np.int32)
        pairs = np.full(n, -1, np.int32)
        pairs[:-1] = self._byte_pairs[values[:-1] << 8 | values[1:]]
        pairs[starts[1:] - 1] = -1
        waiting = pairs.tolist()  # rank of the pair at i, or -1
        ids = self._byte_ids[values].tolist()

        order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs < 0) :]
        found, firsts = np.unique(pairs[order], return_index=True)
        buckets = {  # ascending positions are a heap already
            rank: positions.tolist() for rank, positions in zip(found.tolist(), np.split(order, firsts[1:]))
        }
        blocks = [0] * self.blocks
        full = 0  # blocks with a bit set
        for rank in buckets:
            blocks[rank >> BLOCK_BITS] |= 1 << (rank & BLOCK_MASK)
            full |= 1 << (rank >> BLOCK_BITS)

        def add(rank: int, at: int) -> None:
            nonlocal full
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                blocks[rank >> BLOCK_BITS] |= 1 << (rank & BLOCK_MASK)
                full |= 1 << (rank >> BLOCK_BITS)

        rank_of = self.ranks.get
        while full:
            block = (full & -full).bit_length() - 1
            bits = blocks[block]
            rank = lowest = (block << BLOCK_BITS) + (bits & -bits).bit_length() - 1
            held = buckets[rank]
            while held and lowest >= rank:
                at = heappop(held)
                if waiting[at] != rank:
                    continue
                second = after[at]
                waiting[second] = waiting[at] = -1
                ids[at] = rank
                after[at] = end = after[second]
                left = before[at]
                if before[end] >= 0:
                    before[end] = at
                    new = rank_of(data[at : after[end]])
                    if new is not None:
                        waiting[at] = new
                        add(new, at)
                        if new < lowest:
                            lowest = new
                if left >= 0:
                    new = rank_of(data[left:end])
                    if new is None:
                        waiting[left] = -1
                    else:
                        waiting[left] = new
                        add(new, left)
                        if new < lowest:
                            lowest = new
            if not held:
                del buckets[rank]
                blocks[block] ^= 1 << (rank & BLOCK_MASK)
                if not blocks[block]:
                    full ^= 1 << block

        # Tokens start where a walk along ``after`` stops.
        at = 0
        for end in starts[1:].tolist():
            out = []
            while at < end:
                out.append(ids[at])
                at = after[at]
            yield array("I", out).tobytes()


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary for all tasks that a Python worker runs."""
    return Vocabulary.parse(rank_file)


def _mapped(
    frame: DataFrame,
    source: str,
    target: str,
    rank_file: bytes,
    change: Callable[[Vocabulary, Iterable], Iterable[bytes]],
) -> DataFrame:
    """``frame`` with binary column ``target`` computed from ``source``, some rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(rank_file)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                made = pa.array(change(vocabulary, (x.as_py() for x in batch.column(source))), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, target])
        # The worker lives on and may next serve another stage, which needs the room.
        pa.default_memory_pool().release_unused()

    frame = frame.drop(target)
    return frame.mapInArrow(run, frame.select("*", F.lit(b"").alias(target)).schema)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) of the whole ``text``.

    ``rank_file`` is the content of a vocabulary's rank file. Special tokens are ordinary text.
    NULL and empty texts have no tokens. Other columns pass through; an earlier ``token_ids``
    column is replaced.
    """
    return _mapped(
        docs, "text", "token_ids", rank_file, lambda known, texts: known.encode_all(text or "" for text in texts)
    )


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for. NULL decodes to no bytes."""
    return _mapped(
        encoded, "token_ids", "decoded", rank_file, lambda known, column: (known.decode(ids or b"") for ids in column)
    )
