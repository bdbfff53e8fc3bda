"""Secret scans that look through nested encodings.

Every text is scanned as it stands. Then a worklist unwraps what it encodes: percent escapes,
Unicode escapes, base64, and compressed data inside base64. Each unwrapped layer is scanned by the
same rules and searched for further layers, until nothing new comes up. Each layer keeps the place
in the original text of all its characters, so a secret three layers down is reported where its
encoding stands. Escapes are undone in a whole layer at once, and base64 that is wrapped over several
lines is read as one run, so a secret may reach beyond the part that is encoded. Compressed layers of any
size are read in overlapping pieces, with all their members. A layer is left out only if the same text was
read from the same place before; repeats elsewhere in the document are reported too.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 that goes on in the next lines.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
#: Characters that text has none of. Lines put together wrongly decode to many of them.
UNREADABLE = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f]")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "encoded_assign", "encoded_access", "encoded_hex")
#: Compressed layers are read in pieces of this size, each repeating the end of the one before it.
PIECE_BYTES, OVERLAP_BYTES = 8 << 20, 1 << 20

SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _runs(characters: str) -> bytes:
    """A table that maps the bytes of a character set to ``x`` and all others to a space."""
    return bytes(120 if chr(i) in characters and i < 128 else 32 for i in range(256))


_HEX_RUNS = _runs("0123456789abcdef")
_BASE64_RUNS = _runs("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def find_secrets(text: str, raw: bytes) -> list[tuple[str, int, int]]:
    """Secrets in ``text`` as they stand; ``raw`` is its UTF-8 form, used to skip quickly."""
    found = []
    small = raw.lower()
    if any(word in small for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in raw.translate(_HEX_RUNS):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


@dataclass
class Layer:
    """Decoded text; ``starts`` and ``ends`` give each character's place in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def place(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def identity(self) -> tuple[str, bytes, bytes]:
        """Equal for layers with the same text and the same places."""
        return self.text, xxhash.xxh3_128_digest(self.starts), xxhash.xxh3_128_digest(self.ends)


def _from_bytes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> Layer:
    """A layer from decoded bytes with a place for each. Bytes that are not UTF-8 count as one character each."""
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        return Layer(raw.decode("latin-1"), starts, ends)
    if len(text) != len(raw):
        first = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        starts, ends = starts[first], ends[np.append(first[1:], len(raw)) - 1]
    return Layer(text, starts, ends)


def _inflated(raw: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data in overlapping pieces, one member after the other.

    Damaged data is read as far as it goes.
    """
    held, fresh = b"", False
    while raw:
        reader = zlib.decompressobj(47)
        while not reader.eof:
            try:
                more = reader.decompress(raw, PIECE_BYTES)
            except zlib.error:
                break
            raw = reader.unconsumed_tail
            if not more:
                break
            held, fresh = held + more, True
            if len(held) >= PIECE_BYTES:
                yield held
                held, fresh = held[-OVERLAP_BYTES:], False
        if not reader.eof:
            break
        raw = reader.unused_data.lstrip(b"\0")
    if fresh:
        yield held


def _unescape(text: str, pattern: re.Pattern, value) -> Layer:
    """``text`` with every match of ``pattern`` replaced by ``value(match)``."""
    parts, starts, ends, last = [], [], [], 0
    for m in [*pattern.finditer(text), None]:
        start = m.start() if m else len(text)
        parts.append(text[last:start])
        starts.append(np.arange(last, start))
        ends.append(np.arange(last + 1, start + 1))
        if m:
            parts.append(new := value(m))
            starts.append(np.full(len(new), m.start()))
            ends.append(np.full(len(new), m.end()))
            last = m.end()
    return Layer("".join(parts), np.concatenate(starts), np.concatenate(ends))


def _character(match: re.Match) -> str:
    code = int(match[4]) if match[4] else int(match[1] or match[2] or match[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _percent(match: re.Match) -> str:
    return bytes.fromhex(match[0].replace("%", "")).decode(errors="replace")


def _unpack(text: str, at: np.ndarray) -> Iterator[Layer]:
    """What a base64 run, its characters found at ``at``, stands for."""
    body = text.rstrip("=")
    start, end = int(at[0]), int(at[-1]) + 1
    try:
        raw = base64.b64decode(body.translate({45: "+", 95: "/"}) + "=" * (-len(body) % 4))
    except (binascii.Error, ValueError):
        return
    if raw[:2] == b"\x1f\x8b" or len(raw) > 2 and raw[0] == 0x78 and int.from_bytes(raw[:2]) % 31 == 0:
        compressed = False
        for piece in _inflated(raw):
            compressed, whole = True, np.ones(len(piece), np.int64)
            yield _from_bytes(piece, whole * start, whole * end)
        if compressed:
            return
    bits = np.arange(len(raw))
    yield _from_bytes(raw, at[bits * 4 // 3], at[(bits * 8 + 7) // 6] + 1)


def _wrapped_runs(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """For each base64 run wrapped over several lines, the lines it may consist of, most first.

    All lines but the last are equally long. The first may stand behind other text, and the line
    after the last full one may belong to the run or not; what can be decoded decides.
    """
    for m in WRAPPED.finditer(text):
        lines = [line.span() for line in BASE64_LINE.finditer(text, *m.span())]
        width = [b - a for a, b in lines]
        if max(width) < 16:
            continue
        before = text[text.rfind("\n", 0, m.start()) + 1 : m.start()]
        at = 0
        while at < len(lines) - 1:
            behind = at == 0 and width[0] < width[1] and before.strip() != ""
            full = end = at + behind
            while end < len(lines) and width[end] == width[full]:
                end += 1
            ends = [end + 1, end] if end < len(lines) and width[end] < width[full] else [end]
            yield [lines[a:b] for a in sorted({at, full}) for b in ends if b - a > 1]
            at = end


def _unwrap(text: str, raw: bytes) -> Iterator[Layer]:
    """The layers that ``text`` encodes, each placed in ``text``."""
    if b"%" in raw and PERCENT.search(text):
        yield _unescape(text, PERCENT, _percent)
    if (b"\\" in raw or b"&#" in raw) and UNICODE.search(text):
        yield _unescape(text, UNICODE, _character)
    if b"x" * 16 in raw.translate(_BASE64_RUNS):
        for m in BASE64.finditer(text):
            yield from _unpack(m[0], np.arange(*m.span()))
        for choices in _wrapped_runs(text):
            for lines in choices:
                run = "".join(text[a:b] for a, b in lines)
                found = list(_unpack(run, np.concatenate([np.arange(a, b) for a, b in lines])))
                yield from found
                if found and not any(UNREADABLE.search(layer.text) for layer in found):
                    break


def scan(text: str) -> list[tuple[str, int, int]]:
    """All secrets of ``text`` and of its layers, by start and kind."""
    raw = text.encode()
    base = find_secrets(text, raw)
    more: set[tuple[str, int, int]] = set()
    seen: set[tuple[str, bytes, bytes]] = set()
    work: list[tuple[str, bytes, Layer | None]] = [(text, raw, None)]
    while work:
        outer, outer_raw, origin = work.pop()
        for layer in _unwrap(outer, outer_raw):
            if not layer.text:
                continue
            if origin:
                layer = Layer(layer.text, origin.starts[layer.starts], origin.ends[layer.ends - 1])
            if (identity := layer.identity()) in seen:
                continue
            seen.add(identity)
            inner = layer.text.encode()
            more.update((f"encoded_{k}", *layer.place(a, b)) for k, a, b in find_secrets(layer.text, inner))
            work.append((layer.text, inner, layer))
    plain = {(f"encoded_{k}", a, b) for k, a, b in base}
    return sorted(base + list(more - plain), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every document.

    Kinds ``assign``, ``access`` and ``hex`` stand in the text itself, the same with ``encoded_``
    before them inside an encoding. NULL and empty texts have no spans. Rows that repeat a
    ``doc_id``, or lack one, are each scanned and returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in scan(x.as_py() or "")] for x in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
