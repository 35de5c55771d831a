"""Secrets in texts, also where they are encoded once or several times.

The text itself is the first layer. Each layer is scanned, and leads to further ones: the same text with its URL or
Unicode escapes decoded in place, and what its base64 runs hold, inflated if compressed. This goes on until nothing
new turns up. Each layer knows from which part of the one around it a character came, so a find in a deep layer has a
span in the text.

Only ASCII characters matter in a secret. So bytes are read as Latin-1, which fits any data and keeps their places.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In this order where spans start at the same place.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_ESCAPES = (re.compile(r"%([0-9A-Fa-f]{2})"), re.compile(r"\\(u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})"))
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The next line of wrapped base64, which has no other words.
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]++(?:={1,2}|(?![ \t]+\S)))")

# Compressed data is scanned in chunks of this size, so that it never has to fit in memory. Each shares half of its
# bytes with the next one, or more where base64 or escapes that go on behind its end began earlier.
CHUNK = 1 << 26
# Up to the last place where no encoded run can go on: another character, a gap between two words of a line, or a wide
# blank.
_BROKEN_OFF = re.compile(rb".*(?:[^A-Za-z0-9+/_%\\\s-]|\S[ \t]+(?=\S)|\s{256})", re.DOTALL)
_STEP = 1 << 16


class Layer(NamedTuple):
    """A decoded text; place turns a start and end in it into those in the layer around it."""

    text: str
    depth: int = 0
    outer: Layer | None = None
    place: Callable[[int, int], tuple[int, int]] | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Where a part of this text came from in the document."""
        layer = self
        while layer.outer:
            start, end = layer.place(start, end)
            layer = layer.outer
        return start, end


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """The secrets that stand in a text as they are: kind, start and end."""
    if "=" in text or ":" in text:
        for found in _ASSIGN.finditer(text):
            if found.end(1) - found.start(1) >= 12:
                yield "assign", found.start(), found.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for found in pattern.finditer(text):
            yield kind, found.start(), found.end()


def _unescaped(layer: Layer, escape: re.Pattern) -> Iterator[Layer]:
    """The whole text with its escapes decoded in place, each to one character."""
    pieces, decoded, encoded = [], [0], [0]  # the last two: lengths up to the end of each escape
    for part in escape.finditer(layer.text):
        pieces += layer.text[encoded[-1] : part.start()], chr(int(part[1].lstrip("ux"), 16))
        decoded.append(decoded[-1] + part.start() - encoded[-1] + 1)
        encoded.append(part.end())

    def before(length: int) -> int:
        k = bisect_right(decoded, length) - 1
        return encoded[k] + length - decoded[k]

    if pieces:
        text = "".join([*pieces, layer.text[encoded[-1] :]])
        yield Layer(text, layer.depth + 1, layer, lambda start, end: (before(start), before(end)))


def _inflated(data: bytes) -> Iterator[bytes]:
    """What is inside compressed data, as overlapping chunks; nothing if it is not compressed.

    A chunk grows while one encoded run fills it, to twice the size each time, so that the run is read whole in the end.
    """
    chunk, size, new, at, part, stream = bytearray(), CHUNK, 0, 0, b"", None
    while True:
        if stream is None or stream.eof:  # several streams may follow each other
            at -= len(stream.unused_data) if stream else 0
            if data[at : at + 2] != b"\x1f\x8b" and data[at : at + 1] != b"\x78":
                break
            part, stream = b"", zlib.decompressobj(wbits=47)
        if not part:
            part = data[at : at + _STEP]
            at += len(part)
        ended = not part
        try:
            out = stream.decompress(part, _STEP)
        except zlib.error:
            break
        if ended and not out:
            break
        part = stream.unconsumed_tail
        chunk += out
        new += len(out)
        if len(chunk) >= size:
            yield bytes(chunk)
            broken_off = _BROKEN_OFF.match(chunk)
            open_from = broken_off.end() if broken_off else 0
            del broken_off  # else the chunk can't change its size
            del chunk[: min(len(chunk) // 2, open_from)]
            size = max(CHUNK, 2 * len(chunk))
            new = 0
    if new:
        yield bytes(chunk)


def _encoded(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of what may be base64: each run by itself, and the lines of wrapped runs together.

    Wrapped lines are equally long, but the last one may be shorter, and the first one if other text precedes it.
    """
    joined = 0
    for run in _BASE64.finditer(text):
        yield [run.span()]
        if run.start() < joined:
            continue
        lines, width = [run.span()], len(run[0])
        while text[lines[-1][1] - 1] != "=" and (line := _NEXT_LINE.match(text, lines[-1][1])):
            length = len(line[1])
            if len(lines) == 1:
                width = max(width, length)
            if length > width:
                break
            lines.append(line.span(1))
            if length < width:
                break
        if len(lines) > 1:
            yield lines
        if len(run[0]) == width:
            joined = max(end for start, end in lines if end - start == width)


def _in_lines(lines: list[tuple[int, int]], firsts: list[int], start: int, end: int) -> tuple[int, int]:
    """The span of the lines that hold bytes start:end; firsts has the number of letters before each line."""
    first, last = (bisect_right(firsts, letter) - 1 for letter in (start * 4 // 3, (end - 1) * 4 // 3 + 1))
    return lines[first][0], lines[last][1]


def _unpacked(layer: Layer) -> Iterator[Layer]:
    for lines in _encoded(layer.text):
        letters = "".join(layer.text[start:end] for start, end in lines)
        letters = letters.rstrip("=").replace("-", "+").replace("_", "/")
        if len(letters) % 4 == 1:
            letters = letters[:-1]
        data = binascii.a2b_base64(letters + "=" * (-len(letters) % 4))
        compressed = False
        for chunk in _inflated(data):
            compressed = True
            whole = lines[0][0], lines[-1][1]
            yield Layer(chunk.decode("latin-1"), layer.depth + 1, layer, lambda *_, whole=whole: whole)
        if not compressed:
            firsts = [0, *accumulate(end - start for start, end in lines[:-1])]
            yield Layer(data.decode("latin-1"), layer.depth + 1, layer, partial(_in_lines, lines, firsts))


def find_in_text(text: str) -> list[tuple[str, int, int, int]]:
    """All secrets of a text: kind, start, end and the number of layers around it (0: none), in order."""
    work: list[Iterator[Layer]] = [iter([Layer(text)])]  # read one by one, as large data has many chunks
    seen, found = {}, {}
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest()
        place = digest, *layer.origin(0, len(layer.text))
        if seen.get(place, layer.depth + 1) <= layer.depth:  # else a text that decodes to itself would never end
            continue
        seen[place] = layer.depth
        for kind, start, end in scan(layer.text):
            span = kind, *layer.origin(start, end)
            found[span] = min(layer.depth, found.get(span, layer.depth))
        work.append(chain(_unpacked(layer), *(_unescaped(layer, escape) for escape in _ESCAPES)))
    return sorted(((*span, depth) for span, depth in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document (doc_id, text): doc_id and spans of (kind, start, end, depth).

    Positions are code points, the end exclusive. NULL and empty texts have no spans, and repeated rows the same.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])
        names = ("kind", "start", "end", "depth")
        for batch in batches:
            found = [[dict(zip(names, x, strict=True)) for x in find_in_text(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, depth: int>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def summarize(found: DataFrame) -> DataFrame:
    """Counts and a digest of the spans outside any layer, and all spans as text (kind:start:end, ...)."""

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["depth"] == 0)
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed("spans").alias("spans"))
