"""Find secrets in texts, also under layers of encoding.

A worklist starts with the text itself.  Each layer is scanned for secrets and for encoded passages:
percent-encoded, backslash-u escaped, base64, and compressed data inside base64.  Decoded passages
join the worklist unless the same text was seen at the same place before, until nothing new turns up.
Every layer remembers which characters of the original text each of its characters comes from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Base64 that goes on in the next lines.
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
#: A compressed layer unpacks to this many times its size at most, as a guard against bombs.
_UNPACKED = 1000

SECRET_COLUMNS = "secrets array<struct<kind: string, start: int, end: int, depth: int>>"

#: For each character of a layer, where the characters it comes from start and end.
Spans = tuple[np.ndarray, np.ndarray]
#: Characters of base64 that are decoded first to see how far it goes.
_AHEAD = 1024


def scan(text: str) -> list[tuple[int, int, str]]:
    """Secrets of one layer as (start, end, kind), by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


def _replaced(text: str, part: re.Pattern, decode) -> tuple[str, Spans]:
    """`text` with the escaped runs decoded in place, and the span each character comes from."""
    out, edges, at = [], [], 0
    for m in part.finditer(text):
        decoded, widths = decode(m[0])
        out += [text[at : m.start()], decoded]
        edges += [np.arange(at, m.start()), m.start() + np.cumsum([0, *widths[:-1]])]
        at = m.end()
    out.append(text[at:])
    starts = np.concatenate([*edges, np.arange(at, len(text) + 1)])
    return "".join(out), (starts[:-1], starts[1:])


def _from_percent(run: str) -> tuple[str, list[int]]:
    """The decoded run, and how many characters of it each character takes; a stray byte is one of its own."""
    text = bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape")
    return text, [3 * len(c.encode("utf-8", "surrogateescape")) for c in text]


def _from_escapes(run: str) -> tuple[str, list[int]]:
    text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    return text, [12 if c > "\uffff" else 6 for c in text]


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if sum(c.isprintable() or c.isspace() for c in text) >= 0.9 * len(text) else None


def _unpacked(data: bytes) -> tuple[bytes, int] | None:
    """Contents of gzip, zlib or bzip2 data and how many bytes they take, or None."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        packer = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        packer = bz2.BZ2Decompressor()
    else:
        return None
    try:
        return packer.decompress(data, _UNPACKED * len(data)), len(data) - len(packer.unused_data)
    except (zlib.error, OSError, EOFError):
        return None


def _decoded(run: str) -> bytes:
    """Bytes that a base64 run stands for, with or without padding; none if it is no base64."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "==")
    except binascii.Error:
        return b""


def _from_base64(run: str) -> tuple[str, Spans] | None:
    """Text inside a base64 run with the span each character comes from; a packed one maps to the whole run."""
    data = _decoded(run)
    packed = False
    while (inner := _unpacked(data)) and inner[0] not in (b"", data):
        data, packed = inner[0], True
    text = _readable(data)
    if not text:
        return None
    if packed:
        return text, (np.broadcast_to(0, len(text)), np.broadcast_to(len(run), len(text)))
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
    starts = np.concatenate([[0], ends[:-1]])
    return text, (starts * 4 // 3, np.minimum(len(run), -(-ends * 4 // 3)))


def _reach(data: bytes) -> int:
    """How many bytes from the first on are packed data or UTF-8."""
    if inner := _unpacked(data):
        return inner[1]
    try:
        data.decode("utf-8")
    except UnicodeDecodeError as e:
        return e.start
    return len(data)


def _extent(code: str, at: int) -> int:
    """How many characters of base64 from `at` on hold packed data or UTF-8, decoding little more than those."""
    size = _AHEAD
    while True:
        data = _decoded(code[at : at + size])
        reach = _reach(data)
        if at + size >= len(code) or reach < len(data) - 3:
            return -(-reach * 4 // 3)
        size *= 4


def _from_lines(block: str) -> Iterator[tuple[int, str, Spans]]:
    """Texts inside base64 that is wrapped over lines of `block`; other words may stand before and after it."""
    lines = [m.span() for m in _LINE.finditer(block)]
    joined = "".join(block[a:b] for a, b in lines)
    starts = list(accumulate((b - a for a, b in lines), initial=0))
    moved = np.array([a for a, _ in lines]) - starts[:-1]

    def places(at: np.ndarray) -> np.ndarray:
        return at + moved[np.searchsorted(starts, at, side="right") - 1]

    k = 0
    while k < len(lines) - 1:
        at, stop = starts[k], k
        head = _decoded(joined[at : starts[k + 1]])
        if _reach(head) > len(head) - 4:
            stop = bisect_right(starts, at + _extent(joined, at)) - 1
        if stop > k + 1 and (found := _from_base64(joined[at : starts[stop]])):
            first, last = found[1]
            yield 0, found[0], (places(at + first), places(at + last - 1) + 1)
            k = stop
        else:
            k += 1


def unwrap(text: str) -> Iterator[tuple[int, str, Spans]]:
    """Encoded passages of a layer, decoded once: start in the layer, text, and spans within the passage.

    Escapes are decoded in place, as the words around them can tell that they hold a secret.  Base64 is
    decoded run by run, and once more with the lines joined where it may be wrapped.
    """
    for part, decode in ((_PERCENT, _from_percent), (_ESCAPED, _from_escapes)):
        if part.search(text):
            yield 0, *_replaced(text, part, decode)
    done = 0
    for m in _BASE64.finditer(text):
        if found := _from_base64(m[0]):
            yield m.start(), *found
        if m.start() >= done and (block := _WRAPPED.match(text, m.start())):
            done = block.end()
            for start, *found in _from_lines(block[0]):
                yield m.start() + start, *found


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Secrets of all layers as (kind, start, end, depth), in code points of the text, by start and kind.

    Depth 0 is the text itself.  A secret that deeper layers hold at the place of one found earlier is
    reported once.
    """
    text = text or ""
    found = {(kind, a, b): 0 for a, b, kind in scan(text)}
    todo = [(0, text, None)]
    seen = {(text, 0, len(text))}
    while todo:
        depth, layer, origin = todo.pop(0)
        for start, inner, (first, last) in unwrap(layer):
            first, last = start + first, start + last
            if origin:
                first, last = origin[0][first], origin[1][last - 1]
            place = (inner, int(first[0]), int(last[-1]))
            if place in seen:
                continue
            seen.add(place)
            todo.append((depth + 1, inner, (first, last)))
            for a, b, kind in scan(inner):
                found.setdefault((kind, int(first[a]), int(last[b - 1])), depth + 1)
    ordered = sorted(found.items(), key=lambda f: (f[0][1], KINDS.index(f[0][0]), f[0][2]))
    return [(*key, depth) for key, depth in ordered]


def scan_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `secrets`, an array of kind, start, end and depth; empty for null and empty texts."""

    def compute(texts):
        names = ("kind", "start", "end", "depth")
        return [[[dict(zip(names, s)) for s in find_secrets(t)] for t in texts.to_pylist()]]

    return add_columns(docs, [text], SECRET_COLUMNS, lambda: compute)


def redact(text: str | None, secrets: list[tuple[int, int]]) -> str | None:
    """`text` with the given spans replaced by `[secret]`; overlapping spans are replaced together."""
    if not secrets:
        return text
    out, at = [], 0
    for start, end in sorted(secrets):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced by `[secret]`; the other columns stay as they are."""

    def compute(texts):
        return [[redact(t, [(a, b) for _, a, b, _ in find_secrets(t)]) for t in texts.to_pylist()]]

    names = docs.columns
    return add_columns(docs, [text], f"`{text}` string", lambda: compute).select(*names)
