"""Secrets in texts, also under layers of encoding.

Each text starts a worklist. Escapes are undone in the whole text, and whatever looks base64-encoded (compressed
or not, also wrapped over lines) is decoded; the results join the list, until nothing new appears. Every
layer is scanned by the same rules; what a layer reveals is reported at the stretch of the original text it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from array import array
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator
from hashlib import sha256
from string import ascii_letters, digits
from urllib.parse import unquote

from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from stratocast.llm.frames import with_text_columns

#: Kinds of secret in the order that breaks ties between spans.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A compressed layer is searched in pieces of this many bytes, so that a small text can't fill a task's memory.
INFLATED_AT_ONCE = 1 << 26
#: Characters that each piece repeats of the one before, for what stands across the cut. Encoded text that a cut would part
#: is left to the next piece as a whole.
OVERLAP = 1 << 20
_CODE = ascii_letters + digits + "+/_-=\r\n"
#: Share of odd characters up to which decoded bytes are taken for text.
ODD = 0.2

#: Escapes of the escape sign itself, however often nested, are undone in one step.
_ESCAPE = re.compile(
    r"((?:%(?:25)*[89A-Fa-f][0-9A-Fa-f])+)|%(?:25)*([0-7][0-9A-Fa-f])"
    r"|\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))"
)
_NESTED_PERCENT = re.compile(r"%(?:25)+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
_PATH_PART = re.compile(r"[A-Za-z0-9+_-]{16,}+={0,2}")
#: Line breaks may be written as escapes, and lines may be quoted, commented or indented.
_WRAPPED = re.compile(
    r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:["']?[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>#*"']*+[A-Za-z0-9+/_-]++)++={0,2}"""
)
_LINE = re.compile(r"(?:\\r)?(?:\\n)?([A-Za-z0-9+/_-]++)")

FOUND = (
    "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "secrets array<struct<kind:string,start:int,end:int,depth:int>>"
)


def _scan(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, place of the kind, end) of each secret in plain sight."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def _inflater(data: bytes):
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _inflated(data: bytes) -> Iterator[str]:
    """The text of compressed data in overlapping pieces; nothing if it isn't compressed."""
    decoder, tail = getincrementaldecoder("utf-8")("replace"), ""
    worker = _inflater(data)
    if not worker:
        return
    while worker:
        try:
            out = worker.decompress(data, INFLATED_AT_ONCE)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        if out:
            piece = tail + decoder.decode(out)
            cut = len(piece.rstrip(_CODE))
            yield piece[:cut]
            tail = piece[max(0, cut - OVERLAP) :]
        if worker.eof:
            data = worker.unused_data
            worker = _inflater(data)
        elif out:
            data = getattr(worker, "unconsumed_tail", b"")
        else:
            break
    yield tail


def _text(data: bytes) -> str | None:
    """The text that bytes hold in UTF-8 or UTF-16, stray bytes replaced; None if they hold none."""
    every_other = [data[place::2].count(0) * 4 > len(data) for place in (1, 0)]
    coding = "utf-16-le" if every_other[0] else "utf-16-be" if every_other[1] else "utf-8"
    text = data.decode(coding, "replace")
    odd = sum(c == "\ufffd" or not (c.isprintable() or c.isspace()) for c in text)
    return text if odd <= ODD * len(text) else None


def _unpacked(code: str) -> Iterator[str]:
    """The text inside base64 code, in pieces if it is compressed; nothing if the code holds no text."""
    code = code.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(code + "=" * (-len(code) % 4))
    except binascii.Error:
        return
    compressed = False
    for piece in _inflated(data):
        compressed = True
        yield piece
    if compressed:
        return
    if text := _text(data):
        yield text


def _bodies(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, joined code) of stretches that may be base64 wrapped over lines, likeliest first.

    All lines of a body but the first and the last are equally long. The first and the last may be
    words of the text around it, so bodies without them follow.
    """
    for run in _WRAPPED.finditer(text):
        lines = [m.span(1) for m in _LINE.finditer(text, run.start(), run.end())]
        first = 0
        while first < len(lines) - 1:
            width = lines[first + 1][1] - lines[first + 1][0]
            last = first + 1
            while last < len(lines) - 1 and lines[last][1] - lines[last][0] == width:
                last += 1
            if lines[last][1] - lines[last][0] > width:
                last -= 1
            for a, b in ((first, last), (first, last - 1), (first + 1, last), (first + 1, last - 1)):
                if a < b:
                    end = run.end() if b == len(lines) - 1 else lines[b][1]
                    yield lines[a][0], end, "".join(text[i:j] for i, j in lines[a : b + 1])
            first = last


def _unescaped(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """``text`` without escapes, and a function from a span of it to the span in ``text``."""
    parts, length, done = [], 0, 0
    places, starts, ends = array("q"), array("q"), array("q")
    for m in _ESCAPE.finditer(text):
        plain = unquote(_NESTED_PERCENT.sub("%", m[1])) if m[1] else chr(int(m[2] or m[3] or m[4], 16))
        parts += text[done : m.start()], plain
        length += m.start() - done
        done = m.end()
        for _ in plain:
            places.append(length)
            starts.append(m.start())
            ends.append(done)
            length += 1

    def source(place: int) -> tuple[int, int]:
        near = bisect_right(places, place) - 1
        if near < 0:
            return place, place + 1
        if places[near] == place:
            return starts[near], ends[near]
        start = ends[near] + place - places[near] - 1
        return start, start + 1

    return "".join(parts) + text[done:], lambda start, end: (source(start)[0], source(end - 1)[1])


def _layers(text: str, path: tuple | None) -> Iterator[tuple[str, tuple]]:
    """What ``text`` decodes to, each with the steps that lead its spans back to the original text."""

    def fixed(start: int, end: int) -> tuple:
        whole = _origin(start, end, path)
        return (lambda *_: whole), None

    joined = 0
    bodies = []
    for start, end, code in _bodies(text):
        if start < joined:
            continue
        for inner in _unpacked(code):
            if end > joined:
                joined = end
                bodies.append((start, end))
            yield inner, fixed(start, end)
    covers = iter([*bodies, (len(text) + 1, len(text) + 1)])
    low, high = next(covers)
    for m in _BASE64.finditer(text):
        while high <= m.start():
            low, high = next(covers)
        if m.start() < low:
            whole = False
            for inner in _unpacked(m[0]):
                whole = True
                yield inner, fixed(*m.span())
            # In a web address the code is one part of the path.
            for part in () if whole or "/" not in m[0] else _PATH_PART.finditer(text, *m.span()):
                for inner in _unpacked(part[0]):
                    yield inner, fixed(*part.span())
    if _ESCAPE.search(text):
        inner, step = _unescaped(text)
        yield inner, (step, path)


def _origin(start: int, end: int, path: tuple | None) -> tuple[int, int]:
    while path:
        step, path = path
        start, end = step(start, end)
    return start, end


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _find(text: str | None):
    text = text or ""
    base = sorted(_scan(text))
    depths = dict.fromkeys(base, 0)
    key = lambda layer: xxh3_128_digest(layer.encode("utf-8", "surrogatepass"))
    seen = {(key(text), 0)}
    work = [_layers(text, None)]
    while work:
        layer, path = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        if not layer or (this := (key(layer), _origin(0, 1, path)[0])) in seen:
            continue
        seen.add(this)
        for start, kind, end in _scan(layer):
            start, end = _origin(start, end, path)
            depths[start, kind, end] = min(depths.get((start, kind, end), len(work)), len(work))
        work.append(_layers(layer, path))
    every = sorted(depths)
    counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
    found = [{"kind": KINDS[k], "start": a, "end": b, "depth": depths[a, k, b]} for a, k, b in every]
    return *counts, sha256(_join(base).encode()).hexdigest(), _join(every), found


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the secrets of each whole text.

    The counts and ``base_sha256`` (of the spans as text) cover secrets in plain sight: values assigned
    to a password-like name, access key ids and long hexadecimal strings. ``spans`` and ``secrets`` add
    those under encodings, with the number of layers above them. Spans are in code points, end
    exclusive, and may overlap. A null text is an empty one.
    """
    return with_text_columns(documents, text, FOUND, lambda: _find)
