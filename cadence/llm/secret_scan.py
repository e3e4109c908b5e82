"""Credentials in texts, also inside encoded passages.

A text is the first layer on a worklist. Each layer is scanned, then its
URL escapes, Unicode escapes and base64 passages (compressed ones too) are
decoded, and what comes out is a new layer, until nothing new appears. Every
layer knows which characters of the one above each of its characters came
from, so a finding is reported as a span of the original text. Layers seen
before are not followed again.

Base64 may be wrapped over several lines, and may be joined to a path or a
name by a slash, hyphen or underscore.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cadence.llm.text_arrays import append_columns

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: Decoded characters followed in one text, besides 64 times its own length. Encoded passages beyond are reported as opaque.
DECODED = 1 << 24

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#x[0-9A-Fa-f]{1,6};|&#[0-9]{1,7};")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*(?:={1,2})?")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: Characters of a base64 passage at least, and bytes of compressed data read at once.
SHORTEST, PIECE = 16, 1 << 12

Span = tuple[str, int, int]
ToParent = Callable[[int, int], tuple[int, int]]


def scan_layer(text: str) -> Iterator[Span]:
    """Findings in ``text`` as it stands, as kind, start and end."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _unescape_unicode(run: str) -> str:
    if run[0] == "&":
        code = int(run[3:-1], 16) if run[2] == "x" else int(run[2:-1])
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _unescaped(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, ToParent] | None:
    """``text`` with all escapes decoded, and the way back; None if it has none."""
    pieces, at, begins, places = [], 0, [0], [0]
    length = 0
    for m in pattern.finditer(text):
        for piece, place in ((text[at : m.start()], m.start()), (decode(m[0]), m.end())):
            pieces.append(piece)
            length += len(piece)
            begins.append(length)
            places.append(place)
        at = m.end()
    if not at:
        return None
    pieces.append(text[at:])
    begins.append(length + len(text) - at)
    places.append(len(text))

    def one(i: int) -> tuple[int, int]:
        k = min(bisect_right(begins, i) - 1, len(begins) - 2)
        size, width = begins[k + 1] - begins[k], places[k + 1] - places[k]
        if width % size:
            return places[k], places[k + 1]
        return places[k] + (i - begins[k]) * (width // size), places[k] + (i - begins[k] + 1) * (width // size)

    return "".join(pieces), lambda a, b: (one(a)[0], one(b - 1)[1])


def _reader(head: bytes):
    """A decompressor for data that begins with ``head``; None if it is not compressed."""
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and len(head) > 2 and int.from_bytes(head[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if head[:6] == b"\xfd7zXZ\x00" else None


def _decompress(data: bytes, most: int) -> tuple[bytes, bool] | None:
    """The content of all members of compressed data, up to ``most`` bytes, and whether that is all; None for other data."""
    at, size, out = 0, 0, []
    while (reader := _reader(data[at : at + 6])) is not None:
        while not reader.eof:
            piece = data[at : at + PIECE]
            if not piece or size >= max(most, 1):
                # two bytes are a weak sign of compression, so without any content this is other data
                return (b"".join(out), False) if size or data[:1] != b"\x78" else None
            try:
                out.append(reader.decompress(piece, max(most, 1) - size))
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return (b"".join(out), False) if size and data[:1] != b"\x78" else None
            size += len(out[-1])
            at += len(piece) - len(reader.unused_data)
    return (b"".join(out), True) if at else None


def _readable(data: bytes, most: int) -> tuple[str, bool, bool] | None:
    """The text in ``data``, whether it was compressed, and whether it is complete; None if it holds no text."""
    packed, complete = False, True
    while complete and (inner := _decompress(data, most)) is not None:
        data, complete = inner
        packed = True
    try:
        text = codecs.utf_8_decode(data, "strict", complete)[0]
    except UnicodeDecodeError:
        return ("", packed, False) if packed and not complete else None
    readable = sum(c.isprintable() or c in "\t\r\n" for c in text)
    if text and readable >= 0.95 * len(text):
        return text, packed, complete
    return None if complete else ("", packed, False)


def _from_base64(run: str, first: int, most: int) -> tuple[int, int, str, bool, bool] | None:
    """Start and end of the first passage of ``run`` that holds text, and what ``_readable`` says of it.

    A passage begins with the run or after a sign that can join it to a name,
    among the ``first`` characters, and ends with the run or before such a sign.
    """
    body = run.rstrip("=")
    signs = [i for i, c in enumerate(body) if c in "/_-"]
    plain = body.replace("-", "+").replace("_", "/")
    decoded: dict[int, bytes] = {}
    dead = [0] * 4  # for each alignment, where the last attempt met what is no text
    for start in [0, *(i + 1 for i in signs if i < first)]:
        shift = start % 4
        if len(body) - start < SHORTEST:
            break
        if start < dead[shift]:
            continue
        if shift not in decoded:
            whole = plain[shift : len(plain) - ((len(plain) - shift) % 4 == 1)]
            decoded[shift] = base64.b64decode(whole + "=" * (-len(whole) % 4))
        data, at = decoded[shift], start // 4 * 3
        if _reader(data[at : at + 6]) is None:
            try:
                codecs.utf_8_decode(data[at : at + 12], "strict", False)
                codecs.utf_8_decode(memoryview(data)[at:], "strict", True)
            except UnicodeDecodeError as error:
                if error.start < 11:
                    continue
                dead[shift] = start + error.start * 4 // 3
                k = bisect_right(signs, dead[shift] + 1) - 1
                if k < 0 or signs[k] - start < SHORTEST:
                    continue
                if (out := _readable(data[at : at + (signs[k] - start) * 3 // 4], most)) is not None:
                    return start, signs[k], *out
                continue
        if (out := _readable(data[at:], most)) is not None:
            return start, len(run), *out
    return None


def _wrapped(lines: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Lines that can belong to one passage: all as long as the one before, but for the first and a shorter last one."""
    group: list[tuple[int, str]] = []
    for line in lines:
        if len(group) > 1 and (len(group[-1][1]) < len(group[-2][1]) or len(line[1].rstrip("=")) > len(group[-1][1])):
            yield group
            group = []
        group.append(line)
    yield group


def _decoded(text: str, most: int) -> Iterator[tuple[int, int, str, bool, ToParent]]:
    """Base64 passages of ``text``: start, end, content, whether it is complete, and the way back."""
    for m in _BASE64.finditer(text):
        for group in _wrapped([(m.start() + line.start(), line[0]) for line in _LINE.finditer(m[0])]):
            n = len(group)
            tries = [group, group[:-1], group[1:], group[1:-1]] if n > 1 else []
            for lines in [t for t in tries if len(t) > 1]:
                if (found := _passage(lines, most)) is not None:
                    yield found
                    group = [line for line in group if not lines[0][0] <= line[0] <= lines[-1][0]]
                    break
            for line in group:
                if len(line[1].rstrip("=")) >= SHORTEST and (found := _passage([line], most)) is not None:
                    yield found


def _passage(lines: list[tuple[int, str]], most: int) -> tuple[int, int, str, bool, ToParent] | None:
    if (out := _from_base64("".join(line for _, line in lines), len(lines[0][1]), most)) is None:
        return None
    start, end, plain, packed, complete = out
    begins = [0]
    for _, line in lines[:-1]:
        begins.append(begins[-1] + len(line))

    def place(i: int) -> int:
        k = bisect_right(begins, i) - 1
        return lines[k][0] + i - begins[k]

    a, b = place(start), place(end - 1) + 1
    if packed or not plain.isascii():
        return a, b, plain, complete, lambda s, e: (a, b)
    return a, b, plain, complete, lambda s, e: (place(start + s * 4 // 3), place(min(end, start - (-e * 4 // 3)) - 1) + 1)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Findings in ``text`` as it stands, and all findings, those in decoded layers included; both in order."""
    base = sorted(scan_layer(text), key=_in_order)
    found, seen = set(base), {hash(text)}
    left = DECODED + 64 * len(text)
    work: list[tuple[str, list[ToParent]]] = [(text, [])]
    while work:
        layer, way = work.pop()

        def origin(a: int, b: int, way: list[ToParent] = way) -> tuple[int, int]:
            for back in reversed(way):
                a, b = back(a, b)
            return a, b

        if way:
            found.update((kind, *origin(a, b)) for kind, a, b in scan_layer(layer))
        inner = []
        if "%" in layer:
            inner.append(_unescaped(layer, _URL, lambda run: bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")))
        if "\\" in layer or "&#" in layer:
            inner.append(_unescaped(layer, _UNICODE, _unescape_unicode))
        for a, b, plain, complete, back in _decoded(layer, left):
            if not complete:
                found.add(("opaque", *origin(a, b)))
            if plain:
                inner.append((plain, back))
        for child in filter(None, inner):
            if hash(child[0]) in seen:
                continue
            if len(child[0]) > left:
                found.add(("opaque", *origin(*child[1](0, len(child[0])))))
                continue
            left -= len(child[0])
            seen.add(hash(child[0]))
            work.append((child[0], [*way, child[1]]))
    return base, sorted(found, key=_in_order)


def _in_order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base_spans`` (in the text as it stands) and ``spans`` (decoded layers included).

    Spans count code points, end exclusive. A null or empty text has none.
    Rows stay as they are; columns with the new names are replaced.
    """

    def scan(texts: pa.Array) -> list:
        both = [find_secrets(t.as_py() or "") for t in texts]
        return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found[i]] for found in both] for i in (0, 1)]

    return append_columns(docs, text, [StructField("base_spans", SPANS), StructField("spans", SPANS)], scan, keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; null stays null, all else as it is."""

    def redact(texts: pa.Array) -> list:
        out = []
        for value in texts:
            whole = value.as_py()
            pieces, at = [], 0
            for _, start, end in find_secrets(whole)[1] if whole else []:
                if start >= at:
                    pieces += [whole[at:start], mark]
                at = max(at, end)
            out.append("".join([*pieces, whole[at:]]) if pieces else whole)
        return [out]

    return append_columns(docs, text, [StructField(text, StringType())], redact).select(*docs.columns)
