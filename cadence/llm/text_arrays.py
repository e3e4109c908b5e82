"""Array kernels over whole Arrow batches of text.

A batch's strings lie in one UTF-8 buffer. The kernels work on that buffer
at once instead of looping over words in Python: they find the words, give
each a 64-bit hash, and turn runs of words into shingle hashes. Memory
beyond the result is bounded by ``PIECE`` bytes of text at a time, however
long a document is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All ASCII characters except letters and digits; bytes of other scripts belong to words.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    known = cache.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = cache[base] = np.multiply.accumulate(steps)
    return known[:n]


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the n + 1 offsets of the texts in them.

    A word is a maximal run of bytes not in ``separators`` within one text;
    A-Z hash as a-z.
    """
    hashes, ends = [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # move the cut back to a place between words, or on if a word fills the piece
            inside = np.flatnonzero(separators[data[at:end]])
            last_text = offsets[np.searchsorted(offsets, end, "right") - 1]
            cut = max(at + inside[-1] + 1 if len(inside) else at, last_text)
            if cut > at:
                end = int(cut)
                break
            end = min(end + PIECE, len(data))
        piece = data[at:end]
        word = np.concatenate(([False], ~separators[piece], [False]))
        edge = np.zeros(len(piece) + 1, dtype=bool)
        first, last = np.searchsorted(offsets, (at, end), "left")
        edge[offsets[first:last] - at] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        stops = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[piece] * _powers(_BASE, len(piece)), dtype=np.uint64)))
        hashes.append(mix((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(piece))[starts]))
        ends.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(ends), offsets, "left")


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words in order, and the offsets of the texts in them.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    counts = np.diff(offsets)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for j in range(k):
        total += padded[j : j + len(words)] * np.uint64(pow(_BASE, j + 1, 1 << 64))
    total = mix(total)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    keep = left >= k
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        a, b = offsets[i], offsets[i + 1]
        factors = np.array([pow(_BASE, j + 1, 1 << 64) for j in range(b - a)], np.uint64)
        total[a] = mix(np.array([(words[a:b] * factors).sum() + np.uint64(b - a)], np.uint64))[0]
        keep[a] = True
    return total[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def bounded(batches: Iterator[pa.RecordBatch], text: int | str = 0, most: int = 8 * PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take ``most`` bytes at most, or that have one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def append_columns(
    df: DataFrame, source: str, fields: list[StructField], compute: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """``df`` with columns that ``compute`` derives from the text column ``source``, batch by batch.

    ``keep`` names the columns to carry over, all by default. A column of
    ``df`` with the name of a new one gives way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)
    arrow = [pa.field(f.name, _arrow_type(f)) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_source"):
            made = [pa.array(x, f.type) for x, f in zip(compute(batch.column("_source")), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=schema.names)

    return df.select(*[df[c] for c in kept], df[source].alias("_source")).mapInArrow(run, schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
