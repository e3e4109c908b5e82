"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For each bit, a binary classifier on
byte trigrams tells the languages with a 1 from those with a 0. A text's
trigrams give one margin per bit, and loss-weighted decoding picks the
language whose codeword the margins fit best. A text whose two best
codewords fit almost equally well is flagged as ambiguous.

The classifiers are built from trigram counts per language over all
training rows. The counts are sums, so Spark adds them up before and after
one shuffle, and the model has a fixed size: one row per trigram bucket.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from cadence.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, PIECE, append_columns, bounded, buffer_of

#: Buckets that byte trigrams are hashed into.
BUCKETS = 1 << 14
#: The language given to texts without any letter.
UNDETERMINED = "und"
#: Weights are whole numbers of this fraction, so that sums don't depend on the order of their parts.
UNIT = 1 / (1 << 16)

_FOLDED = np.where(NOT_ALPHANUMERIC, 0x20, LOWER).astype(np.uint32)
_FOLDED[0x30:0x3A] = 0x20  # digits say nothing about the language


def _trigrams(piece: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each place; runs of other characters count as spaces."""
    b = np.concatenate((_FOLDED[piece], np.full(2, 0x20, np.uint32)))
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 14)).astype(np.int64)


def _apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with two spaces after each, so that no trigram reaches into the next text."""
    counts = np.diff(offsets)
    spaced = np.full(len(data) + 2 * len(counts), 0x20, np.uint8)
    spaced[np.arange(len(data)) + 2 * np.repeat(np.arange(len(counts)), counts)] = data
    return spaced, offsets + 2 * np.arange(len(offsets))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket, usefulness and text number of each place, a bounded piece at a time."""
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE + 2]
        size = min(PIECE, len(data) - at)
        text = np.searchsorted(offsets, np.arange(at, at + size), "right") - 1 if size < 64 else _owner(offsets, at, size)
        yield _trigrams(piece)[:size], _FOLDED[piece[:size]] != 0x20, text


def _owner(offsets: np.ndarray, at: int, size: int) -> np.ndarray:
    first = np.searchsorted(offsets, at, "right") - 1
    last = np.searchsorted(offsets, at + size, "left")
    cuts = np.clip(offsets[first : last + 1], at, at + size)
    return np.repeat(np.arange(first, last), np.diff(cuts))


def trigram_counts(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``(label, bucket, n)``: how often each trigram bucket occurs in all texts of a label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in bounded(batches):
            names = batch.column(1).cast(pa.string()).dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False)
            sums = np.zeros((len(names.dictionary), BUCKETS), np.int64)
            for bucket, useful, doc in _pieces(*_apart(*buffer_of(batch.column(0)))):
                at = codes[doc[useful]] * BUCKETS + bucket[useful]
                sums += np.bincount(at, minlength=sums.size).reshape(sums.shape)
            for name, row in zip(names.dictionary.to_pylist(), sums, strict=True):
                total[name] = total[name] + row if name in total else row
        for name, row in total.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(row[found])], ["label", "bucket", "n"]
            )

    rows = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, label)
    return (
        rows.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    )


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1 as rows: all splits of up to five classes, random ones beyond."""
    if n <= 5:
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(columns or [(1,) * n], dtype=float).reshape(-1, n).T
    rng = np.random.default_rng(n)
    length = 8 * int(np.ceil(np.log2(n)))
    best = max((rng.choice((-1.0, 1.0), size=(n, length)) for _ in range(200)), key=_separation)
    return best[:, np.abs(best.sum(0)) < n]


def _separation(code: np.ndarray) -> float:
    agreement = code @ code.T - 2 * code.shape[1] * np.eye(len(code))
    return -agreement.max()


@dataclass(frozen=True)
class LanguageModel:
    """What ``identify`` needs: language names, codewords, and each bit's weights per trigram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    scale: np.ndarray


def fit_language_model(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn the languages that ``label`` names from all rows where text and label are not null.

    Only the summed counts, at most ``BUCKETS`` rows a language, reach the
    driver.
    """
    counts = trigram_counts(docs, text, label).toPandas()
    languages = sorted(counts["label"].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((BUCKETS, 1), np.int64), np.ones(1), np.ones(1))
    table = np.full((len(languages), BUCKETS), 0.5)
    where = {name: i for i, name in enumerate(languages)}
    table[counts["label"].map(where).to_numpy(np.int64), counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy()
    shares = table / table.sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.int64)
    for j, bits in enumerate(code.T):
        if len(set(bits)) == 2:
            weights[:, j] = np.rint((np.log(shares[bits > 0].mean(0)) - np.log(shares[bits < 0].mean(0))) / UNIT)
    typical = shares @ weights * UNIT  # each language's expected margin for each bit
    scale = np.maximum(np.abs(typical).mean(0), 1e-6)
    right = (typical * code > 0).mean(0)
    return LanguageModel(languages, code, weights, np.maximum(right, 1e-3), scale)


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, sharpness: float = 4.0, margin: float = 0.2
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    A text that is null or has no letter gets ``und``, score 0, and is
    ambiguous; so does every text if the model knows no language. The score
    is the winner's share after decoding. A text is ambiguous if the winner
    leads the next language by less than ``margin`` in that share. Rows
    stay as they are, repeated ones too; columns of ``docs`` with these
    names are replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(texts: pa.Array) -> list:
        data, offsets = _apart(*buffer_of(texts))
        n = len(texts)
        margins, seen, ascii_letters = np.zeros((n, model.code.shape[1])), np.zeros(n), np.zeros(n)
        for bucket, useful, doc in _pieces(data, offsets):
            bucket, doc = bucket[useful], doc[useful]
            if len(doc):
                starts = np.flatnonzero(np.diff(doc, prepend=-1))
                margins[doc[starts]] += np.add.reduceat(model.weights[bucket], starts, axis=0) * UNIT
                seen[doc[starts]] += np.diff(np.append(starts, len(doc)))
        letter = seen > 0
        for i in np.flatnonzero(letter):  # decided by the first characters, unless a text has symbols only
            start = data[offsets[i] : offsets[i + 1]]
            if not ((start[:200] | 0x20) - 0x61 < 26).any():
                letter[i] = any(c.isalpha() for c in texts[int(i)].as_py())
        if not model.languages:
            return [np.full(n, UNDETERMINED, object), np.zeros(n), np.ones(n, bool)]
        loss = np.log1p(np.exp(-sharpness * (margins / np.maximum(seen, 1)[:, None] / model.scale)[:, None, :] * model.code))
        fit = -(loss * model.reliability).sum(2)
        share = np.exp(fit - fit.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
        return [names[np.where(letter, share.argmax(1), -1)], np.where(letter, ranked[:, -1], 0.0), ~letter | (lead < margin)]

    fields = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_ambiguous", BooleanType())]
    return append_columns(docs, text, fields, predict, keep)
