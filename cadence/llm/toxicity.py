"""Toxicity scores from the expressions of labelled texts.

An expression is a word, or a word with the one before. It speaks for or
against toxicity by the log ratio of its frequencies in toxic and in ordinary
labelled texts, and the score of a text is the mean over its words. A pair
that says nothing of its own backs off to its last word. What counts is how
many texts hold an expression, not how often one text repeats it. Frequencies
are discounted towards the one that both classes share, by as much as chance
explains, so an expression that one class merely happens to have a few times
more does not sway the score.

Expressions are counted by their full 64-bit hashes in a table that grows with
the labelled texts. The expressions of a text are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.joins import broadcast_if_small
from cadence.llm.text_arrays import NOT_ALPHANUMERIC, bounded, buffer_of, mix, word_hashes
from cadence.session import checkpointed

#: Standard deviations of a shared count that are put down to chance.
NOISE = 3.0
#: Bins of the per-word comparison from which the threshold is read.
BINS = 4096
_LOW, _HIGH = -2.0, 2.0
#: Ratios are summed as whole multiples of 1 / UNIT, so that sums do not depend on their order.
UNIT = 1 << 20


def _expressions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of it with the word before, and the offsets of the texts in them."""
    words, offsets = word_hashes(*buffer_of(texts), NOT_ALPHANUMERIC)
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[: len(words)]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    pairs = mix(before + words * np.uint64(0x9FB21C651E98DF25))
    return words.view(np.int64), pairs.view(np.int64), offsets


def expression_counts(docs: DataFrame, text: str, label: str) -> DataFrame:
    """``(expression, word, ordinary, toxic)``: the numbers of texts with label 0 and 1 that hold an expression.

    ``word`` is the last word of a pair and null for single words. An
    expression has several rows, whose numbers add up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, pairs, offsets = _expressions(batch.column(0))
            if not len(words):
                continue
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            text_of = np.repeat(np.arange(len(toxic)), np.diff(offsets))
            for found in (words, pairs):
                order = np.argsort(found, kind="stable")
                ordered, at = found[order], text_of[order]
                new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
                once = (new | np.concatenate(([True], at[1:] != at[:-1]))).astype(np.int64)  # each expression once a text
                first = np.flatnonzero(new)
                n, n_toxic = np.add.reduceat(once, first), np.add.reduceat(once * toxic[at], first)
                last = pa.nulls(len(first), pa.int64()) if found is words else pa.array(words[order][first])
                yield pa.RecordBatch.from_arrays([pa.array(ordered[first]), last, pa.array(n - n_toxic), pa.array(n_toxic)], ["expression", "word", "ordinary", "toxic"])

    return docs.select(text, F.col(label).cast("int")).mapInArrow(count, "expression long, word long, ordinary long, toxic long")


def _log_ratio(totals: dict[bool, tuple[int, int]], noise: float) -> Column:
    """Log of the toxic over the ordinary frequency of a row, both discounted towards the shared one."""

    def log(side: int) -> Column:
        total = F.when(F.col("word").isNull(), float(totals[True][side])).otherwise(float(totals[False][side]))
        both = F.when(F.col("word").isNull(), float(sum(totals[True]))).otherwise(float(sum(totals[False])))
        expected = total * (F.col("ordinary") + F.col("toxic")) / both
        apart = F.col(("ordinary", "toxic")[side]) - expected
        kept = F.signum(apart) * F.greatest(F.abs(apart) - 3 - noise * F.sqrt(expected), F.lit(0.0))
        return F.log1p(kept / expected)

    return log(1) - log(0)


def expression_weights(labelled: DataFrame, text: str, label: str, noise: float) -> DataFrame | None:
    """``(expression, weight)`` of all expressions that say something; None without words of both classes.

    A text's weights add up to the ratios of its words: a pair's weight
    replaces that of its last word.
    """
    found = expression_counts(labelled, text, label)
    single = F.col("word").isNull().alias("single")
    totals = {r.single: (r.ordinary, r.toxic) for r in found.groupBy(single).agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).collect()}
    if not totals or not all(totals[True]):
        return None
    counts = found.groupBy("expression", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    ratios = counts.select("expression", "word", F.round(_log_ratio(totals, noise) * UNIT).cast("long").alias("weight")).where("weight != 0")
    ratios = checkpointed(labelled.sparkSession, ratios)
    words = ratios.where("word is null").select("expression", "weight")
    backoff = words.select(F.col("expression").alias("word"), F.col("weight").alias("_backoff"))
    pairs = ratios.where("word is not null").join(backoff, "word", "left")
    return words.union(pairs.select("expression", F.col("weight") - F.coalesce("_backoff", F.lit(0))))


@dataclass(frozen=True)
class ToxicityModel:
    """The weights of expressions, and the logistic curve that turns a text's mean ratio into a score."""

    weights: DataFrame | None
    threshold: float
    slope: float


def _with_mean_ratio(docs: DataFrame, text: str, weights: DataFrame) -> DataFrame:
    """``docs`` with ``_ratio``, the mean ratio of the words of ``text``, 0 without words.

    Rows are known by two hashes of their text. Copies add to the sum of
    weights and to that of words alike, so the mean stays the same.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2):
            words, pairs, offsets = _expressions(batch.column(2))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            for found, n in ((words, 1), (pairs, 0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text_of)), batch.column(1).take(pa.array(text_of)), pa.array(found), pa.array(np.full(len(found), n, np.int32))],
                    ["_a", "_b", "expression", "words"],
                )

    keys = {"_a": F.xxhash64(text), "_b": F.xxhash64(F.lit(1), text)}
    spelled = docs.select(*[key.alias(name) for name, key in keys.items()], text).mapInArrow(spell, "_a long, _b long, expression long, words int")
    ratio = F.coalesce(F.sum("weight"), F.lit(0)) / F.sum("words") / UNIT
    means = checkpointed(docs.sparkSession, spelled.join(broadcast_if_small(weights), "expression", "left").groupBy("_a", "_b").agg(ratio.alias("_ratio")))
    return docs.withColumns(keys).join(broadcast_if_small(means), ["_a", "_b"], "left").drop("_a", "_b").fillna(0.0, "_ratio")


def fit_toxicity_model(docs: DataFrame, text: str = "text", label: str = "toxic", noise: float = NOISE) -> ToxicityModel:
    """Learn from all rows of ``docs`` whose label is 0 or 1; a null text counts as empty.

    The first passes count expressions, the last finds the mean ratio above
    which most labels are right. The driver gets totals and a histogram of
    ``BINS`` bins, never rows. Without rows of both classes, every text scores
    the same, below one half.
    """
    labelled = docs.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    weights = expression_weights(labelled, "text", "label", noise)
    if weights is None:
        return ToxicityModel(None, 1.0, 1.0)

    means = _with_mean_ratio(labelled, "text", weights)
    spot = F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor((F.col("_ratio") - _LOW) / (_HIGH - _LOW) * BINS)))
    binned = means.groupBy("label", spot.cast("int").alias("bin")).count().toPandas()
    bins = np.zeros((2, BINS))
    bins[binned["label"].to_numpy(np.int64), binned["bin"].to_numpy(np.int64)] = binned["count"].to_numpy()
    wrong = np.cumsum(np.concatenate(([0], bins[1]))) + np.cumsum(np.concatenate((bins[0], [0]))[::-1])[::-1]
    best = np.flatnonzero(wrong == wrong.min())
    threshold = _LOW + (_HIGH - _LOW) * (best[0] + best[-1]) / 2 / BINS
    middle = _LOW + (_HIGH - _LOW) * (np.arange(BINS) + 0.5) / BINS
    apart = (bins[1] @ middle) / max(bins[1].sum(), 1) - (bins[0] @ middle) / max(bins[0].sum(), 1)
    return ToxicityModel(weights, float(threshold), float(8 / max(apart, 1e-3)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; one half or more means toxic.

    A null or empty text has no words and scores as neutral wording does.
    Rows stay as they are; a column named ``toxicity`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "toxicity"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))  # so that no column's name can clash
    rated = rows.withColumn("_ratio", F.lit(0.0)) if model.weights is None else _with_mean_ratio(rows, "text", model.weights)
    above = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), model.slope * (F.col("_ratio") - model.threshold)))
    return rated.select("row.*", (1 / (1 + F.exp(-above))).alias("toxicity"))
