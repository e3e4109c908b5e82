"""Document rates that bring a corpus to target shares of its domains.

A classifier learned from labelled documents gives each document a soft
membership in every domain. A document is then to be used at some rate of 0
or more, such that the expected tokens of each domain match the targets. The
rates solve a nonnegative least-squares problem and stay as close to 1 as the
targets allow. Such a rate is 1 less a weighted sum of the memberships, or 0
where that is negative, so only one weight for each domain has to be found.
Projected gradient steps, scaled by the curvature, find them within bounds from
sums over the documents that are still used. The bounds keep a target that few
documents could meet from emptying the corpus. The rates of all documents are
fitted in parallel and nothing but those sums reaches the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from cadence.llm.text_arrays import WHITE_SPACE, append_columns, bounded, buffer_of, word_hashes
from cadence.session import checkpointed

BUCKETS = 1 << 17
#: Labelled rows at most from which the posteriors are calibrated.
CALIBRATION_ROWS = 20_000
#: How far apart class counts must be, in standard deviations, to speak for a domain.
NOISE = 3.0
#: Share of all tokens by which the domains' totals may miss the targets.
CLOSE = 1e-4
#: Weight of the squared domain weights, which tells equally good ones apart.
RIDGE = 1e-8
#: The greatest weight of a domain. It bounds what a target may cost: a text
#: that belongs to an unwanted domain by a tenth keeps most of its rate.
MOST = 3.0


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(*buffer_of(texts), WHITE_SPACE)
    return (words >> np.uint64(64 - 17)).astype(np.int64), offsets


def fit_domain_weights(docs: DataFrame, text: str = "text", domain: str = "domain") -> tuple[list[str], np.ndarray]:
    """The domains that ``domain`` names, and for each word bucket how much it speaks for each of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in bounded(batches):
            names = batch.column(1).cast(pa.string()).dictionary_encode()
            codes, labels = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
            buckets, offsets = _word_buckets(batch.column(0))
            once = np.unique(np.repeat(np.arange(len(codes)), np.diff(offsets)) * BUCKETS + buckets)  # each word once a text
            at, buckets = np.divmod(once, BUCKETS)
            sums = np.bincount(codes[at] * BUCKETS + buckets, minlength=len(labels) * BUCKETS).reshape(-1, BUCKETS)
            for label, row in zip(labels, sums, strict=True):
                total[label] = total[label] + row if label in total else row
        for label, row in total.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()), pa.array(found), pa.array(row[found])], ["domain", "bucket", "n"])

    rows = docs.where(F.col(domain).isNotNull()).select(text, domain)
    counts = rows.mapInArrow(count, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    domains = sorted(counts["domain"].unique())
    table = np.zeros((len(domains), BUCKETS))
    table[counts["domain"].map({d: i for i, d in enumerate(domains)}).to_numpy(np.int64), counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy()
    expected = table.sum(1, keepdims=True) * (table.sum(0) + 0.5) / (table.sum() + 0.5 * BUCKETS) + 1e-9
    apart = table - expected
    kept = np.sign(apart) * np.maximum(np.abs(apart) - 3 - NOISE * np.sqrt(expected), 0)
    return domains, np.log1p(np.maximum(kept / expected, -0.999)).T.astype(np.float32)


def _domain_scores(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and what they say for each domain: on average, in all, and a constant."""
    buckets, offsets = _word_buckets(texts)
    n, sums = np.diff(offsets), np.zeros((len(texts), weights.shape[1]))
    for k in range(weights.shape[1]):
        run = np.concatenate(([0.0], np.cumsum(weights[buckets, k], dtype=np.float64)))
        sums[:, k] = run[offsets[1:]] - run[offsets[:-1]]
    return n, np.hstack((10 * sums / np.maximum(n, 1)[:, None], np.sign(sums) * np.log1p(np.abs(sums)), np.ones((len(texts), 1))))


def _softmax(fit: np.ndarray) -> np.ndarray:
    share = np.exp(fit - fit.max(1, keepdims=True))
    return share / share.sum(1, keepdims=True)


def calibrate(labelled: DataFrame, domains: list[str], weights: np.ndarray, text: str = "text", domain: str = "domain", rows: int = CALIBRATION_ROWS) -> np.ndarray:
    """Coefficients that turn a text's domain scores into posteriors.

    A multinomial logistic regression on at most ``rows`` labelled rows,
    chosen by a hash of their text. Only their scores reach the driver.
    """
    known = labelled.where(F.col(domain).isNotNull()).select(text, F.col(domain).alias("domain"), F.xxhash64(text).alias("order"))
    scores = StructField("scores", ArrayType(DoubleType()))
    sample = append_columns(known, text, [scores], lambda texts: [list(_domain_scores(texts, weights)[1])], ["domain", "order"])
    sample = sample.orderBy("order", "domain").limit(rows).toPandas()
    x = np.array(sample["scores"].tolist(), float)
    y = (sample["domain"].to_numpy()[:, None] == np.array(domains, object)).astype(float)
    curvature = np.linalg.inv(x.T @ x / 2 + np.eye(x.shape[1]))  # bounds that of the likelihood, so every step improves the fit
    fit = np.zeros((x.shape[1], len(domains)))
    for _ in range(500):
        fit += curvature @ (x.T @ (y - _softmax(x @ fit)) - fit)
    return fit


def domain_posteriors(docs: DataFrame, weights: np.ndarray, calibration: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` (words between white space) and ``posterior``, the membership in each domain."""

    def predict(texts: pa.Array) -> list:
        n, scores = _domain_scores(texts, weights)
        return [n, list(_softmax(scores @ calibration))]

    fields = [StructField("n_tokens", LongType()), StructField("posterior", ArrayType(DoubleType()))]
    return append_columns(docs, text, fields, predict, keep)


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float]) -> Column:
    """The rate of a row as an expression over ``posterior``, fitted to all rows' ``n_tokens`` and ``posterior``.

    ``targets`` are the domains' shares of the present number of tokens;
    domains without one get 0. Targets that no rates within the bounds can reach
    are met as closely as possible, and a warning names them.
    """
    k = len(domains)
    p = [F.element_at("posterior", i + 1) for i in range(k)]
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    total = float(members.agg(F.sum("n_tokens")).first()[0] or 0)
    if not total:
        return F.lit(1.0)

    def rate_of(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.lit(float(w)) * x for w, x in zip(weights, p, strict=True)), F.lit(0.0)))

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """The convex function that the weights minimise, its first and second derivatives, and the domains' shares."""
        rows = members.select("n_tokens", "posterior", rate_of(weights).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("rate")), *[F.sum(F.col("n_tokens") * F.col("rate") * x) for x in p]]
        squares, *rest = np.array(rows.agg(*sums, *[F.sum(used * x * y) for x in p for y in p]).first(), float) / total
        now, gram = np.array(rest[:k]), np.array(rest[k:]).reshape(k, k)
        return squares / 2 + weights @ wanted + RIDGE / 2 * weights @ weights, wanted - now + RIDGE * weights, gram + RIDGE * np.eye(k), now

    weights = np.zeros(k)
    value, slope, curvature, now = at(weights)
    while True:
        free = np.where(slope > 0, weights > -MOST, weights < MOST)  # the bounds hold the other weights
        if np.abs(slope[free]).sum() <= CLOSE:
            break
        step, size = np.zeros(k), 1.0
        step[free] = np.linalg.solve(curvature[np.ix_(free, free)], slope[free])
        while True:
            tried = np.clip(weights - size * step, -MOST, MOST)
            new = at(tried)
            if new[0] <= value - 1e-4 * (slope @ (weights - tried)) or size < 1e-9:
                break
            size /= 2
        if new[0] >= value:  # as exact as the sums are
            break
        weights = tried
        value, slope, curvature, now = new
    missed = [f"{d} {x:.4f} instead of {y:.4f}" for d, x, y in zip(domains, now, wanted, strict=True) if abs(x - y) > 2 * CLOSE]
    if missed:
        warnings.warn("shares of tokens that are missed: " + ", ".join(missed), stacklevel=2)
    return rate_of(weights)


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``rate`` and ``copies``, such that the domains' expected token shares match ``targets``.

    ``labelled`` has ``text`` and ``domain``. ``copies`` is the rate rounded up
    or down by a fixed hash of ``key``, so that it is right on average.
    Without labelled rows every rate is 1. Null and empty texts have no tokens
    and the rate of a text that speaks for no domain. Rows stay as they are, repeated
    ones too; columns with the new names are replaced.
    """
    domains, weights = fit_domain_weights(labelled, text)
    if not domains:
        return docs.withColumns({"rate": F.lit(1.0), "copies": F.lit(1)})
    calibration = calibrate(labelled, domains, weights, text)
    members = checkpointed(docs.sparkSession, domain_posteriors(docs, weights, calibration, text, keep=[]))
    rate = fit_rates(members, domains, targets)
    mixed = domain_posteriors(docs, weights, calibration, text).withColumn("rate", rate)
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    return mixed.withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).drop("posterior", "n_tokens")
