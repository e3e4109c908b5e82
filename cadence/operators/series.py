"""Fixed-length count series per key, and correlation between series.

A series is one row per key with a count for each of a few fixed steps
(years), zero where the key has no rows. Pearson correlation between two
series is computed from exact integer sums::

    r = (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))

so every engine that follows the formula gets the same value to the last
bit before rounding, and a constant series (zero spread) gives null instead
of a division error. With only a handful of points per series, many pairs
reach |r| near 1 by chance; treat rankings as exploratory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed

# Keys per hash bucket; a task pairs the keys of two buckets at a time.
PAIR_BUCKET_KEYS = 256


def count_series(
    df: DataFrame, key: str, step: str, steps: Sequence[int], name: str = "counts"
) -> DataFrame:
    """One row per key found among ``steps``: an array of its counts per step.

    A single hash aggregate with one conditional count per step; steps
    without rows give 0.
    """
    sums = [
        F.sum(F.when(F.col(step) == s, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
        for s in steps
    ]
    return (
        df.where(F.col(step).isin(list(steps)) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.array(*sums).alias(name))
    )


def with_moments(series: DataFrame, counts: str = "counts") -> DataFrame:
    """Add exact integer sums ``sx``, ``sxx`` and the spread ``dx = n*sxx - sx^2``."""
    c = F.col(counts)
    sx = F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    sxx = F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, v: acc + v * v)
    return series.withColumns({"sx": sx, "sxx": sxx}).withColumn(
        "dx", F.size(c).cast("bigint") * F.col("sxx") - F.col("sx") * F.col("sx")
    )


def pearson(a: str, b: str, n: Column, sxy: Column) -> Column:
    """r from the moments of two series (columns ``{a}_sx``, ``{a}_dx``, ...)."""
    num = n * sxy - F.col(f"{a}_sx") * F.col(f"{b}_sx")
    den = F.sqrt(F.col(f"{a}_dx").cast("double") * F.col(f"{b}_dx").cast("double"))
    return F.when(
        (F.col(f"{a}_dx") > 0) & (F.col(f"{b}_dx") > 0), num.cast("double") / den
    )


def _dot(a: str, b: str) -> Column:
    return F.aggregate(
        F.zip_with(F.col(a), F.col(b), lambda x, y: x * y),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + v,
    )


def _side(m: DataFrame, key: str, tag: str, *more: Column) -> DataFrame:
    return m.select(
        *more,
        F.col(key).alias(f"{tag}_key"),
        F.col("counts").alias(f"{tag}_counts"),
        F.col("sx").alias(f"{tag}_sx"),
        F.col("dx").alias(f"{tag}_dx"),
    )


def _pair_r(pairs: DataFrame, digits: int | None) -> DataFrame:
    r = pearson("a", "b", F.size("a_counts").cast("bigint"), _dot("a_counts", "b_counts"))
    if digits is not None:
        r = F.round(r, digits)
    return pairs.select(
        F.col("a_key").alias("key_a"), F.col("b_key").alias("key_b"), r.alias("r")
    )


def all_pair_correlations(
    series: DataFrame, key: str, digits: int | None = 6, counts: str = "counts", bucket_keys: int = PAIR_BUCKET_KEYS
) -> DataFrame:
    """Correlation of every unordered pair of distinct keys, ``key_a < key_b``.

    The output has K(K-1)/2 rows by definition, so the work is the output.
    The keys are hashed into buckets of about ``bucket_keys``. Each pair of
    buckets is one group of an equi-join, so the pairs spread over the tasks and
    a group never holds more than two buckets. A ranking of the result keeps
    only its top rows in each task.
    """
    m = with_moments(series.select(key, F.col(counts).alias("counts")))
    m = checkpointed(series.sparkSession, m)
    buckets = max(1, math.ceil(m.count() / bucket_keys))
    own, every = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), F.sequence(F.lit(0), F.lit(buckets - 1))
    # A key meets the keys of every bucket: as the first of a pair in (own, other), as the second in (other, own).
    a = _side(m.withColumn("other", F.explode(every)), key, "a", own.alias("bucket_a"), F.col("other").alias("bucket_b"))
    b = _side(m.withColumn("other", F.explode(every)), key, "b", F.col("other").alias("bucket_a"), own.alias("bucket_b"))
    return _pair_r(a.join(b, ["bucket_a", "bucket_b"]).where(F.col("a_key") < F.col("b_key")), digits)


def edge_correlations(
    series: DataFrame, edges: DataFrame, key: str, digits: int | None = 6
) -> DataFrame:
    """Correlation for each edge ``(beat_a, beat_b)`` whose ends both have a series.

    The cost follows the number of edges: each edge is joined to its two
    series, never to all pairs.
    """
    # One row per key, used on both ends of every edge: computed once.
    m = checkpointed(series.sparkSession, with_moments(series.select(key, "counts")))
    a = _side(m, key, "a")
    b = _side(m, key, "b")
    pairs = (
        edges.select(F.col("beat_a").alias("a_key"), F.col("beat_b").alias("b_key"))
        .join(a, "a_key")
        .join(b, "b_key")
    )
    return _pair_r(pairs, digits)


def linear_slope(counts: str, steps: Sequence[int]) -> Column:
    """Least-squares slope of the counts on their (integer) step values.

    ``(n * sum(x*c) - sum(x) * sum(c)) / (n * sum(x^2) - sum(x)^2)``: the
    numerator is an exact integer and the divisor an integer constant, so
    the slope is one correctly rounded division.
    """
    n = len(steps)
    sum_x = sum(steps)
    den = n * sum(x * x for x in steps) - sum_x * sum_x
    c = F.col(counts)
    sxc = None
    total = None
    for i, x in enumerate(steps):
        term = F.lit(x).cast("bigint") * c[i]
        sxc = term if sxc is None else sxc + term
        total = c[i] if total is None else total + c[i]
    num = F.lit(n).cast("bigint") * sxc - F.lit(sum_x).cast("bigint") * total
    return num.cast("double") / F.lit(float(den))
