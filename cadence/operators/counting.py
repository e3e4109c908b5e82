"""Group counts, averages of counts and top-k rankings.

All of these are hash aggregates with a partial (map-side) step, so a hot
key, such as a beat holding a tenth of all incidents, is pre-counted in every
input partition before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_count(
    df: DataFrame, by: Sequence[str], across: Sequence[str], name: str = "avg_n"
) -> DataFrame:
    """Average of the group counts over ``across``, per ``by``.

    Groups with no rows are absent, not zero: a month missing in one year is
    left out of that month's average.
    """
    counts = count_by(df, [*by, *across])
    return counts.groupBy(*by).agg(F.avg("n").alias(name))


def top_k(
    df: DataFrame, order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark cut each group to k rows before the
    shuffle, so a group's size never reaches one task in full.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)

