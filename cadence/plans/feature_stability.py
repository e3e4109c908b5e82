"""Whether the opaque bar features keep their distribution and their link with profit.

A profit model learned on one half year is used on the month after. A
feature that shifts between the two, or whose correlation with profit
doesn't last, misleads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.plans.trading import fold_table, tagged_rows
from cadence.session import checkpointed
from cadence.sources.bars import type_bars
from cadence.sources.tables import FEATURE_COLUMNS, read_trade_bars

GROUP = ["fold_start", "feature"]
#: Ranges of values, with about as many bars each, that a feature's distribution in a fold is split into.
RANGES = 64


def greatest_shift(counts: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Per group, the greatest difference between the shares of train and of test values up to any value.

    ``counts`` has one row per group and value. Shares up to a value need
    running sums; these run within a range of values, on top of the sums
    of the ranges below, so that no task holds a whole distribution.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(*GROUP).agg(F.percentile_approx("value", probabilities, F.lit(1000)).alias("bounds"))
    split = counts.join(bounds, GROUP).withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")

    sides, below, within = ["train", "test"], Window.partitionBy(*GROUP).orderBy("range"), Window.partitionBy(*GROUP, "range").orderBy("value")
    sums = split.groupBy(*GROUP, "range").agg(*[F.sum(s).alias(s) for s in sides])
    sums = sums.select(
        *GROUP, "range",
        *[(F.sum(s).over(below) - F.col(s)).alias(f"{s}_below") for s in sides],
        *[F.sum(s).over(Window.partitionBy(*GROUP)).alias(f"{s}_all") for s in sides],
    )
    running = split.select(*GROUP, "range", *[F.sum(s).over(within).alias(s) for s in sides]).join(sums, [*GROUP, "range"])
    train, test = [F.try_divide(F.col(s) + F.col(f"{s}_below"), F.col(f"{s}_all")) for s in sides]
    return running.groupBy(*GROUP).agg(F.max(F.abs(train - test)).alias("shift"))


def _link(role: str) -> Column:
    """Correlation of value and profit over the bars of one role; null if either is constant."""
    both = (F.col("role") == role) & F.col("profit").isNotNull()
    value, profit = F.when(both, F.col("value")), F.when(both, F.col("profit"))
    varied = (F.min(value) < F.max(value)) & (F.min(profit) < F.max(profit))
    r = F.try_divide(F.covar_pop(value, profit), F.stddev_pop(value) * F.stddev_pop(profit))
    return F.when(varied, F.round(r, 6)).alias(f"{role}_r")


def profit_feature_stability_of(bars: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per walk-forward fold and feature, also where a fold has no bars."""
    tagged = tagged_rows(bars.select("date", "profit", *features))
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]))
    # The infinities are the only numbers that don't give 0 when multiplied by it; nor does NaN.
    values = tagged.select("fold_start", "role", "profit", named.alias("_v")).select("fold_start", "role", "profit", "_v.*").where(F.col("value") * 0 == 0)
    train, test = F.count_if(F.col("role") == "train"), F.count_if(F.col("role") == "test")
    counts = checkpointed(bars.sparkSession, values.groupBy(*GROUP, "value").agg(train.alias("train"), test.alias("test")))
    links = values.groupBy(*GROUP).agg(train.alias("n_train"), test.alias("n_test"), _link("train"), _link("test"))
    every = fold_table(bars.sparkSession).select("fold_start", F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    none = F.lit(0).cast("bigint")
    return (
        every.join(links, GROUP, "left")
        .join(greatest_shift(counts), GROUP, "left")
        .select(
            *GROUP, F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_test", none).alias("n_test"),
            F.round("shift", 6).alias("shift"), "train_r", "test_r",
        )
        .orderBy(*GROUP)
    )


def profit_feature_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How far each opaque feature shifts from training to test bars, and its correlation with profit in both."""
    return profit_feature_stability_of(type_bars(read_trade_bars(spark, folder)))
