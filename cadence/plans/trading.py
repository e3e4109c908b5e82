"""Trading-sequence queries: typed bars, history features, summaries and walk-forward scoring.

Bars arrive interleaved across trades and may be re-delivered; every query
works on distinct (trade_id, bar_num) rows with parsed values. History
features use only earlier periods of the same trade, so no feature of a
bar ever depends on its own period's profits or on later dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import folds as FD
from cadence.operators.history import history_features
from cadence.operators.metrics import ape
from cadence.operators.models import fit_folds
from cadence.operators.upsert import path_exists
from cadence.session import fresh_path
from cadence.sources.bars import bar_rejections, type_bars
from cadence.sources.tables import FEATURE_COLUMNS, read_trade_bars

FIRST_FOLD = "2008-07-01"
LAST_FOLD = "2015-07-01"
FOLD_STEP_MONTHS = 6
TRAIN_MONTHS = 6
TEST_MONTHS = 1
MODEL_FEATURES = ["weighted_avg", "lag1", "lag2", "lag3", *FEATURE_COLUMNS]
HISTORY_COLUMNS = ["trade_id", "bar_num", "period", "weighted_avg", "lag1", "lag2", "lag3"]
# A chunk of candidate bar numbers generated per task when listing gaps.
GAP_CHUNK = 10_000


# ---------------------------------------------------------------- features


def history_of(bars: DataFrame) -> DataFrame:
    """Per trade and period >= 2: decayed mean of earlier periods and the last three profits."""
    return history_features(bars.select("trade_id", "bar_num", "profit"))


def bar_history_features_of(bars: DataFrame, known_profit: bool = True) -> DataFrame:
    """Model rows: bars of period >= 2 with their history features.

    A trade-period missing one of its three tail bars, or whose history has
    no profit, gives no rows; so does a bar with a null in any column the
    model or the folds use (profit, date, history features, and every
    opaque feature, NaN counted as missing). ``direction`` is not used and
    may be null. Without ``known_profit``, bars whose own profit is unknown
    stay, as they can still be predicted.
    """
    feats = history_of(bars)
    rows = bars.where(F.col("period") >= 2).join(feats, ["trade_id", "period"], "inner")
    used = [*(["profit"] if known_profit else []), "date", *MODEL_FEATURES]
    return rows.dropna(subset=used).select(
        "trade_id", "bar_num", "ts", "date", "period", "profit", "direction",
        "weighted_avg", "lag1", "lag2", "lag3", *FEATURE_COLUMNS,
    )


def history_rows_of(bars: DataFrame) -> DataFrame:
    """The history columns of ``bar_history_features_of``, from bars that ``known_bars`` has made narrow."""
    rows = bars.where("known and period >= 2").join(history_of(bars), ["trade_id", "period"], "inner")
    return rows.select(*HISTORY_COLUMNS).dropna()


def known_bars(bars: DataFrame) -> DataFrame:
    """Typed bars with all other columns replaced by ``known``: whether each one that the model or the folds use has a value."""
    missing = F.exists(F.array("profit", *FEATURE_COLUMNS), lambda x: x.isNull() | F.isnan(x))
    return bars.select("trade_id", "bar_num", "period", "profit", (F.col("date").isNotNull() & ~missing).alias("known"))


def period_decayed_profit_of(bars: DataFrame) -> DataFrame:
    return history_of(bars).select("trade_id", "period", "weighted_avg")


def period_tail_profits_of(bars: DataFrame) -> DataFrame:
    return history_of(bars).select("trade_id", "period", "lag1", "lag2", "lag3")


# ---------------------------------------------------------------- folds


def fold_table(spark: SparkSession) -> DataFrame:
    return FD.fold_starts(spark, FIRST_FOLD, LAST_FOLD, FOLD_STEP_MONTHS)


def tagged_rows(features: DataFrame) -> DataFrame:
    return FD.assign_folds(features, fold_table(features.sparkSession), "date", TRAIN_MONTHS, TEST_MONTHS)


def walk_forward_folds_of(features: DataFrame) -> DataFrame:
    return tagged_rows(features).select("fold_start", "trade_id", "bar_num", "role")


def naive_profit_mape_of(features: DataFrame) -> DataFrame:
    """Per fold, MAPE of predicting profit by ``lag3`` over the test rows."""
    test = tagged_rows(features).where(F.col("role") == "test")
    scored = test.groupBy("fold_start").agg(
        F.avg(ape("profit", "lag3")).alias("mape"), F.count(F.lit(1)).alias("n_test")
    )
    return (
        fold_table(features.sparkSession)
        .join(scored, "fold_start", "left")
        .select("fold_start", "mape", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"))
        .orderBy("fold_start")
    )


def score_folds(features: DataFrame, out_dir: str, parallel: int = 8) -> None:
    """Fit and score a forest per fold into ``out_dir``, skipping folds already scored.

    The feature rows are tagged with their folds once and written
    partitioned by ``fold_start``; each fold's fit then reads only its own
    partition instead of recomputing the features from the raw bars.
    """
    spark = features.sparkSession
    tagged_path = os.path.join(out_dir, "tagged")
    rows = tagged_rows(features)
    if not path_exists(spark, os.path.join(tagged_path, "_SUCCESS")):
        rows.write.mode("overwrite").partitionBy("fold_start").parquet(tagged_path)
    # The schema is given, so a run where no row falls in any fold still reads.
    tagged = spark.read.schema(rows.schema).parquet(tagged_path)
    folds = [r.fold_start for r in fold_table(spark).collect()]
    fit_folds(tagged, folds, MODEL_FEATURES, out_dir, ["trade_id", "bar_num"], "profit", parallel)


def fold_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    m = spark.read.parquet(os.path.join(out_dir, "metrics"))
    return m.select("fold_start", "mape", "n_train", "n_test").orderBy("fold_start")


def fold_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    p = spark.read.parquet(os.path.join(out_dir, "predictions"))
    return p.select("fold_start", "trade_id", "bar_num", "profit", "prediction")


def mape_report(metrics: DataFrame) -> DataFrame:
    """Fold rows labelled ``yyyy-MM-dd`` followed by max, min and mean of the non-null values."""
    folds = metrics.select(
        F.date_format("fold_start", "yyyy-MM-dd").alias("label"), "mape", F.lit(0).alias("_order")
    )
    s = metrics.agg(
        F.max("mape").alias("max"), F.min("mape").alias("min"), F.avg("mape").alias("mean")
    )
    summary = s.select(
        F.inline(
            F.array(
                F.struct(F.lit("max").alias("label"), F.col("max").alias("mape"), F.lit(1).alias("_order")),
                F.struct(F.lit("min").alias("label"), F.col("min").alias("mape"), F.lit(2).alias("_order")),
                F.struct(F.lit("mean").alias("label"), F.col("mean").alias("mape"), F.lit(3).alias("_order")),
            )
        )
    )
    return folds.unionByName(summary).orderBy("_order", "label").drop("_order")


# ---------------------------------------------------------------- summaries


def profit_summary_of(bars: DataFrame) -> DataFrame:
    return bars.agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct("trade_id").alias("n_trades"),
        F.max("bar_num").alias("max_bar_num"),
        F.min("profit").alias("min_profit"),
        F.max("profit").alias("max_profit"),
        F.avg("profit").alias("mean_profit"),
    )


def trade_sequence_summary_of(bars: DataFrame) -> DataFrame:
    out = bars.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("bar_num").alias("first_bar"),
        F.max("bar_num").alias("last_bar"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.sum("profit").alias("total_profit"),
    )
    return out.select(
        "trade_id", "n_bars", "first_bar", "last_bar",
        (F.col("last_bar") - F.col("first_bar") + 1 - F.col("n_bars")).cast("bigint").alias("missing"),
        "first_time", "last_time", "total_profit",
    ).orderBy("trade_id")


def profit_by_period_summary_of(bars: DataFrame) -> DataFrame:
    return (
        bars.groupBy("period")
        .agg(
            F.count_distinct("trade_id").alias("n_trades"),
            F.count(F.lit(1)).alias("n_bars"),
            F.avg("profit").alias("mean_profit"),
            F.try_divide(F.count_if(F.col("profit") == 0), F.count("profit")).alias("zero_share"),
        )
        .orderBy("period")
    )


def trade_sequence_gaps_of(raw: DataFrame, chunk: int = GAP_CHUNK) -> DataFrame:
    """Bar numbers from 1 to each trade's largest that are absent.

    Candidate numbers are generated in chunks of ``chunk`` per row, so a
    very long trade is spread over many tasks, then matched against the
    present bars with an anti-join on (trade_id, bar_num).
    """
    present = raw.select("trade_id", "bar_num").where(F.col("bar_num").isNotNull()).distinct()
    tops = present.groupBy("trade_id").agg(F.max("bar_num").alias("top")).where(F.col("top") >= 1)
    chunks = tops.select(
        "trade_id", "top", F.explode(F.sequence(F.lit(0), ((F.col("top") - 1) / chunk).cast("int"))).alias("c")
    )
    chunks = chunks.repartition("trade_id", "c")
    lo = F.col("c") * chunk + 1
    hi = F.least(F.col("top"), (F.col("c") + 1) * chunk)
    candidates = chunks.select("trade_id", F.explode(F.sequence(lo, hi)).alias("bar_num"))
    missing = candidates.join(present, ["trade_id", "bar_num"], "left_anti")
    return missing.select("trade_id", F.col("bar_num").cast("int").alias("missing_bar")).orderBy(
        "trade_id", "missing_bar"
    )


def approx_profit_quantiles_of(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per period: exact count, and approximate median and 90th percentile of profit.

    ``percentile_approx`` keeps a mergeable quantile sketch per group
    (partial aggregation), with rank error at most n / accuracy.
    """
    p = bars.where(F.col("profit").isNotNull())
    return (
        p.groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("profit", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("period", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
        .orderBy("period")
    )


# ---------------------------------------------------------------- queries


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return type_bars(read_trade_bars(spark, folder))


def bar_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed distinct bars: parsed time, date, period and numeric profit (bad text null)."""
    return _bars(spark, folder)


def bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw bars whose profit or time text does not parse, with the reason."""
    return bar_rejections(read_trade_bars(spark, folder))


def bar_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of bars in period 2 or later with their history features."""
    return bar_history_features_of(_bars(spark, folder))


def period_decayed_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed mean profit of each trade's earlier periods, per trade and period."""
    return period_decayed_profit_of(_bars(spark, folder))


def period_tail_profits(spark: SparkSession, folder: str) -> DataFrame:
    """The last three profits before each period, per trade and period."""
    return period_tail_profits_of(_bars(spark, folder))


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows tagged train or test for each walk-forward fold."""
    return walk_forward_folds_of(bar_history_features_of(_bars(spark, folder)))


def naive_profit_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold MAPE of the naive forecast profit = lag3."""
    return naive_profit_mape_of(bar_history_features_of(_bars(spark, folder)))


def profit_fold_mape(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-fold MAPE of a random forest refitted for each six-monthly fold."""
    out_dir = out_dir or fresh_path(spark, "profit_fold_mape")
    score_folds(bar_history_features_of(_bars(spark, folder)), out_dir)
    return fold_metrics(spark, out_dir)


def profit_fold_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every test bar's predicted profit from its fold's forest."""
    out_dir = out_dir or fresh_path(spark, "profit_fold_predictions")
    score_folds(bar_history_features_of(_bars(spark, folder)), out_dir)
    return fold_predictions(spark, out_dir)


def profit_walk_forward(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fold MAPEs plus max, min and mean, written as a headed CSV report."""
    from cadence.sources.text import write_csv

    out_dir = out_dir or fresh_path(spark, "profit_walk_forward")
    score_folds(bar_history_features_of(_bars(spark, folder)), os.path.join(out_dir, "folds"))
    report = mape_report(fold_metrics(spark, os.path.join(out_dir, "folds")))
    return write_csv(report, os.path.join(out_dir, "mape_report"), schema="label string, mape double")


def profit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bars, trades, longest sequence, and min/max/mean profit."""
    return profit_summary_of(_bars(spark, folder))


def trade_sequence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade: bars, first/last bar and time, missing bars, total profit."""
    return trade_sequence_summary_of(_bars(spark, folder))


def profit_by_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ten-bar period: trades, bars, mean profit and share of zero profits."""
    return profit_by_period_summary_of(_bars(spark, folder))


def trade_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Bar numbers missing from each trade's sequence."""
    return trade_sequence_gaps_of(read_trade_bars(spark, folder))


def approx_profit_quantiles_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of profit per period."""
    return approx_profit_quantiles_of(_bars(spark, folder))
