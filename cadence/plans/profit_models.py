"""Choosing a profit model in each walk-forward fold, and storing one for later use."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.metrics import ape
from cadence.operators.models import forest_model, in_fixed_order
from cadence.operators.upsert import path_exists
from cadence.plans.trading import MODEL_FEATURES, bar_history_features_of, fold_table, tagged_rows
from cadence.session import fresh_path
from cadence.sources.bars import type_bars
from cadence.sources.tables import read_trade_bars

DEPTHS = (3, 5, 8)
#: The depth of a fold in which no candidate can be scored.
DEFAULT_DEPTH = 5
VALIDATION_MONTHS = 1
KEYS = ["trade_id", "bar_num"]

_CHOICES = "fold_start date, max_depth int, n_fit bigint, n_validation bigint, validation_mape double, chosen boolean, test_mape double"


def _mape(model: PipelineModel | None, rows: DataFrame) -> float | None:
    return model and model.transform(rows).agg(F.avg(ape("profit", "prediction"))).first()[0]


def tune_folds(features: DataFrame, out_dir: str, depths: tuple[int, ...] = DEPTHS, parallel: int = 8) -> DataFrame:
    """One row per fold and tree depth, with the depth chosen for the fold and its score on the test rows.

    The last month of a fold's training window validates forests fitted on the
    months before. The best depth is fitted again on the whole window. Test rows
    are scored after the choice and never enter it. A fold's rows are written
    when they are known, so a stopped run goes on with the other folds.
    """
    spark = features.sparkSession
    tagged_path, choices = os.path.join(out_dir, "tagged"), os.path.join(out_dir, "choices")
    late = F.col("date") >= F.add_months("fold_start", -VALIDATION_MONTHS)
    rows = tagged_rows(features.select(*KEYS, "date", "profit", *MODEL_FEATURES))
    rows = rows.withColumn("role", F.when((F.col("role") == "train") & late, "validation").otherwise(F.col("role")))
    if not path_exists(spark, os.path.join(tagged_path, "_SUCCESS")):
        rows.write.mode("overwrite").partitionBy("fold_start").parquet(tagged_path)
    tagged = spark.read.schema(rows.schema).parquet(tagged_path)
    sizes = {(r["fold_start"], r["role"]): r["count"] for r in tagged.groupBy("fold_start", "role").count().collect()}

    def fitted(train: DataFrame, depth: int, n: int) -> PipelineModel | None:
        return forest_model(in_fixed_order(train, KEYS, n), MODEL_FEATURES, depth=depth) if n else None

    def run(fold) -> None:
        path = os.path.join(choices, f"fold_start={fold}")
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return
        own = tagged.where(F.col("fold_start") == F.lit(fold))
        n_fit, n_validation = (sizes.get((fold, role), 0) for role in ("train", "validation"))
        first, last = own.where("role = 'train'"), own.where("role = 'validation'")
        scores = {d: _mape(fitted(first, d, n_fit), last) for d in depths}
        known = [(score, d) for d, score in scores.items() if score is not None]
        best = min(known)[1] if known else DEFAULT_DEPTH
        test = _mape(fitted(own.where("role IN ('train', 'validation')"), best, n_fit + n_validation), own.where("role = 'test'"))
        found = [(fold, d, n_fit, n_validation, score, d == best, test if d == best else None) for d, score in scores.items()]
        spark.createDataFrame(found, _CHOICES).drop("fold_start").coalesce(1).write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(run, [r.fold_start for r in fold_table(spark).collect()]))
    found = spark.read.schema(_CHOICES).parquet(choices)
    return found.select("fold_start", "max_depth", "n_fit", "n_validation", "validation_mape", "chosen", "test_mape")


def profit_model_tuning(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The tree depth chosen in each walk-forward fold on the end of its training window, and its score."""
    features = bar_history_features_of(type_bars(read_trade_bars(spark, folder)))
    return tune_folds(features, out_dir or fresh_path(spark, "profit_model_tuning"))


def store_profit_model(bars: DataFrame, path: str, before: str) -> bool:
    """Fit a forest on all model rows dated before a day and store it at ``path``; False if there are none."""
    rows = bar_history_features_of(type_bars(bars)).where(F.col("date") < F.lit(before).cast("date"))
    train = rows.select(*KEYS, "profit", *MODEL_FEATURES).persist()
    try:
        n = train.count()
        if n:
            forest_model(in_fixed_order(train, KEYS, n), MODEL_FEATURES).write().overwrite().save(path)
        return n > 0
    finally:
        train.unpersist()
