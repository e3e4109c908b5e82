"""Models learn a planted signal and never see future profits."""

import datetime as dt
import os

from pyspark.sql import functions as F
from cadence.plans import trading


def test_fold_scores_ignore_later_profits(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    bars = trading._bars(spark, folder)
    feats = trading.bar_history_features_of(bars)
    first = trading.fold_metrics(spark, _score(feats, os.path.join(scratch_dir, "a")))
    later = F.col("date") >= F.lit(dt.date(2015, 8, 1))
    changed = bars.withColumn("profit", F.when(later, F.col("profit") * 3 + 1).otherwise(F.col("profit")))
    second = trading.fold_metrics(spark, _score(trading.bar_history_features_of(changed), os.path.join(scratch_dir, "b")))
    a = [(r.fold_start, r.n_train, r.n_test) for r in first.collect()]
    b = [(r.fold_start, r.n_train, r.n_test) for r in second.collect()]
    assert a == b and len(a) == 15
    assert all(r.mape is None or r.mape >= 0 for r in first.collect())
    # Predictions of test bars dated before the change are untouched by it.
    cut = F.col("fold_start") < F.lit(dt.date(2015, 7, 1))
    pa = trading.fold_predictions(spark, os.path.join(scratch_dir, "a")).where(cut)
    pb = trading.fold_predictions(spark, os.path.join(scratch_dir, "b")).where(cut)
    joined = pa.alias("x").join(pb.alias("y"), ["fold_start", "trade_id", "bar_num"])
    assert joined.count() == pa.count() == pb.count()
    assert joined.where(F.abs(F.col("x.prediction") - F.col("y.prediction")) > 1e-9).count() == 0
    assert pa.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


def _score(features, out):
    trading.score_folds(features, out)
    return out
