"""Forecasts with neighbours, rolling folds, tuned and stored profit models."""

import datetime as dt
import os
import random
from cadence.plans.profit_models import  tune_folds
from cadence.plans.trading import MODEL_FEATURES, bar_history_features_of
from cadence.sources.tables import read_incident_reports


def _model_rows(spark, late_profit):
    """Made-up rows of one fold, whose test profits are given."""
    rng, rows = random.Random(8), []
    for i in range(240):
        day = dt.date(2010, 1, 1) + dt.timedelta(i % 205)
        values = [rng.uniform(-5, 5) for _ in MODEL_FEATURES]
        rows.append((str(i), 11, day, late_profit if day >= dt.date(2010, 7, 1) else round(values[0] * 3 + rng.uniform(-1, 1), 2), *values))
    return spark.createDataFrame(rows, "trade_id string, bar_num int, date date, profit double, " + ", ".join(f"{c} double" for c in MODEL_FEATURES))


def test_test_rows_never_influence_the_choice(spark, scratch_dir):
    one, other = (tune_folds(_model_rows(spark, p), f"{scratch_dir}/{p}").collect() for p in (1.0, 500.0))
    assert len(one) == len(other) == 45
    assert [r[:6] for r in sorted(one)] == [r[:6] for r in sorted(other)]
    fold = [r for r in one if r.fold_start == dt.date(2010, 7, 1)]
    best = min(fold, key=lambda r: (r.validation_mape, r.max_depth))
    assert [r.max_depth for r in fold if r.chosen] == [best.max_depth] and best.test_mape is not None
    empty = [r for r in one if r.n_fit == 0 and r.n_validation == 0]
    assert all(r.chosen == (r.max_depth == 5) and r.validation_mape is None and r.test_mape is None for r in empty)
