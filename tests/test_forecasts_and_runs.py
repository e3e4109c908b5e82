"""Queries whose results are scores or written outputs: held-out accuracy, laws and counts."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from cadence.plans import incidents, trading


def test_walk_forward_report_rows(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    report = {r.label: r.mape for r in trading.profit_walk_forward(spark, folder, scratch_dir).collect()}
    assert len(report) == 18
    folds = [v for k, v in report.items() if k not in ("max", "min", "mean") and v is not None]
    assert report["max"] == max(folds) and report["min"] == min(folds)
    assert abs(report["mean"] - sum(folds) / len(folds)) < 1e-9
    assert all(v >= 0 for v in folds)


def test_beat_index_is_the_encoder_numbering(spark, data_dir):
    from pyspark.ml.feature import StringIndexer

    raw = incidents.read_incident_reports(spark, os.path.join(data_dir, "odd"))
    got = {r.beat: r.beat_index for r in incidents.beat_frequency_index_of(raw).collect()}
    view = incidents.incident_view(raw, ["beat"]).where(F.col("beat").isNotNull())
    labels = StringIndexer(inputCol="beat", outputCol="i", stringOrderType="frequencyDesc").fit(view).labelsArray[0]
    assert got == {beat: i for i, beat in enumerate(labels)}
