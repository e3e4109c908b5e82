"""Arrest predictions: every incident once, learned from earlier years only."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cadence.plans.arrest_models import arrest_prediction_in, arrest_rows
from cadence.sources.tables import read_incident_reports


def test_later_years_never_change_a_prediction(spark, data_dir, scratch_dir):
    raw = read_incident_reports(spark, os.path.join(data_dir, "sf0.001"))
    found, accuracy = arrest_prediction_in(raw, os.path.join(scratch_dir, "a"))
    rows = arrest_rows(raw).where("year between 2015 and 2019")
    assert found.count() == rows.count() and found.join(rows, ["id", "year", "arrest"]).count() == rows.count()
    assert found.where("probability is null or not probability between 0 and 1").count() == 0
    assert [r.year for r in accuracy.collect()] == [2015, 2016, 2017, 2018, 2019]
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(found.select(F.col("arrest").cast("double").alias("label"), "probability"))
    assert area > 0.7

    # The outcomes of 2017 and later turned round, for the test.
    late = F.substring("date", 7, 4) >= "2017"
    turned = raw.withColumn("arrest", F.when(late & (F.col("arrest") == "true"), "false").when(late & (F.col("arrest") == "false"), "true").otherwise(F.col("arrest")))
    other, _ = arrest_prediction_in(turned, os.path.join(scratch_dir, "b"), (2016, 2017))
    both = found.join(other.select("id", F.col("probability").alias("p")), "id")
    assert both.count() > 0 and both.where("abs(probability - p) > 1e-6").count() == 0


def test_without_earlier_incidents_or_with_one_outcome(spark, data_dir, scratch_dir):
    raw = read_incident_reports(spark, os.path.join(data_dir, "odd"))
    late = raw.where(F.substring("date", 7, 4) == "2019")
    assert arrest_prediction_in(late, os.path.join(scratch_dir, "a"))[0].count() == 0
    never = raw.withColumn("arrest", F.lit("false"))
    found, _ = arrest_prediction_in(never, os.path.join(scratch_dir, "b"), (2018,))
    assert found.count() > 0 and found.where("probability != 0").count() == 0
