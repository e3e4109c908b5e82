"""Which incidents lead to an arrest, predicted for each year from the years before."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.session import fresh_path
from cadence.sources.incidents import incident_view
from cadence.sources.tables import read_incident_reports

YEARS = (2015, 2016, 2017, 2018, 2019)
CATEGORIES = ["hour", "weekday", "month", "iucr", "location_description", "beat", "domestic"]
#: Keeps categories with few incidents from being taken at their word.
PENALTY = 1e-4


def arrest_rows(raw: DataFrame) -> DataFrame:
    """Incidents with a known time and outcome, and what was known of them beforehand, as text."""
    view = incident_view(raw.withColumn("outcome", P.text_bool("arrest")), ["id", "ts", "outcome", "iucr", "location_description", "beat", "domestic"])
    times = {"year": F.year("ts"), "hour": F.hour("ts"), "weekday": F.dayofweek("ts"), "month": F.month("ts")}
    rows = view.where(F.col("ts").isNotNull() & F.col("outcome").isNotNull()).withColumns(times)
    return rows.select("id", "year", F.col("outcome").alias("arrest"), *[F.col(c).cast("string").alias(c) for c in CATEGORIES])


def arrest_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on one-hot categories; a missing or new category has a place of its own."""
    index, vector = [f"_{c}_index" for c in CATEGORIES], [f"_{c}" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=vector, handleInvalid="keep"),
        VectorAssembler(inputCols=vector, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", maxIter=30, regParam=PENALTY),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("_label", F.col("arrest").cast("double")))


def arrest_prediction_in(raw: DataFrame, out_dir: str, years: tuple[int, ...] = YEARS, parallel: int = 3) -> tuple[DataFrame, DataFrame]:
    """``(predictions, accuracy)``, both written under ``out_dir``.

    Incidents are written once, by year, so that a year's model reads the
    years before and nothing else. ``accuracy`` has the share of right
    predictions of each year, beside the share that "no arrest" would get right. A year
    without earlier incidents has no predictions. If all earlier incidents ended alike,
    that outcome is certain.
    """
    spark, path, predicted = raw.sparkSession, os.path.join(out_dir, "incidents"), os.path.join(out_dir, "predictions")
    arrest_rows(raw).write.partitionBy("year").parquet(path)
    rows = spark.read.schema("id bigint, arrest boolean, " + ", ".join(f"{c} string" for c in CATEGORIES) + ", year int").parquet(path)
    totals = rows.groupBy("year").agg(F.count("*").alias("n"), F.count_if("arrest").alias("arrests")).collect()

    def predict(year: int) -> None:
        n, arrests = (sum(r[c] for r in totals if r.year < year) for c in ("n", "arrests"))
        if n == 0:
            return
        own = rows.where(F.col("year") == year)
        if arrests in (0, n):
            scored = own.withColumn("probability", F.lit(arrests / n))
        else:
            scored = arrest_model(rows.where(F.col("year") < year)).transform(own).withColumn("probability", vector_to_array("_probability")[1])
        scored.select("id", "arrest", "probability").write.parquet(os.path.join(predicted, f"year={year}"))

    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(predict, years))
    empty = spark.createDataFrame([], "id bigint, year int, arrest boolean, probability double")
    done = [y for y in years if any(r.year < y for r in totals)]
    found = spark.read.schema("id bigint, arrest boolean, probability double, year int").parquet(predicted).select(*empty.columns) if done else empty
    right = ((F.col("probability") >= 0.5) == F.col("arrest")).cast("int")
    accuracy = found.groupBy("year").agg(F.count("*").alias("n"), F.avg(right).alias("accuracy"), F.avg((~F.col("arrest")).cast("int")).alias("without_model"))
    accuracy.write.parquet(os.path.join(out_dir, "accuracy"))
    return found, spark.read.parquet(os.path.join(out_dir, "accuracy")).orderBy("year")


def arrest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of an arrest for every incident of 2015 to 2019, from a model of the years before."""
    return arrest_prediction_in(read_incident_reports(spark, folder), fresh_path(spark, "arrest_prediction"))[0]
