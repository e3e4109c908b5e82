"""Declared schemas of the raw inputs and a reader that enforces them.

Raw report fields arrive as text. Declaring the schema instead of inferring
it keeps leading zeros (``0553``, ``041A``), avoids an inference pass over
the data, and lets Parquet scans prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.StringType()),
        T.StructField("domestic", T.StringType()),
        T.StructField("beat", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.IntegerType()),
        T.StructField("y_coordinate", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updated_on", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# The 67 opaque bar features, val12 ... val78.
FEATURE_COLUMNS = [f"val{i}" for i in range(12, 79)]

TRADE_BARS = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("bar_num", T.IntegerType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("profit", T.StringType()),
        T.StructField("direction", T.StringType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in FEATURE_COLUMNS]
)

BEAT_ADJACENCY = T.StructType(
    [T.StructField("beat_a", T.StringType()), T.StructField("beat_b", T.StringType())]
)

SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "trade_bars": TRADE_BARS,
    "beat_adjacency": BEAT_ADJACENCY,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``folder/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_reports")


def read_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_bars")


def read_beat_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "beat_adjacency")
