"""Typed trade bars from the raw bar table.

Rows equal in ``trade_id`` and ``bar_num`` are identical re-deliveries; one
copy is kept (a hash aggregate that drops copies map-side). Profit text
and bar time are parsed without raising: bad text becomes null, and the
row stays, because a bar with an unknown profit still counts in its
trade's history weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.functions.calendar import period_of
from cadence.sources.tables import FEATURE_COLUMNS, read_trade_bars

BAR_COLUMNS = ["trade_id", "bar_num", "ts", "date", "period", "profit", "direction", *FEATURE_COLUMNS]


def distinct_bars(raw: DataFrame) -> DataFrame:
    """One row per (trade_id, bar_num)."""
    return raw.dropDuplicates(["trade_id", "bar_num"])


def feature_values(names: list[str] = FEATURE_COLUMNS) -> list:
    """The opaque features as doubles, in the given (sorted) order.

    Input read from CSV holds them as text; ``try_cast`` turns text into
    numbers (bad text into null) and leaves doubles unchanged.
    """
    return [F.col(c).try_cast("double").alias(c) for c in names]


def type_bars(raw: DataFrame, size: int = 10) -> DataFrame:
    """Distinct bars with parsed time, date, period, numeric profit and numeric features.

    The rows are wide, so they are shuffled once, by trade and period: copies
    of a bar meet there, and so does the history that is later joined to each period.
    """
    return parsed_bars(once_per_bar(raw.withColumn("period", period_of("bar_num", size))))


def once_per_bar(bars: DataFrame) -> DataFrame:
    """One copy of each bar, with the rows of a trade and period in one partition."""
    return bars.repartition("trade_id", "period").dropDuplicates(["trade_id", "period", "bar_num"])


def parsed_bars(placed: DataFrame) -> DataFrame:
    """Raw bars with a period, row by row as ``type_bars`` types them."""
    ts = P.bar_time("time_stamp")
    return placed.select(
        "trade_id",
        "bar_num",
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        "period",
        P.decimal_text("profit").alias("profit"),
        "direction",
        *feature_values(),
    )


def bar_rejections(raw: DataFrame) -> DataFrame:
    """Distinct raw bars whose profit or time text is present but unparsable, with a reason."""
    b = distinct_bars(raw)
    reason = (
        F.when(
            F.col("profit").isNotNull() & (F.col("profit") != "") & P.decimal_text("profit").isNull(),
            F.lit("profit_unparsable"),
        )
        .when(
            F.col("time_stamp").isNotNull() & P.bar_time("time_stamp").isNull(),
            F.lit("time_unparsable"),
        )
    )
    return b.withColumn("reason", reason).where(F.col("reason").isNotNull())


def typed_bars(spark: SparkSession, folder: str) -> DataFrame:
    return type_bars(read_trade_bars(spark, folder))
