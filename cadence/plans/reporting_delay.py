"""Recent incident counts, corrected for reports that are still to come.

Some incidents are reported months after they happened, so the counts of
the latest months are too low at first. How past months filled up, from one month
of delay to the next, tells by which factor a recent count will still grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.sources.tables import read_incident_reports

#: Reports from this day on are unknown to the forecast.
KNOWN_BEFORE = dt.date(2020, 1, 1)
MONTHS = 24


def _month(c: Column) -> Column:
    """Months since year 0, so that differences are whole months."""
    return F.year(c) * 12 + F.month(c) - 1


def incident_nowcast_of(raw: DataFrame, known_before: dt.date = KNOWN_BEFORE, months: int = MONTHS) -> DataFrame:
    """Known, forecast and final incidents for each of the ``months`` months before ``known_before``.

    The incidents are shuffled once, by id, for what was known and for what
    finally came in. From there on there is one row for each month and delay.
    """
    last = known_before.year * 12 + known_before.month - 2
    known = F.col("updated_on") < F.lit(known_before)
    reports = raw.select("id", "updated_on", "date")
    incidents = reports.groupBy("id").agg(
        F.max_by("date", "updated_on").alias("final"),
        F.max_by("date", F.when(known, F.col("updated_on"))).alias("known"),
        F.min(F.when(known, F.col("updated_on"))).alias("first"),
    )
    placed = incidents.select(
        _month(P.report_time("final")).alias("final"),
        F.when(F.col("first").isNotNull(), _month(P.report_time("known"))).alias("known"),
        _month(F.col("first")).alias("first"),
    )
    delay = F.greatest(F.col("first") - F.col("known"), F.lit(0))
    counts = placed.groupBy("final", "known", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))

    # How much a month's count grows from delay k to k + 1, over the months old enough to show it.
    steps = F.sequence(F.lit(0), F.least(F.lit(months - 1), F.lit(last - 1) - F.col("known")))
    seen = counts.where(F.col("known") < last).select("delay", "n", F.explode(steps).alias("k")).where("delay <= k + 1")
    growth = seen.groupBy("k").agg((F.sum("n") / F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")))).alias("growth"))

    wanted = raw.sparkSession.range(last - months + 1, last + 1).select(F.col("id").cast("int").alias("m"))
    ahead = wanted.select("m", F.explode(F.sequence(F.lit(last) - F.col("m"), F.lit(months - 1))).alias("k"))
    factors = ahead.join(growth, "k", "left").groupBy("m").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("factor"))
    now = counts.groupBy(F.col("known").alias("m")).agg(F.sum("n").alias("known_n"))
    then = counts.groupBy(F.col("final").alias("m")).agg(F.sum("n").alias("final_n"))
    none = F.lit(0).cast("bigint")
    return (
        factors.join(now, "m", "left")
        .join(then, "m", "left")
        .select(
            F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
            F.coalesce("known_n", none).alias("known_n"),
            (F.coalesce("known_n", none) * F.col("factor")).alias("nowcast_n"),
            F.coalesce("final_n", none).alias("final_n"),
        )
        .orderBy("month")
    )


def incident_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of 2018 and 2019 as known at the end of 2019, with late reports foreseen, and as finally reported."""
    return incident_nowcast_of(read_incident_reports(spark, folder))
