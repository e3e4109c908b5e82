"""Data-quality reports, incident version history and sketch-based summaries.

Quality checks run over the raw rows, repeats and older versions included,
as conditional counts in one aggregate; the distinct-row and distinct-id
counts enter as scalar subqueries, so each report is a handful of scans
with partial aggregation and no collection of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.sources.incidents import incident_view
from cadence.sources.tables import FEATURE_COLUMNS, read_incident_reports, read_trade_bars


def _report(base: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per check: name, n and share of all rows; checks in the given order."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [c.alias(f"_c{i}") for i, (_, c) in enumerate(checks)]
    row = base.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(f"_c{i}").cast("bigint").alias("n"),
                F.lit(i).alias("_order"),
            )
            for i, (name, _) in enumerate(checks)
        ]
    )
    return (
        row.select(F.col("_rows"), F.inline(entries))
        .select("check", "n", F.try_divide(F.col("n").cast("double"), F.col("_rows")).alias("share"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def incident_quality_report_of(raw: DataFrame) -> DataFrame:
    ts = P.report_time("date")
    beat = F.col("beat")
    # Rows equal in id and time of delivery are copies, so only these two columns are shuffled.
    distinct_rows = raw.select("id", "updated_on").distinct().select(F.count(F.lit(1))).scalar()
    distinct_ids = raw.select("id").distinct().select(F.count(F.lit(1))).scalar()
    checks = [
        ("date_unparsable", F.count_if(ts.isNull())),
        ("beat_missing", F.count_if(beat.isNull())),
        ("beat_unpadded", F.count_if(F.coalesce(beat.rlike(r"^\d{1,3}$"), F.lit(False)))),
        ("beat_invalid", F.count_if(beat.isNotNull() & ~beat.rlike(P.BEAT_SHAPE))),
        ("iucr_missing", F.count_if(F.col("iucr").isNull())),
        ("block_missing", F.count_if(F.col("block").isNull())),
        ("arrest_not_boolean", F.count_if(~F.coalesce(F.col("arrest").isin("true", "false"), F.lit(False)))),
        ("year_missing", F.count_if(F.col("year").isNull())),
        ("year_mismatch", F.count_if(F.col("year").isNotNull() & ts.isNotNull() & (F.col("year") != F.year(ts)))),
        ("coordinates_missing", F.count_if(F.col("x_coordinate").isNull() | F.col("y_coordinate").isNull())),
        ("exact_repeat", F.count(F.lit(1)) - distinct_rows),
        ("superseded_version", distinct_rows - distinct_ids),
    ]
    return _report(raw, checks)


def bar_quality_report_of(raw: DataFrame) -> DataFrame:
    profit = F.col("profit")
    missing = profit.isNull() | (profit == "")
    parsed = P.decimal_text(profit)
    feature_missing = None
    for c in FEATURE_COLUMNS:
        cond = F.col(c).isNull() | F.isnan(c)
        feature_missing = cond if feature_missing is None else feature_missing | cond
    # Rows equal in trade and bar number are copies.
    distinct_rows = raw.select("trade_id", "bar_num").distinct().select(F.count(F.lit(1))).scalar()
    per_trade = (
        raw.where(F.col("bar_num").isNotNull())
        .groupBy("trade_id")
        .agg((F.max("bar_num") - F.count_distinct("bar_num")).alias("gap"))
    )
    gaps = per_trade.select(F.coalesce(F.sum("gap"), F.lit(0))).scalar()
    checks = [
        ("exact_repeat", F.count(F.lit(1)) - distinct_rows),
        ("profit_missing", F.count_if(missing)),
        ("profit_unparsable", F.count_if(~missing & parsed.isNull())),
        ("profit_zero", F.count_if(parsed == 0)),
        ("time_unparsable", F.count_if(P.bar_time("time_stamp").isNull())),
        ("feature_missing", F.count_if(feature_missing)),
        ("direction_missing", F.count_if(F.col("direction").isNull())),
        ("bar_gap", F.first(gaps)),
    ]
    return _report(raw, checks)


def incident_version_history_of(raw: DataFrame) -> DataFrame:
    """Ids with two or more distinct versions, with when and what changed.

    Distinct versions are distinct ``updated_on`` values of the id (rows
    equal in id and updated_on are identical copies).
    """
    v = raw.select("id", "updated_on", "arrest", "iucr")
    out = v.groupBy("id").agg(
        F.count_distinct("updated_on").alias("versions"),
        F.min("updated_on").alias("first_updated_on"),
        F.max("updated_on").alias("last_updated_on"),
        F.min_by(F.struct("arrest", "iucr"), "updated_on").alias("_first"),
        F.max_by(F.struct("arrest", "iucr"), "updated_on").alias("_last"),
    )
    return out.where(F.col("versions") >= 2).select(
        "id",
        "versions",
        "first_updated_on",
        "last_updated_on",
        (~F.col("_first.arrest").eqNullSafe(F.col("_last.arrest"))).alias("arrest_changed"),
        (~F.col("_first.iucr").eqNullSafe(F.col("_last.iucr"))).alias("iucr_changed"),
    ).orderBy("id")


def approx_distinct_blocks_of(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per beat, a HyperLogLog++ estimate of distinct block texts (relative error ~rsd)."""
    v = incident_view(raw, ["beat", "block"]).where(F.col("beat").isNotNull())
    return (
        v.groupBy("beat")
        .agg(F.approx_count_distinct("block", rsd).cast("bigint").alias("est_blocks"))
        .orderBy("beat")
    )


def approx_top_blocks_of(raw: DataFrame, support: float = 0.015) -> DataFrame:
    """Block codes holding at least ``support`` of the incidents, with their counts.

    Counting per code is a hash aggregate whose partial step leaves one row
    per code and input partition, so the shuffle is bounded by the number
    of codes, not incidents; the counts are exact, which is within any
    heavy-hitter error bound.
    """
    v = incident_view(raw, ["block_code"]).where(F.col("block_code").isNotNull())
    total = v.select(F.count(F.lit(1))).scalar()
    counts = v.groupBy("block_code").agg(F.count(F.lit(1)).alias("est_n"))
    return counts.where(F.col("est_n") >= total * F.lit(support)).orderBy(F.col("est_n").desc(), "block_code")


def approx_median_delay_of(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per district: exact count and approximate median hours from incident to first report."""
    v = incident_view(raw, ["ts", "district"], first_seen=True).where(
        F.col("ts").isNotNull() & F.col("district").isNotNull()
    )
    # Wall-clock difference of two zone-free timestamps; no session zone involved.
    hours = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("first_seen")) / F.lit(3_600_000_000.0)
    return (
        v.select("district", hours.alias("delay"))
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", 0.5, accuracy).alias("median_hours"))
        .orderBy("district")
    )


def incident_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident rows failing each data-quality check."""
    return incident_quality_report_of(read_incident_reports(spark, folder))


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trade bar rows failing each data-quality check."""
    return bar_quality_report_of(read_trade_bars(spark, folder))


def incident_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents delivered in more than one version: when, and what changed."""
    return incident_version_history_of(read_incident_reports(spark, folder))


def approx_distinct_blocks_per_beat(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct block addresses per beat."""
    return approx_distinct_blocks_of(read_incident_reports(spark, folder))


def approx_top_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter block codes over all years with their counts."""
    return approx_top_blocks_of(read_incident_reports(spark, folder))


def approx_median_report_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median report delay in hours per district."""
    return approx_median_delay_of(read_incident_reports(spark, folder))
