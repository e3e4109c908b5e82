"""Incident report queries: profiles, rankings, series, correlation and quality.

Every query starts from raw deliveries and reduces them to the current
incidents (latest version per id) before anything else, carrying only the
columns it needs. Each has a DataFrame-level function (``*_of``) taking the
raw table, and a function of ``(spark, folder)`` that reads the tables from
``folder`` and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.operators import counting as C
from cadence.operators import lags as L
from cadence.operators import series as S
from cadence.operators.components import connected_components
from cadence.session import checkpointed
from cadence.sources.adjacency import normalize_edges
from cadence.sources.incidents import incident_view, latest_versions
from cadence.sources.tables import read_beat_adjacency, read_incident_reports

TOP_BLOCK_YEARS = (2017, 2018, 2019)
SERIES_YEARS = (2015, 2016, 2017, 2018, 2019)
# Two eras compared by yearly level: label -> stored years.
ERAS = {"2006-2010": (2006, 2007, 2008, 2009, 2010), "2015-2019": (2015, 2016, 2017, 2018, 2019)}
HOMICIDE_PREFIX = "01"
REGION_LINK_R = 0.9


# ---------------------------------------------------------------- profiles


def monthly_average_of(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean incidents per calendar month over the year-months that have any."""
    v = incident_view(raw, ["ts"], deduplicated=deduplicated).where(F.col("ts").isNotNull())
    v = v.select(F.year("ts").alias("y"), F.month("ts").alias("month"))
    return C.mean_count(v, ["month"], ["y"]).orderBy("month")


def arrests_by_of(raw: DataFrame, dimension: str) -> DataFrame:
    """Arrests per hour, day of week or month of the incident time."""
    fn = {"hour": F.hour, "day_of_week": F.dayofweek, "month": F.month}[dimension]
    v = incident_view(raw, ["ts", "arrest"]).where(F.col("arrest") & F.col("ts").isNotNull())
    return C.count_by(v.select(fn("ts").alias(dimension)), [dimension]).orderBy(dimension)


def arrest_time_patterns_of(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Arrests by hour, day of week and month in one pass over the incidents.

    One scan and one shuffle: each arrest is expanded into its three
    (dimension, value) keys before a single partial aggregate.
    """
    v = incident_view(raw, ["ts", "arrest"], deduplicated=deduplicated).where(
        F.col("arrest") & F.col("ts").isNotNull()
    )
    keys = F.array(
        F.struct(F.lit("hour").alias("dimension"), F.hour("ts").alias("value")),
        F.struct(F.lit("day_of_week").alias("dimension"), F.dayofweek("ts").alias("value")),
        F.struct(F.lit("month").alias("dimension"), F.month("ts").alias("value")),
    )
    exploded = v.select(F.inline(keys))
    return C.count_by(exploded, ["dimension", "value"]).orderBy("dimension", "value")


def arrest_hour_weekday_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["ts", "arrest"]).where(F.col("arrest") & F.col("ts").isNotNull())
    v = v.select(F.dayofweek("ts").alias("day_of_week"), F.hour("ts").alias("hour"))
    return C.count_by(v, ["day_of_week", "hour"]).orderBy("day_of_week", "hour")


def incident_daily_counts_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["ts", "arrest"]).where(F.col("ts").isNotNull())
    return (
        v.groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"))
        .orderBy("day")
    )


def arrest_rate_by_beat_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["beat", "arrest"]).where(F.col("beat").isNotNull())
    return (
        v.groupBy("beat")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("n"))
        .orderBy("beat")
    )


def violent_class_counts_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["year", "violent_class"]).where(F.col("year").isNotNull())
    return C.count_by(v, ["year", "violent_class"]).orderBy("year", "violent_class")


def arrest_rate_by_class_year_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["year", "violent_class", "arrest"]).where(F.col("year").isNotNull())
    return (
        v.groupBy("year", "violent_class")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("n"))
        .orderBy("year", "violent_class")
    )


def monthly_average_by_class_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["ts", "violent_class"]).where(F.col("ts").isNotNull())
    v = v.select("violent_class", F.year("ts").alias("y"), F.month("ts").alias("month"))
    return C.mean_count(v, ["violent_class", "month"], ["y"]).orderBy("violent_class", "month")


def homicide_era_comparison_of(
    raw: DataFrame, eras: dict = ERAS, prefix: str = HOMICIDE_PREFIX, deduplicated: bool = False
) -> DataFrame:
    """Homicides per stored year within each era, in one scan."""
    v = latest_versions(raw, ["iucr", "year"], deduplicated=deduplicated).where(F.col("iucr").startswith(prefix))
    era = None
    for label, years in eras.items():
        cond = F.col("year").isin(list(years))
        era = F.when(cond, label) if era is None else era.when(cond, label)
    v = v.select(era.alias("era"), "year").where(F.col("era").isNotNull())
    return C.count_by(v, ["era", "year"]).orderBy("era", "year")


def district_era_comparison_of(raw: DataFrame, eras: dict = ERAS) -> DataFrame:
    (early_label, early), (late_label, late) = list(eras.items())
    v = incident_view(raw, ["district", "year"]).where(
        F.col("district").isNotNull() & F.col("year").isNotNull()
    )
    v = v.where(F.col("year").isin(list(early) + list(late)))
    out = v.groupBy("district").agg(
        F.count_if(F.col("year").isin(list(early))).alias("n_early"),
        F.count_if(F.col("year").isin(list(late))).alias("n_late"),
    )
    return (
        out.withColumn("mean_early", F.col("n_early") / F.lit(float(len(early))))
        .withColumn("mean_late", F.col("n_late") / F.lit(float(len(late))))
        .withColumn(
            "change_pct",
            F.when(
                F.col("mean_early") != 0,
                F.lit(100.0) * (F.col("mean_late") - F.col("mean_early")) / F.col("mean_early"),
            ),
        )
        .orderBy("district")
    )


def late_report_summary_of(raw: DataFrame) -> DataFrame:
    v = incident_view(raw, ["ts"], first_seen=True).where(F.col("ts").isNotNull())
    week = F.expr("INTERVAL 7 DAYS")
    year365 = F.expr("INTERVAL 365 DAYS")
    return (
        v.groupBy(F.year("ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("first_seen") > F.col("ts") + week).alias("late_7d"),
            F.count_if(F.col("first_seen") > F.col("ts") + year365).alias("late_365d"),
        )
        .orderBy("year")
    )


# ---------------------------------------------------------------- rankings


def top_blocks_of(raw: DataFrame, years=TOP_BLOCK_YEARS, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """The k most frequent block codes in the given stored years, ties by code."""
    v = incident_view(raw, ["year", "block_code"], deduplicated=deduplicated)
    v = v.where(F.col("year").isin(list(years)) & F.col("block_code").isNotNull())
    counts = C.count_by(v.select("block_code"), ["block_code"])
    return C.top_k(counts, [F.col("n").desc(), F.col("block_code").asc()], k)


def top_blocks_by_year_of(raw: DataFrame, k: int = 10) -> DataFrame:
    v = incident_view(raw, ["year", "block_code"]).where(
        F.col("year").isNotNull() & F.col("block_code").isNotNull()
    )
    counts = C.count_by(v, ["year", "block_code"])
    ranked = C.top_k_per_group(counts, ["year"], [F.col("n").desc(), F.col("block_code").asc()], k)
    return ranked.select("year", F.col("rank").cast("int"), "block_code", "n").orderBy("year", "rank")


def top_blocks_per_district_of(raw: DataFrame, k: int = 3) -> DataFrame:
    v = incident_view(raw, ["district", "block_code"]).where(
        F.col("district").isNotNull() & F.col("block_code").isNotNull()
    )
    counts = C.count_by(v, ["district", "block_code"])
    ranked = C.top_k_per_group(counts, ["district"], [F.col("n").desc(), F.col("block_code").asc()], k)
    return ranked.select("district", F.col("rank").cast("int"), "block_code", "n").orderBy(
        "district", "rank"
    )


def beat_frequency_index_of(raw: DataFrame) -> DataFrame:
    """Beats numbered by incident count, most frequent first, ties by beat.

    This is the ordering rule of the forecast's category encoder
    (``StringIndexer`` in frequency order, ties alphabetical). The numbering
    runs over the per-beat counts, one row per beat, so the incidents are
    scanned and deduplicated once.
    """
    from pyspark.sql import Window

    v = incident_view(raw, ["beat"]).where(F.col("beat").isNotNull())
    counts = C.count_by(v, ["beat"])
    order = Window.orderBy(F.col("n").desc(), F.col("beat"))
    return counts.select("beat", "n", (F.row_number().over(order) - 1).cast("int").alias("beat_index")).orderBy(
        "beat_index"
    )


# ---------------------------------------------------------------- series and correlation


def beat_series_of(raw: DataFrame, years=SERIES_YEARS, deduplicated: bool = False) -> DataFrame:
    """Each beat's zero-filled counts for ``years`` in order, as ``counts``."""
    v = incident_view(raw, ["year", "beat"], deduplicated=deduplicated)
    return S.count_series(v, "beat", "year", list(years))


def beat_pair_correlations_of(raw: DataFrame, years=SERIES_YEARS, deduplicated: bool = False) -> DataFrame:
    pairs = S.all_pair_correlations(beat_series_of(raw, years, deduplicated), "beat")
    return pairs.select(F.col("key_a").alias("beat_a"), F.col("key_b").alias("beat_b"), "r")


def beat_correlation_top_of(raw: DataFrame, years=SERIES_YEARS, k: int = 20, deduplicated: bool = False) -> DataFrame:
    pairs = beat_pair_correlations_of(raw, years, deduplicated).where(F.col("r").isNotNull())
    return C.top_k(pairs, [F.abs("r").desc(), F.col("beat_a"), F.col("beat_b")], k)


def neighbor_correlations_of(raw: DataFrame, edges: DataFrame, years=SERIES_YEARS, digits=6) -> DataFrame:
    """r of every neighbouring pair whose beats both have a series."""
    return series_neighbor_correlations(beat_series_of(raw, years), edges, digits)


def series_neighbor_correlations(series: DataFrame, edges: DataFrame, digits=6) -> DataFrame:
    pairs = S.edge_correlations(series, normalize_edges(edges), "beat", digits)
    return pairs.select(F.col("key_a").alias("beat_a"), F.col("key_b").alias("beat_b"), "r")


def adjacent_beat_correlation_of(raw: DataFrame, edges: DataFrame, years=SERIES_YEARS) -> DataFrame:
    pairs = neighbor_correlations_of(raw, edges, years).where(F.col("r").isNotNull())
    return C.top_k(pairs, [F.col("r").desc(), F.col("beat_a"), F.col("beat_b")], 1)


def beat_neighbor_correlation_of(raw: DataFrame, edges: DataFrame, years=SERIES_YEARS) -> DataFrame:
    pairs = neighbor_correlations_of(raw, edges, years, digits=None).where(F.col("r").isNotNull())
    both = pairs.select(F.col("beat_a").alias("beat"), "r").union(
        pairs.select(F.col("beat_b").alias("beat"), "r")
    )
    return (
        both.groupBy("beat")
        .agg(F.count(F.lit(1)).alias("neighbors"), F.avg("r").alias("mean_r"), F.max("r").alias("max_r"))
        .orderBy("beat")
    )


def correlated_beat_regions_of(
    raw: DataFrame, edges: DataFrame, years=SERIES_YEARS, threshold: float = REGION_LINK_R
) -> DataFrame:
    """Connected groups of neighbouring beats linked by r >= threshold."""
    series = checkpointed(raw.sparkSession, beat_series_of(raw, years))
    links = series_neighbor_correlations(series, edges).where(F.col("r") >= threshold)
    comps = connected_components(
        series.select(F.col("beat").alias("node")),
        links.select(F.col("beat_a").alias("src"), F.col("beat_b").alias("dst")),
    )
    return comps.select(F.col("node").alias("beat"), F.col("component").alias("region")).orderBy("beat")


def beat_yearly_trend_of(raw: DataFrame, years=SERIES_YEARS) -> DataFrame:
    series = beat_series_of(raw, years)
    mean = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, v: a + v) / F.lit(float(len(years)))
    return series.select(
        "beat", mean.alias("mean_n"), S.linear_slope("counts", list(years)).alias("slope")
    ).orderBy("beat")


# ---------------------------------------------------------------- weekly counts


def weekly_view(raw: DataFrame, violent_only: bool = False, deduplicated: bool = False) -> DataFrame:
    fields = ["ts", "beat", "week_start"] + (["violent_class"] if violent_only else [])
    v = incident_view(raw, fields, deduplicated=deduplicated).where(F.col("ts").isNotNull() & F.col("beat").isNotNull())
    if violent_only:
        v = v.where(F.col("violent_class") != P.NON_VIOLENT)
    return v


def weekly_lag_features_of(
    raw: DataFrame, violent_only: bool = False, lags: int = 8, deduplicated: bool = False
) -> DataFrame:
    counts = L.weekly_counts(weekly_view(raw, violent_only, deduplicated), "beat")
    out = L.add_lags(counts, "beat", "week_start", "n", lags)
    return out.select(
        "beat", "week_start", "week", "n", *[F.col(f"lag{k}") for k in range(1, lags + 1)]
    )


def beat_week_grid_of(raw: DataFrame) -> DataFrame:
    counts = L.weekly_counts(weekly_view(raw), "beat")
    return L.fill_weeks(counts, "beat").orderBy("beat", "week_start")


def lag1_baseline_r2_of(raw: DataFrame) -> DataFrame:
    from cadence.operators.metrics import r2

    return r2(weekly_lag_features_of(raw), "n", "lag1")


# ---------------------------------------------------------------- queries


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_incident_reports(spark, folder)


def top_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten block codes with the most incidents in 2017-2019."""
    return top_blocks_of(_raw(spark, folder))


def top_blocks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored year, the ten most frequent block codes, ranked."""
    return top_blocks_by_year_of(_raw(spark, folder))


def top_blocks_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, the three most frequent block codes over all years."""
    return top_blocks_per_district_of(_raw(spark, folder))


def homicide_era_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Homicides per year in 2006-2010 against 2015-2019."""
    return homicide_era_comparison_of(_raw(spark, folder))


def district_era_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly incident level per district, 2006-2010 against 2015-2019."""
    return district_era_comparison_of(_raw(spark, folder))


def arrests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per hour of day of the incident."""
    return arrests_by_of(_raw(spark, folder), "hour")


def arrests_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per day of week (1 = Sunday)."""
    return arrests_by_of(_raw(spark, folder), "day_of_week")


def arrests_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per month of the incident."""
    return arrests_by_of(_raw(spark, folder), "month")


def arrest_hour_weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per (day of week, hour of day)."""
    return arrest_hour_weekday_of(_raw(spark, folder))


def incident_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide incidents and arrests per calendar day."""
    return incident_daily_counts_of(_raw(spark, folder))


def arrest_rate_by_beat(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrest rate per beat."""
    return arrest_rate_by_beat_of(_raw(spark, folder))


def violent_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per stored year and violent class."""
    return violent_class_counts_of(_raw(spark, folder))


def arrest_rate_by_class_year(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest share per violent class and stored year."""
    return arrest_rate_by_class_year_of(_raw(spark, folder))


def monthly_average_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incidents per calendar month, per violent class."""
    return monthly_average_by_class_of(_raw(spark, folder))


def late_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of occurrence, incidents first reported over a week / a year late."""
    return late_report_summary_of(_raw(spark, folder))


def beat_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Beats numbered by incident frequency: the forecast's category index."""
    return beat_frequency_index_of(_raw(spark, folder))


def beat_year_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each beat's zero-filled annual counts, 2015-2019."""
    return beat_series_of(_raw(spark, folder)).orderBy("beat")


def beat_pair_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of annual counts for every pair of beats, 2015-2019."""
    return beat_pair_correlations_of(_raw(spark, folder))


def beat_correlation_top(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty beat pairs with the strongest correlation, either sign."""
    return beat_correlation_top_of(_raw(spark, folder))


def adjacent_beat_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbouring beat pair with the highest correlation."""
    return adjacent_beat_correlation_of(_raw(spark, folder), read_beat_adjacency(spark, folder))


def beat_neighbor_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per beat, the count, mean and maximum r with its neighbours."""
    return beat_neighbor_correlation_of(_raw(spark, folder), read_beat_adjacency(spark, folder))


def correlated_beat_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of neighbouring beats linked by strongly correlated counts."""
    return correlated_beat_regions_of(_raw(spark, folder), read_beat_adjacency(spark, folder))


def beat_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares yearly trend and mean of each beat's counts, 2015-2019."""
    return beat_yearly_trend_of(_raw(spark, folder))


def weekly_beat_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly count per beat with its eight previous observed weekly counts."""
    return weekly_lag_features_of(_raw(spark, folder))


def weekly_violent_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same lag rows, counting violent incidents only."""
    return weekly_lag_features_of(_raw(spark, folder), violent_only=True)


def beat_week_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts per beat with empty weeks filled as zero."""
    return beat_week_grid_of(_raw(spark, folder))


def lag1_baseline_r2(spark: SparkSession, folder: str) -> DataFrame:
    """R-squared of predicting each weekly count by the previous observed one."""
    return lag1_baseline_r2_of(_raw(spark, folder))
