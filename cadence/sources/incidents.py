"""Current incidents from raw report deliveries.

An incident can be delivered several times: identical re-deliveries, and
later versions with a greater ``updated_on``. The current state of an
incident is its row with the greatest ``updated_on``; rows equal in ``id``
and ``updated_on`` are identical, so any one of them stands for the group.

``latest_versions`` is the single place that applies this rule. It projects
only the columns a query asks for before the shuffle, and uses a
``row_number() = 1`` window, for which Spark inserts a partial group limit
before the exchange: repeated copies of one id collapse map-side, so even
an id with a huge number of copies sends at most one row per input
partition through the shuffle. Filters on report fields must be applied
after this step, never before, or an older version could stand in for a
newer one that fails the filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.functions import parse as P


def latest_versions(
    raw: DataFrame, columns: Iterable[str] | None = None, first_seen: bool = False, deduplicated: bool = False
) -> DataFrame:
    """Keep each id's latest version, carrying only ``columns``.

    With ``first_seen`` the result also holds the earliest ``updated_on``
    among all rows of the id, the time the incident was first reported.
    ``deduplicated`` says the input already holds one latest row per id (a
    published current state), so no shuffle is needed.
    """
    wanted = list(columns) if columns is not None else list(raw.columns)
    keep = list(dict.fromkeys(["id", "updated_on", *wanted]))
    if deduplicated and not first_seen:
        return raw.select(*keep)
    ordered = Window.partitionBy("id").orderBy(F.col("updated_on").desc())
    df = raw.select(*keep)
    if first_seen:
        # Both aggregates combine an id's copies before the shuffle.
        newest = df.groupBy("id").agg(
            F.min("updated_on").alias("first_seen"), F.max_by(F.struct(*keep), "updated_on").alias("_row")
        )
        return newest.select("_row.*", "first_seen")
    return df.withColumn("_rn", F.row_number().over(ordered)).where("_rn = 1").drop("_rn")


def incident_view(
    raw: DataFrame, fields: Iterable[str], first_seen: bool = False, deduplicated: bool = False
) -> DataFrame:
    """Latest versions with derived report fields.

    ``fields`` names what the caller needs among: ``ts``, ``beat`` (padded),
    ``block_code``, ``arrest`` (true only for text ``'true'``), ``violent_class``,
    ``district`` (trimmed), ``week_start``, ``week``, and any raw column.
    Only the raw columns behind the requested fields are read.
    """
    fields = list(fields)
    needs = {
        "ts": ["date"],
        "beat": ["beat"],
        "block_code": ["block"],
        "arrest": ["arrest"],
        "violent_class": ["iucr"],
        "district": ["district"],
        "week_start": ["date"],
        "week": ["date"],
    }
    raw_cols: list[str] = []
    for f in fields:
        raw_cols.extend(needs.get(f, [f]))
    df = latest_versions(raw, dict.fromkeys(raw_cols), first_seen=first_seen, deduplicated=deduplicated)
    derived: dict[str, Column] = {}
    if {"ts", "week_start", "week"} & set(fields):
        derived["ts"] = P.report_time("date")
    if "beat" in fields:
        derived["beat"] = P.pad_beat("beat")
    if "block_code" in fields:
        derived["block_code"] = P.block_code("block")
    if "arrest" in fields:
        derived["arrest"] = P.is_true_text("arrest")
    if "violent_class" in fields:
        derived["violent_class"] = P.violent_class("iucr")
    if "district" in fields:
        derived["district"] = P.trimmed("district")
    df = df.withColumns(derived)
    extra: dict[str, Column] = {}
    if "week_start" in fields:
        extra["week_start"] = cal.week_start("ts")
    if "week" in fields:
        extra["week"] = cal.iso_week("ts")
    if extra:
        df = df.withColumns(extra)
    out = list(dict.fromkeys(fields + (["first_seen"] if first_seen else [])))
    return df.select(*out)


def typed_incident(df: DataFrame) -> DataFrame:
    """Type a latest-version row into the current-incident layout."""
    return df.select(
        "id",
        "case_number",
        P.report_time("date").alias("ts"),
        "year",
        "block",
        P.block_code("block").alias("block_code"),
        "iucr",
        "primary_type",
        "description",
        "location_description",
        P.text_bool("arrest").alias("arrest"),
        P.text_bool("domestic").alias("domestic"),
        P.pad_beat("beat").alias("beat"),
        "district",
        "ward",
        "community_area",
        "fbi_code",
        "x_coordinate",
        "y_coordinate",
        "latitude",
        "longitude",
        "updated_on",
    )


def rejection_reason(date: Column | str = "date", beat: Column | str = "beat") -> Column:
    """Why a latest version cannot enter the current table, or null if it can."""
    d = F.col(date) if isinstance(date, str) else date
    b = F.col(beat) if isinstance(beat, str) else beat
    return (
        F.when(P.report_time(d).isNull(), F.lit("date_unparsable"))
        .when(b.isNull(), F.lit("beat_missing"))
        .when(~P.valid_beat(b), F.lit("beat_invalid"))
    )


def checked_latest(raw: DataFrame) -> DataFrame:
    """Latest raw version per id with a ``reason`` column (null when it is valid)."""
    return latest_versions(raw).withColumn("reason", rejection_reason())


def split_checked(checked: DataFrame, raw_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    current = typed_incident(checked.where(F.col("reason").isNull()))
    quarantine = checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    return current, quarantine


def split_current(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest version per id, split into (typed current rows, quarantined raw rows).

    A latest version that fails validation is quarantined with a ``reason``;
    an older version of the same id never stands in for it.
    """
    return split_checked(checked_latest(raw), list(raw.columns))
