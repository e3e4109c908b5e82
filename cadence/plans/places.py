"""Queries about where incidents lie: what follows close by, clusters, and borders of beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.functions import parse as P
from cadence.operators.near_repeats import followers
from cadence.session import checkpointed
from cadence.sources.adjacency import normalize_edges
from cadence.sources.incidents import incident_view
from cadence.sources.tables import read_beat_adjacency, read_incident_reports

NEAR_FEET = 1000
NEAR_SECONDS = 14 * 24 * 3600
HOTSPOT_FEET = 1000
HOTSPOT_YEARS = (2017, 2019)
BORDER_FEET = 500


def near_repeat_violence_of(raw: DataFrame, distance: int = NEAR_FEET, seconds: int = NEAR_SECONDS) -> DataFrame:
    """Per violent class: incidents, those followed by another close by and soon after, and all such pairs."""
    view = incident_view(raw, ["id", "ts", "violent_class", "x_coordinate", "y_coordinate"])
    events = view.where(F.col("violent_class") != P.NON_VIOLENT).select(
        "id", F.col("violent_class").alias("kind"), F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), cal.wall_seconds("ts").alias("t")
    ).dropna()
    # One pass over the latest versions serves the counts and both sides of the join.
    events = checkpointed(raw.sparkSession, events)
    pairs = followers(events, distance, seconds).groupBy("kind").agg(F.count("*").alias("n_followed"), F.sum("n").alias("n_pairs"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return events.groupBy("kind").agg(F.count("*").alias("n")).join(pairs, "kind", "left").select(
        F.col("kind").alias("violent_class"), "n", zero("n_followed").alias("n_followed"), zero("n_pairs").alias("n_pairs"),
        (zero("n_followed") / F.col("n")).alias("followed_share"),
    )


def violence_hotspots_of(raw: DataFrame, size: int = HOTSPOT_FEET, years: tuple[int, int] = HOTSPOT_YEARS) -> DataFrame:
    """A Getis-Ord Gi* score per map cell: how far violence in and around it lies above chance."""
    view = incident_view(raw, ["x_coordinate", "y_coordinate", "year", "violent_class"])
    cell = lambda c: F.floor(F.col(c) / size).cast("int")
    counted = (F.col("violent_class") != P.NON_VIOLENT) & F.col("year").between(*years)
    located = view.where(F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull())
    cells = located.groupBy(cell("x_coordinate").alias("cell_x"), cell("y_coordinate").alias("cell_y")).agg(F.count_if(counted).alias("n"))
    cells = checkpointed(raw.sparkSession, cells)  # one row per map cell
    total = cells.agg(F.count("*").cast("double").alias("cells"), F.avg("n").alias("m"), F.stddev_pop("n").alias("s"))
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    sent = cells.select(around("cell_x"), "cell_y", "n").select("cell_x", around("cell_y"), "n")
    near = sent.groupBy("cell_x", "cell_y").agg(F.count("*").alias("w"), F.sum("n").alias("near_n"))
    spread = F.sqrt(F.try_divide(F.col("cells") * F.col("w") - F.col("w") * F.col("w"), F.col("cells") - 1))
    z = F.try_divide(F.col("near_n") - F.col("m") * F.col("w"), F.col("s") * spread)
    return cells.join(near, ["cell_x", "cell_y"]).join(F.broadcast(total)).select("cell_x", "cell_y", "n", F.round(z, 6).alias("z"))


def beat_borders_of(raw: DataFrame, edges: DataFrame, size: int = BORDER_FEET) -> DataFrame:
    """Pairs of beats whose map cells touch, with the number of shared sides and whether the pair is listed."""
    view = incident_view(raw, ["beat", "x_coordinate", "y_coordinate"]).dropna()
    cell = lambda c: F.floor(F.col(c) / size).cast("int")
    counts = view.groupBy(cell("x_coordinate").alias("cx"), cell("y_coordinate").alias("cy"), "beat").agg(F.count("*").alias("n"))
    # Of equal counts, the beat that is smaller as text owns the cell.
    owned = counts.groupBy("cx", "cy").agg(F.min(F.struct((-F.col("n")).alias("n"), "beat")).alias("best")).select("cx", "cy", F.col("best.beat").alias("beat"))
    owned = checkpointed(raw.sparkSession, owned)
    step = F.explode(F.array(F.struct(F.lit(1).alias("x"), F.lit(0).alias("y")), F.struct(F.lit(0).alias("x"), F.lit(1).alias("y"))))
    sides = owned.select("cx", "cy", F.col("beat").alias("a"), step.alias("to")).select((F.col("cx") + F.col("to.x")).alias("cx"), (F.col("cy") + F.col("to.y")).alias("cy"), "a")
    touching = sides.join(owned, ["cx", "cy"]).where(F.col("a") != F.col("beat"))
    shared = touching.groupBy(F.least("a", "beat").alias("beat_a"), F.greatest("a", "beat").alias("beat_b")).agg(F.count("*").alias("sides"))
    listed = normalize_edges(edges).withColumn("listed", F.lit(True))
    return shared.join(listed, ["beat_a", "beat_b"], "full").select("beat_a", "beat_b", F.coalesce("sides", F.lit(0)).cast("bigint").alias("sides"), F.coalesce("listed", F.lit(False)).alias("listed"))


def near_repeat_violence(spark: SparkSession, folder: str) -> DataFrame:
    """How often a violent incident is followed by another of its class within 1,000 feet and two weeks."""
    return near_repeat_violence_of(read_incident_reports(spark, folder))


def violence_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Where violent incidents of the last three years cluster beyond chance."""
    return violence_hotspots_of(read_incident_reports(spark, folder))


def beat_borders(spark: SparkSession, folder: str) -> DataFrame:
    """Which beats border each other, judging from where their incidents lie."""
    return beat_borders_of(read_incident_reports(spark, folder), read_beat_adjacency(spark, folder))
