"""Events that are followed by others of their kind close by and soon after.

Places are cut into square cells as wide as the distance, and time into slots as
long as the time span. Whatever follows an event lies in one of the nine cells around it and
in its own slot or the next one. So each event goes to these 18 places and meets, by an
equi-join, only the events that lie there. An event lies in one place, so each
pair is met once. A crowded place is split: the events that lie there are
dealt to parts, and those that look for followers go to each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events that lie in one part of a place, on average.
CROWD = 5000


def followers(events: DataFrame, distance: int, seconds: int, crowd: int = CROWD) -> DataFrame:
    """``(id, kind, n)``: how many later events of its kind follow each event that has any.

    ``events`` has ``id``, ``kind``, ``x``, ``y`` and ``t``, all whole numbers but
    the kind. A follower is later by at most ``seconds`` and lies at most ``distance`` away.
    Events at the same time don't follow each other.
    """
    cell = lambda c: F.floor(F.col(c) / distance)
    placed = events.select("id", "kind", "x", "y", "t", cell("x").alias("cx"), cell("y").alias("cy"), F.floor(F.col("t") / seconds).alias("slot"))
    place = ["kind", "cx", "cy", "slot"]
    parts = F.ceil(F.col("n") / crowd).cast("int")
    crowded = placed.groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") > crowd).select(*place, parts.alias("parts"))

    around = lambda c, a, b: F.explode(F.sequence(F.col(c) + a, F.col(c) + b))
    asking = placed.withColumn("cx", around("cx", -1, 1)).withColumn("cy", around("cy", -1, 1)).withColumn("slot", around("slot", 0, 1))
    asking = asking.join(crowded, place, "left")
    asking = asking.select("id", *place, F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("t").alias("at"))
    lying = placed.join(crowded, place, "left").select(*place, F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"), "x", "y", "t")

    dx, dy = (F.col(a).cast("long") - F.col(b) for a, b in (("x", "ax"), ("y", "ay")))
    soon = (F.col("t") > F.col("at")) & (F.col("t") <= F.col("at") + seconds)
    met = asking.join(lying, [*place, "part"]).where(soon & (dx * dx + dy * dy <= distance * distance))
    return met.groupBy("id", "kind").agg(F.count("*").alias("n"))
