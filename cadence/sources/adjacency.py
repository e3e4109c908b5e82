"""Beat adjacency as one row per unordered pair of neighbouring beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse as P
from cadence.sources.tables import read_beat_adjacency


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Pad both beats, orient each pair as ``beat_a < beat_b``, drop self-pairs and repeats."""
    a = P.pad_beat("beat_a")
    b = P.pad_beat("beat_b")
    return (
        edges.select(F.least(a, b).alias("beat_a"), F.greatest(a, b).alias("beat_b"))
        .where(F.col("beat_a") != F.col("beat_b"))
        .distinct()
    )


def adjacency_load(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized neighbour pairs from the beat adjacency list."""
    return normalize_edges(read_beat_adjacency(spark, folder)).orderBy("beat_a", "beat_b")
