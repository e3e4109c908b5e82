"""Choosing how a small table reaches a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import fresh_path

#: Rows of a few numbers each that fit an executor's memory with room to spare.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger table is left as it is, and Spark shuffles both sides by the
    join key. Call it on tables that are cheap to count, with short rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    For tables that a loop joins with themselves. A checkpoint keeps what the
    optimizer has inferred about its columns, which doubles with each such
    join; a written table starts anew.
    """
    path = fresh_path(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: str = "doc_id", folds: int = 5):
    """Whether a row is kept from training: one fold of a fixed hash of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))
