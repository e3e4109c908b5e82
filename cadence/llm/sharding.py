"""Shards of near equal size by histogram sort.

Every row has a sort key: the hash of its text, then the hash of its id. Copies
of a text lie next to each other in that order, and a group of copies can still
be cut. The borders between shards are found in rounds. Each round counts
exactly how many bytes lie below a set of probe keys, over all partitions, and
places new probes only around the borders that are still too far off. Keys and
sizes are all that these rounds read. Then the rows move once, each straight to
its place.

A shard consists of pieces that one task can sort. The number of rows in each
piece gives its first slot, so slots need no pass over a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.joins import broadcast_if_small
from cadence.session import checkpointed

#: Probe keys around each open border in a round.
PROBES = 64
#: How far a border may lie from its place, as a share of a shard.
TOLERANCE = 0.005
#: Bytes of text that one task sorts.
PIECE_BYTES = 128 << 20

_HALF = 1 << 63
_LOW = (1 << 64) - 1


def _sort_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Both hashes as one string of bytes that sorts like the pair."""
    pair = np.column_stack((high, low)).astype(np.int64).view(np.uint64) ^ np.uint64(_HALF)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def _joined(high: int, low: int) -> int:
    return (high + _HALF) << 64 | (low + _HALF)


def _parted(key: int) -> tuple[int, int]:
    return (key >> 64) - _HALF, (key & _LOW) - _HALF


def _histogram(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Of each interval between probes that has rows, in order: the bytes below it and in it, its least, greatest and middle key."""
    edges = _sort_keys(*np.array([_parted(p) for p in probes], np.int64).reshape(-1, 2).T)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, size = (batch.column(c).to_numpy() for c in ("high", "low", "size"))
            order = np.argsort(_sort_keys(high, low), kind="stable")
            high, low, size = high[order], low[order], size[order]
            interval = np.searchsorted(edges, _sort_keys(high, low), "right")
            first = np.flatnonzero(np.diff(interval, prepend=-1))
            last = np.append(first[1:], len(interval)) - 1
            middle = (first + last) // 2
            found = [interval[first], np.add.reduceat(size, first) if len(first) else size, high[first], low[first], high[last], low[last], high[middle], low[middle]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["interval", "size", "h0", "l0", "h1", "l1", "h2", "l2"])

    parts = keys.mapInArrow(count, "interval long, size long, h0 long, l0 long, h1 long, l1 long, h2 long, l2 long")
    rows = parts.groupBy("interval").agg(
        F.sum("size").alias("size"), F.min(F.struct("h0", "l0")).alias("least"), F.max(F.struct("h1", "l1")).alias("greatest"), F.max(F.struct("size", "h2", "l2")).alias("middle")
    )
    found, below = [], 0
    for r in sorted(rows.collect()):
        found.append((below, r["size"], _joined(*r["least"]), _joined(*r["greatest"]), _joined(*r["middle"][1:])))
        below += r["size"]
    return found


def _probes_between(least: int, greatest: int, middle: int) -> set[int]:
    """Probes at both ends of an interval and in it: only between different texts, as long as there are any."""
    step = 64 if least >> 64 != greatest >> 64 else 0
    a, b, m = least >> step, greatest >> step, middle >> step
    inner = (*(a + (b - a) * i // PROBES for i in range(1, PROBES + 1)), m, m + 1)
    return {least, greatest + 1, *(p << step for p in inner if a < p <= b)}


def split_keys(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The first key of each shard but the first, from rows of ``high``, ``low`` and ``size``."""
    total, borders, probes = 0, {}, {i << 118 for i in range(1, 1 << 10)}
    while probes:
        histogram = _histogram(keys, sorted(probes))
        total = total or sum(x[1] for x in histogram)
        slack, probes = tolerance * total / shards, set()
        for i in range(1, shards):
            target = total * i / shards
            at = next((x for x in histogram if x[0] <= target < x[0] + x[1]), None)
            if i in borders or at is None:
                continue
            below, size, least, greatest, middle = at
            before, after = target - below, below + size - target
            if min(before, after) <= slack or least == greatest:
                borders[i] = least if before <= after else greatest + 1
            else:
                probes |= _probes_between(least, greatest, middle)
    return [_parted(borders[i]) for i in sorted(borders)]


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    ``size`` is the text's UTF-8 bytes plus 1; a null text has no bytes. The
    sizes of two shards differ by at most ``tolerance`` of a shard on each side,
    or by one row where that is larger. Copies of a text share a shard unless a border
    has to cut their group. Rows equal in key and text can't be told apart
    and always share one. Rows keep all their columns; those with the new
    names are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    high, low = F.xxhash64(docs[text]), F.xxhash64(F.lit(1), docs[key])
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long") + 1
    keys = checkpointed(spark, docs.select(high.alias("high"), low.alias("low"), size.alias("size")))
    borders = split_keys(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * PIECE_BYTES)), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))

    def shard_of(h: Column, l: Column) -> Column:
        return sum((F.when(F.struct(h, l) >= F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")), 1).otherwise(0) for a, b in borders), F.lit(0))

    def piece_of(h: Column, l: Column) -> Column:
        return (shard_of(h, l) * pieces + F.pmod(l, F.lit(pieces))).cast("int")

    rows = keys.groupBy(piece_of(F.col("high"), F.col("low")).alias("_piece")).agg(F.count("*").alias("n"))
    shard = F.floor(F.col("_piece") / pieces).cast("int")
    earlier = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.select("_piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    kept = [docs[c] for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(*kept, size.alias("size"), high.alias("_high"), low.alias("_low"))
    dealt = keyed.withColumn("_piece", piece_of(F.col("_high"), F.col("_low"))).repartitionById(shards * pieces, "_piece")
    place = F.row_number().over(Window.partitionBy("_piece").orderBy("_high", "_low"))
    placed = dealt.withColumn("_place", place).join(broadcast_if_small(first), "_piece", "left")
    return placed.withColumns({"shard": shard, "slot": F.col("_first") + F.col("_place") - 1}).drop("_high", "_low", "_piece", "_place", "_first")
