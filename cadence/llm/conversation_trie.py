"""A trie of conversations, built as a z-fast trie.

A conversation is a string whose characters are turns, so conversations that
begin alike share a path from the root. The trie is kept compacted: a node
stands for a place where conversations part or end, and its edge holds all turns
since the node above. Every prefix has a digest. Of the depths on a node's edge,
the one divisible by the greatest power of two is its handle, and the digest at
that depth finds the node by an equi-join.

A conversation finds the edge where it leaves the trie by a fat binary search
over handles: as many joins as its length has binary digits, however deep the
trie is. All conversations search at once. Then of those that leave at the
same place with the same turn, one is inserted, and edges are cut where
conversations leave them. The others search again in the grown trie.

Each node sends its sums to the nodes above it, and at last each edge is
expanded to a node for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.joins import broadcast_if_small, written

#: Keys in one piece of a member list.
MEMBERS = 4096

_NODE = ["id", "parent", "top", "depth", "path", "sizes"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's digests of all prefixes, and the characters in them."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            state, path, size = hashlib.blake2b(digest_size=16), [], [0]
            for turn in turns or ():
                for part in (turn["role"] or "", turn["text"] or ""):
                    data = part.encode()
                    state.update(len(data).to_bytes(8, "big") + data)
                path.append(state.digest())
                size.append(size[-1] + len(turn["text"] or ""))
            paths.append(path)
            sizes.append(size)
        columns = [batch.column("key"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "path", "sizes"])


def _at(path: str, depth: Column) -> Column:
    """The digest at a depth; at depth 0 that of the root, which is empty."""
    return F.when(depth > 0, F.get(path, depth - 1)).otherwise(F.lit(b""))


def _fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, zeros), zeros)


def _exits(strings: DataFrame, trie: DataFrame, steps: int) -> DataFrame:
    """``strings`` with the depth ``at`` which each leaves the trie, and the node ``cut`` whose edge it leaves before its end."""
    handle = _fattest(F.col("top"), F.col("depth"))
    handles = broadcast_if_small(trie.where("depth > 0").select(
        F.get("path", handle - F.col("top") - 1).alias("_handle"), F.col("id").alias("_id"), F.col("top").alias("_top"), F.col("depth").alias("_depth")
    ))
    found = strings.withColumns({"_low": F.lit(0), "_high": F.size("path")})
    for _ in range(steps):  # each step settles one binary digit of the depth
        probe = F.greatest(_fattest(F.col("_low"), F.col("_high")), F.lit(1))
        asked = found.withColumn("_f", F.when(F.col("_low") < F.col("_high"), probe)).withColumn("_probe", F.coalesce(F.get("path", F.col("_f") - 1), "id"))
        met = asked.join(handles, (F.col("_probe") == F.col("_handle")) & F.col("_f").isNotNull(), "left")
        whole = F.coalesce(F.get("path", F.col("_depth") - 1) == F.col("_id"), F.lit(False))
        low = F.when(F.col("_id").isNull(), F.col("_low")).when(whole, F.col("_depth")).otherwise(F.col("_top"))
        high = F.when(F.col("_f").isNull() | whole, F.col("_high")).when(F.col("_id").isNull(), F.col("_f") - 1).otherwise(F.col("_top"))
        found = met.select(*strings.columns, low.alias("_low"), high.alias("_high"))
    edges = trie.where("depth > 0").select(F.get("path", F.lit(0)).alias("_first"), F.col("id").alias("_id"), F.col("depth").alias("_depth"), F.col("path").alias("_edge"))
    left = found.withColumn("_next", F.coalesce(F.get("path", F.col("_low")), F.col("id")))
    left = left.join(edges, (F.col("_next") == F.col("_first")) & (F.col("_low") < F.size("path")), "left")
    along = F.zip_with("_edge", F.slice("path", F.col("_low") + 1, F.greatest(F.size("_edge"), F.lit(0))), lambda a, b: F.coalesce(a == b, F.lit(False)))
    at = F.col("_low") + F.coalesce(F.size(F.filter(along, lambda x: x)), F.lit(0))
    return left.withColumn("at", F.when(F.col("_id").isNull(), F.col("_low")).otherwise(at)).select(
        *strings.columns, "at", F.when(F.col("at") < F.col("_depth"), F.col("_id")).alias("cut")
    )


def _cut_edges(trie: DataFrame, cuts: DataFrame) -> DataFrame:
    """``trie`` with a node at each depth where an edge is left."""
    places = cuts.where("cut is not null").groupBy(F.col("cut").alias("id")).agg(F.collect_set("at").alias("_cuts"))
    ends = F.array_sort(F.concat(F.array("top"), F.coalesce("_cuts", F.array().cast("array<int>")), F.array("depth")))
    pieces = trie.join(places, "id", "left").withColumn("_ends", ends)
    pieces = pieces.withColumn("_i", F.explode(F.sequence(F.lit(1), F.greatest(F.size("_ends") - 1, F.lit(1)))))
    a, b = F.get("_ends", F.col("_i") - 1), F.get("_ends", F.col("_i"))
    start = a - F.col("top")
    return pieces.select(
        F.when(b == F.col("depth"), F.col("id")).otherwise(F.get("path", b - F.col("top") - 1)).alias("id"),
        F.when(start == 0, F.col("parent")).otherwise(F.get("path", start - 1)).alias("parent"),
        a.alias("top"), b.alias("depth"), F.slice("path", start + 1, b - a).alias("path"), F.slice("sizes", start + 1, b - a + 1).alias("sizes"),
    )


def compacted_trie(strings: DataFrame) -> DataFrame:
    """The nodes of the trie of ``strings`` (distinct, with ``id``, ``path`` and ``sizes``) but the root.

    A node has the digests ``path`` of the depths after ``top`` up to
    ``depth``, and ``sizes``, the characters up to each depth from ``top`` on.
    """
    spark = strings.sparkSession
    open_ = strings.where(F.size("path") > 0)
    steps = int(open_.agg(F.max(F.size("path"))).first()[0] or 0).bit_length()
    trie = spark.createDataFrame([], "id binary, parent binary, top int, depth int, path array<binary>, sizes array<bigint>")
    while not open_.isEmpty():
        found = written(_exits(open_, trie, steps if trie.take(1) else 0))
        leaving = found.where(F.col("at") < F.size("path"))
        # Ids are digests, so the least one is a random choice, which keeps the rounds few.
        chosen = leaving.groupBy(F.get("path", F.col("at")).alias("_turn")).agg(F.min("id").alias("id")).select("id")
        chosen = broadcast_if_small(written(chosen))
        leaves = leaving.join(chosen, "id", "left_semi").select(
            "id", _at("path", F.col("at")).alias("parent"), F.col("at").alias("top"), F.size("path").alias("depth"),
            F.slice("path", F.col("at") + 1, F.size("path")).alias("path"), F.slice("sizes", F.col("at") + 1, F.size("sizes")).alias("sizes"),
        )
        trie = written(_cut_edges(trie, found).unionByName(leaves))
        open_ = leaving.join(chosen, "id", "left_anti").select(*strings.columns)
    return trie


def _member_digests(members: DataFrame) -> DataFrame:
    """For each ``id``, the SHA-256 of its ``key`` values as decimals, ascending and comma-joined.

    Keys are joined in pieces first. Each task then reads its pieces in order
    and hashes them as they come, so a list of any length takes little memory.
    """
    piece = F.floor(F.col("key") / MEMBERS)
    pieces = members.groupBy("id", piece.alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("key")).cast("array<string>"), ",").alias("keys"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            ids, sums = [], []
            for id_, keys in zip(batch.column("id").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                if id_ != now:
                    if state is not None:
                        ids.append(now)
                        sums.append(state.hexdigest())
                    now, state = id_, hashlib.sha256(keys.encode())
                else:
                    state.update(b"," + keys.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sums, pa.string())], names=["id", "ends"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["id", "ends"])

    return pieces.repartition("id").sortWithinPartitions("id", "piece").select("id", "keys").mapInArrow(digest, "id binary, ends string")


def _with_ancestors(nodes: DataFrame) -> DataFrame:
    """``(id, above)``: every node with itself and all nodes above it.

    The distance covered doubles in each round.
    """
    reach = nodes.select("id", F.col("id").alias("above"))
    jump = nodes.where("parent is not null").select(F.col("id").alias("from"), F.col("parent").alias("to"))
    while not jump.isEmpty():
        further = broadcast_if_small(jump.select(F.col("from").alias("_from"), F.col("to").alias("_to")))
        both = reach.join(further, F.col("above") == F.col("_from"), "left")
        reach = written(both.select("id", F.explode(F.array_compact(F.array("above", "_to"))).alias("above")))
        jump = written(jump.join(further, F.col("to") == F.col("_from")).select("from", F.col("_to").alias("to")))
    return reach


def conversation_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of ``conversations``, from the empty one at the root.

    ``conversations`` has an integer ``key`` and an array ``turns`` of structs
    with ``role`` and ``text``. Null roles and texts count as empty, a null
    array as no turns. Rows with a null key take no part; rows that repeat a
    key each count. Without conversations there are no rows.

    Of a beginning of ``depth`` turns, its members are the conversations that
    start with it. The row has the least member's key under ``key``, the
    parent's under ``parent_<key>``, the numbers of members (``n_convs``), of
    ``n_children`` and of childless rows in its subtree (``n_leaves``),
    ``saved_tokens``, the characters that the subtree's shared turns save, and
    ``ends_sha256``, a digest of the members that end there. A conversation's
    turns must fit a task's memory; groups of equal conversations needn't.
    """
    spark = conversations.sparkSession
    given = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(turns).alias("turns"))
    rows = given.mapInArrow(_digests, "key long, path array<binary>, sizes array<bigint>")
    rows = written(rows.withColumn("id", _at("path", F.size("path"))))
    strings = written(rows.select("id", "path", "sizes").dropDuplicates(["id"]))
    ends = rows.groupBy("id").agg(F.count("*").alias("n"), F.min("key").alias("least"))
    root = spark.range(1).select(F.lit(b"").alias("id"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("top"), F.lit(0).alias("depth"), F.array().cast("array<binary>").alias("path"), F.array(F.lit(0).cast("long")).alias("sizes"))
    nodes = compacted_trie(strings).select(*_NODE).union(root)
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(ends, "id", "left").join(children, "id", "left").fillna(0, ["n", "n_children"]))

    whole = F.element_at("sizes", -1)
    own = nodes.select("id", "n", "least", (F.col("n_children") == 0).cast("long").alias("leaf"), (F.col("n") * whole).alias("read"), (whole - F.get("sizes", F.lit(0))).alias("kept"))
    sums = _with_ancestors(nodes.select("id", "parent")).join(own, "id").groupBy(F.col("above").alias("id")).agg(
        F.sum("n").alias("n_convs"), F.min("least").alias("member"), F.sum("leaf").alias("n_leaves"), F.sum("read").alias("read"), F.sum("kept").alias("kept")
    )
    sums = written(sums.where("n_convs > 0"))
    above = broadcast_if_small(sums.select(F.col("id").alias("parent"), F.col("member").alias("above")))
    full = nodes.drop("n", "least").join(sums, "id").join(above, "parent", "left").join(_member_digests(rows.select("id", "key")), "id", "left")

    first = F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.col("top") + 1)
    each = full.withColumn("d", F.explode(F.sequence(first, F.col("depth"))))
    top, last = F.get("sizes", F.lit(0)), F.col("d") == F.col("depth")
    before = F.get("sizes", F.greatest(F.col("d") - F.col("top") - 1, F.lit(0)))
    saved = F.col("read") - F.col("n_convs") * top - F.col("kept") - (F.col("n_convs") - 1) * (before - top)
    return each.select(
        F.col("member").alias(key), F.col("d").cast("long").alias("depth"),
        F.when(F.col("d") == first, F.col("above")).otherwise(F.col("member")).alias(f"parent_{key}"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves", saved.alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
