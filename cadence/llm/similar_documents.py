"""Groups of documents whose sets of word shingles are alike, found exactly.

Two sets of sizes a <= b with Jaccard similarity t or more differ in at most
``h = (1 - t) / t * a`` elements. The hash space of shingles is cut into
segments; if it has more than h of them, two such sets are equal in at
least one. Equal segments are thus looked up in an index instead of
comparing all sets (pigeonhole over a partitioned universe).

- **Size bands.** Each band of set sizes has its own number of segments. A
  set is indexed in its own band, and in the next smaller one if a partner
  may be there.
- **One-deletion neighbourhoods.** Short sets get half as many, larger
  segments. Each is indexed with all its versions that lack one element, so
  it tolerates one difference. ``allocation`` weighs the number of index
  entries against chance matches of small segments for every band. Bands are
  narrow, since a band's smallest sets have the smallest segments.
- **Spare segments.** Longer sets get a few segments more than needed. Each
  set may then leave out as many of its most popular segments, such as
  those that hold only a passage shared by many documents: the pair still
  meets in the least popular segment that it shares.

In large tables many unlike sets meet in the index by chance. So the sets of
an entry are first compared by their parities: the hash space is cut into
cells, and a bit for each says whether the set has an odd number of elements
there. Each element that two sets don't share changes one bit at most, so sets
with too many differing bits can't be alike.

The remaining links form clusters. Within a cluster, intersections are
counted exactly, block by block as matrix products. No list of all pairs is
ever made, and no partner is left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from cadence.llm.joins import broadcast_if_small
from cadence.llm.link_components import link_components
from cadence.llm.text_arrays import PIECE, WHITE_SPACE, append_columns, bounded, buffer_of, mix, shingle_hashes, word_hashes
from cadence.session import checkpointed, fresh_path, gathered

#: Popular segments that a long set may leave out.
SPARE = 4
#: Sets compared at once; a larger cluster is cut into blocks of this size.
BLOCK = 256
#: Sets whose parities are compared at once.
PARITY_BLOCK = 1024
#: Index entries sorted in one task.
ENTRIES = 1_000_000


@lru_cache(maxsize=None)
def size_bands(percent: int) -> tuple[int, ...]:
    """Largest set size of each band. A partner of a set is in its band or a neighbouring one."""
    bands = [1]
    while bands[-1] < 1 << 40:
        bands.append(max(bands[-1] + 1, bands[-1] * 5 // 4, bands[-1] * 100 // percent))
    return tuple(bands)


@lru_cache(maxsize=None)
def allocation(band: int, percent: int) -> tuple[int, int, bool]:
    """Segments of a band, how many empty ones may be left out, and whether they have deletion neighbourhoods.

    No segments are needed where partners can't differ.
    """
    bands = size_bands(percent)
    most, least = bands[band], (bands[band - 1] if band else 0) + 1
    differences = (100 - percent) * most // percent
    if not differences:
        return 0, 0, False
    empty, whole = 0, differences + 1 + SPARE
    while whole < most:  # the empty segments to expect, with a wide margin
        expected = whole * math.exp(-least / whole)
        if empty >= expected + 4 * math.sqrt(expected):
            break
        empty, whole = empty + 1, whole + 1
    halves = (differences + 2) // 2
    small = whole * math.exp(-least / whole) * (1 + least / whole)  # segments with one element or none match by chance
    return (halves, 0, True) if whole >= most or most + halves <= whole + small else (whole, empty, False)


@lru_cache(maxsize=None)
def _cuts(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(1, segments)], np.uint64)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set, given as sorted distinct hashes.

    The lowest bit of an entry says that it may not be left out; the seven
    bits above hold the band.
    """
    bands, n = size_bands(percent), len(shingles)
    own = int(np.searchsorted(bands, n))
    found = []
    for band in (own, own - 1):
        if band < 0 or band < own and percent * n > 100 * bands[band]:
            continue
        segments, empty, deletions = allocation(band, percent)
        if not segments:
            continue
        values = mix(shingles)
        edges = np.concatenate(([0], np.searchsorted(shingles, _cuts(segments)), [n]))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        whole = sums[edges[1:]] - sums[edges[:-1]]
        names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        sizes = np.diff(edges)
        fixed = sizes == 0
        if deletions:
            of = np.repeat(np.arange(segments), sizes)
            whole, names = np.concatenate((whole, whole[of] - values)), np.concatenate((names, names[of]))
            fixed = np.ones(len(whole), bool)
        else:
            left_out = np.flatnonzero(fixed)[:empty]
            whole, names, fixed = (np.delete(x, left_out) for x in (whole, names, fixed))
        found.append((mix(whole ^ names) & ~np.uint64(0xFF)) | np.uint64(band << 1) | fixed.astype(np.uint64))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, ends = buffer_of(texts)
    first = 0
    while first < len(texts):  # some texts at a time, to bound the memory of their words
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + 4 * PIECE, "right")) - 1)
        part = data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        hashes, offsets = shingle_hashes(*word_hashes(*part, WHITE_SPACE), k)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(hashes[a:b])
        first = last


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _name(digest: bytes | None) -> int | None:
    """A number that equal sets share."""
    return None if digest is None else int.from_bytes(digest[:8], "little", signed=True)


def parities(shingles: np.ndarray) -> bytes:
    """A bit for each cell of the hash space: whether it has an odd number of the set's elements."""
    cells = max(256, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _index_entries(docs: DataFrame, k: int, percent: int, parts: int) -> DataFrame:
    """Index entries of all sets, packed: a row for each part and batch, with the sets' names and entries side by side."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1, 32 * PIECE):
            seen, keys, owners = set(), [], []
            for shingles in _sets(batch.column(1), k):
                name = _name(_digest(shingles))
                if name is not None and name not in seen:  # a batch's equal sets are indexed once
                    seen.add(name)
                    keys.append(segment_keys(shingles, percent))
                    owners.append(np.full(len(keys[-1]), name, np.int64))
            if not sum(map(len, keys)):
                continue
            key, owner = np.concatenate(keys), np.concatenate(owners)
            part = ((key >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            key, owner, part = key[order], owner[order], part[order]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            cuts = [*zip(starts, [*starts[1:], len(part)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]), *map(pa.array, zip(*[_packed(owner[a:b], key[a:b]) for a, b in cuts], strict=True))],
                ["part", "owners", "runs", "keys"],
            )

    return docs.mapInArrow(entries, "part long, owners binary, runs binary, keys binary")


def _packed(owner: np.ndarray, key: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Owners in a row, how many entries each has, and the entries."""
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return owner[starts].tobytes(), np.diff(np.append(starts, len(owner))).astype(np.int32).tobytes(), key.tobytes()


def _shared_entries(table: pa.Table) -> pa.Table:
    """Of one part, the entries that more than one set has, with their number."""
    key = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    owner, runs = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("owners", np.int64), ("runs", np.int32)))
    owner = np.repeat(owner, runs)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    again = key[1:] == key[:-1]
    met = np.append(again, False) | np.insert(again, 0, False) if len(key) else np.zeros(0, bool)
    key, owner = key[met], owner[met]
    order = np.lexsort((owner, key))  # copies of a set in other batches have the same entries and name
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[new], owner[new]
    _, sizes = np.unique(key, return_counts=True)
    each = np.repeat(sizes, sizes)
    keep = each > 1
    return pa.table({"name": owner[keep], "key": key[keep].view(np.int64), "n": each[keep]})


def _dealt(rows: DataFrame, group: str, block: int, packs: int) -> GroupedData:
    """``rows`` with a column ``cluster``, grouped so that any two of a group (of ``n`` rows) meet in a task.

    Small groups share tasks. A group of more than ``block`` rows is cut into blocks, and each pair of blocks is a task.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    other = F.explode(F.when(F.col("n") > block, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.lit(0))))
    paired = (
        rows.withColumn("cluster", F.col(group))
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .select("*", other.alias("other"))
        .withColumn("halves", F.when(F.col("n") <= block, 0).when(F.col("block") == F.col("other"), 1).otherwise(2))
        .withColumn("task", F.when(F.col("halves") == 0, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(F.col("cluster")))
    )
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return paired.groupBy("task", F.least("halves", F.lit(1)).alias("large"), low, high)


def _clusters(docs: DataFrame, classes: DataFrame, k: int, percent: int, total: int) -> DataFrame:
    """``(id, cluster)`` of the sets that may be alike, directly or through others.

    ``classes`` has a row for each distinct set of ``docs``: ``name``, ``id``, ``size`` and ``parities``.
    ``total`` is the number of shingles of all documents.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // ENTRIES)
    shared = _index_entries(docs, k, percent, parts).groupBy("part").applyInArrow(_shared_entries, "name long, key long, n long")
    popular = Window.partitionBy("name", F.col("key").bitwiseAND(0xFE)).orderBy(F.col("key").bitwiseAND(1), F.desc("n"), "key")
    kept = shared.withColumn("rank", F.row_number().over(popular)).where((F.col("rank") > SPARE) | (F.col("key").bitwiseAND(1) == 1))
    path = fresh_path(spark, "shared-entries")  # as Parquet, which packs the many rows better than a checkpoint
    files = max(spark.sparkContext.defaultParallelism, total // ENTRIES)
    kept.select("name", "key").coalesce(files).write.parquet(path)
    kept = spark.read.parquet(path)
    # Alike sets share many entries; of those with the same sets, one is enough.
    met = kept.groupBy("key").agg(F.count("*").alias("n"), F.min("name").alias("least"), F.bit_xor(F.xxhash64("name")).alias("names")).where("n > 1")
    met = met.groupBy("n", "least", "names").agg(F.min("key").alias("key")).select("key", "n")
    met = gathered(spark, kept.join(met, "key"))
    rows = met.join(classes.select("name", "id", "size", F.col("parities").alias("value")), "name")
    found = _dealt(rows, "key", PARITY_BLOCK, max(1, met.count() // (8 * PARITY_BLOCK))).applyInArrow(
        _compare(lambda values, sizes: may_be_alike(values, sizes, percent)), FOUND
    )
    edges = found.where("id != root").select(F.col("root").alias("src"), F.col("id").alias("dst")).distinct()
    return link_components(edges).withColumnRenamed("component", "cluster")


def may_be_alike(values: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets differ in few enough parities to be alike, as a square matrix."""
    width = min(map(len, values))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(v, np.uint8).reshape(-1, width), axis=0) for v in values])
    differing = np.zeros((len(values), len(values)), np.float32)
    for at in range(0, width, 256):
        part = np.unpackbits(bits[:, at : at + 256], axis=1).astype(np.float32)
        ones = part.sum(1)
        differing += ones[:, None] + ones - 2 * (part @ part.T)
    alike = (100 + percent) * differing <= (100 - percent) * (sizes[:, None] + sizes)
    np.fill_diagonal(alike, False)
    return alike


def links_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the given sets are alike, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = count > 1
    column = np.cumsum(common) - 1
    use = common[place]
    place, owner = column[place[use]], owner[use]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    both = np.zeros((len(sets), len(sets)))
    for at in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(place, (at, at + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], place[a:b] - at] = 1
        both += part @ part.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(alike, False)
    return alike


#: Columns of compared sets.
FOUND = "id long, root long, links long, split boolean"


def _compare(links: Callable[[list[bytes], np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Compares the sets of each cluster in one group of rows: roots and numbers of links.

    ``links`` says which sets are linked, from their values and sizes.
    """

    def compare(table: pa.Table) -> pa.Table:
        cluster, ids = table["cluster"].to_numpy(), table["id"].to_numpy()
        order = np.lexsort((ids, cluster))
        cluster, ids = cluster[order], ids[order]
        size, block, halves = (table[c].to_numpy()[order] for c in ("size", "block", "halves"))
        copies = table["copies"].to_numpy()[order] if "copies" in table.column_names else np.ones(len(order), np.int64)
        values = table["value"]
        out: dict[str, list] = {"id": [], "root": [], "links": [], "split": []}
        starts = np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1))
        for a, b in zip(starts, [*starts[1:], len(cluster)], strict=True):
            alike = links([values[int(i)].as_py() for i in order[a:b]], size[a:b])
            if halves[a] == 2:  # pairs within a block are compared elsewhere
                alike &= block[a:b, None] != block[a:b]
            root = np.arange(b - a)
            while True:
                least = np.minimum(root, np.where(alike, root, b - a).min(1))
                least = least[least]
                if (least == root).all():
                    break
                root = least
            linked = alike.any(1)
            out["id"].append(ids[a:b][linked])
            out["root"].append(ids[a:b][root][linked])
            out["links"].append((alike @ copies[a:b])[linked])
            out["split"].append(np.full(linked.sum(), halves[a] > 0))
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    return compare


def similar_document_classes(docs: DataFrame, k: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_shingles, component_id, n_links)``, one row for each row of ``docs``.

    Words are runs without white space, with A-Z as a-z. A document's set
    holds its distinct runs of ``k`` words, or its whole sequence if that is
    shorter. Documents are linked if the Jaccard similarity of their sets is
    at least ``percent`` hundredths. ``component_id`` is the least id that
    links lead to, and ``n_links`` the number of documents linked directly.

    A document without words, or null text, has size 0 and no link. Repeated
    rows count as copies of each other. Rows with a null id have a null
    component and link nothing. ``key`` must be an integer column; other
    columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(texts: pa.Array) -> list:
        found = [(len(s), _digest(s), parities(s) if len(s) else None) for s in _sets(texts, k)]
        return [[n for n, _, _ in found], [d for _, d, _ in found], [_name(d) for _, d, _ in found], [p for _, _, p in found]]

    fields = [StructField("size", LongType()), StructField("same", BinaryType()), StructField("name", LongType()), StructField("parities", BinaryType())]
    sets = checkpointed(spark, append_columns(docs, "text", fields, measure, ["id"]))
    classes = sets.where("same is not null and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("size", "name", "parities")]
    )
    classes = gathered(spark, classes)

    known = docs.where("id is not null")
    total = sets.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    clusters = _clusters(known, classes, k, percent, total)
    members = gathered(spark, clusters.join(classes.select("id", "size", "copies"), "id"))  # of equal sets, the one with the least id stands for all
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
    members = gathered(spark, members.join(sizes, "cluster"))
    packs = max(1, members.count() // BLOCK)

    placed = append_columns(
        known.join(broadcast_if_small(members), "id"), "text", [StructField("value", BinaryType())],
        lambda texts: [[s.tobytes() for s in _sets(texts, k)]], ["id", "cluster", "size", "copies", "n"],
    ).dropDuplicates(["id"])
    found = _dealt(placed, "cluster", BLOCK, packs).applyInArrow(
        _compare(lambda values, _: links_of([np.frombuffer(v, np.uint64) for v in values], percent)), FOUND
    )
    found = gathered(spark, found)

    roots = found.where("not split").select("id", F.col("root").alias("component"))
    across = found.where("split").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    if not across.isEmpty():
        roots = roots.union(link_components(across))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known_classes = classes.join(roots, "id", "left").join(links, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sets.join(known_classes, "same", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )
