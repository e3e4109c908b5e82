"""Hard negatives with a multiway hyperplane tree.

A node of the tree has several split points, and each vector belongs to the
subtree of the split point nearest to it. The node keeps the range of distances
from every split point to every subtree. What an anchor looks for lies in an
annulus around it: scores in a window are distances in a window. A subtree is
passed over if its range from any of the split points can't meet that annulus.
In the leaves, scores are compared exactly.

Scores are inner products, which aren't distances. One more coordinate brings
all vectors to the same length, and an anchor gets 0 there; then a greater
product is a lesser distance.

The first level is shared by the whole table: its subtrees are dealt to blocks of
bounded size, and anchors go only to the blocks of subtrees that they can't pass
over. Each block builds the levels below for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.joins import broadcast_if_small
from cadence.session import checkpointed

#: Split points of a node, and the rows from which they are chosen.
SPLITS, SAMPLE = 16, 1024
#: Vectors in a leaf, vectors in a block and anchors in a batch, on average.
LEAF, BLOCK, BATCH = 512, 4096, 4096
#: No score: below that of every pair.
NONE = -(1 << 62)

_ASKS = "anchor long, positive long, label string, vector array<double>, low double, high double, same boolean"


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with a coordinate that brings them to the length whose square is given."""
    return np.hstack((vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(1), 0))[:, None]))


def _spread_points(points: np.ndarray, n: int = SPLITS) -> np.ndarray:
    """Up to ``n`` of the points, each as far as possible from those chosen before."""
    chosen = points[:1]
    gap = _distances(points, chosen)[:, 0]
    while len(chosen) < n and gap.max() > 1e-6:
        chosen = np.vstack((chosen, points[gap.argmax()]))
        gap = np.minimum(gap, _distances(points, chosen[-1:])[:, 0])
    return chosen


def _annulus(asks: np.ndarray, low: np.ndarray, high: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest distance at which a vector's score lies between ``low`` and ``high``, a little widened."""
    whole = (asks * asks).sum(1) + square
    slack = 1e-5 * np.sqrt(whole) + 1e-6
    return np.sqrt(np.maximum(whole - 2 * high, 0)) - slack, np.sqrt(np.maximum(whole - 2 * low, 0)) + slack


def _reachable(gaps: np.ndarray, least: np.ndarray, greatest: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Which anchors can't pass over a subtree, from their distances to the split points and its ranges."""
    closest = np.maximum(least - gaps, gaps - greatest).max(1)
    return (closest <= far) & ((gaps + greatest).min(1) >= near)


def _tree_search(k: int, square: float):
    def search(table: pa.Table) -> pa.Table:
        asking = table["anchor"].is_valid().to_numpy()
        asks, rows = table.filter(pa.array(asking)), table.filter(pa.array(~asking))
        if not len(asks) or not len(rows):
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "positive", "id", "score")})
        rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
        ids, labels, x = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        copy = (ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]) & (x[1:] == x[:-1]).all(1)  # equal copies of a row count once
        kept = np.append(True, ~copy)
        ids, labels, x = ids[kept], labels[kept], x[kept]
        q, own, wanted, same = _matrix(asks["vector"]), asks["anchor"].to_numpy(), asks["label"].to_numpy(), asks["same"].to_numpy()
        low, high = asks["low"].to_numpy(), asks["high"].to_numpy()
        n = len(ids)
        best = np.full((len(q), k), NONE)  # score * n + place from behind, so that greater is better and all differ

        def compare(points: np.ndarray, open_: np.ndarray) -> None:
            for at in range(0, len(points), LEAF):
                part = points[at : at + LEAF]
                score = q[open_] @ x[part].T
                fits = (score >= low[open_, None]) & (score <= high[open_, None]) & (ids[part] != own[open_, None])
                fits &= (labels[part] == wanted[open_, None]) == same[open_, None]
                ranked = np.where(fits, score.astype(np.int64) * n + (n - 1 - part), NONE)
                best[open_] = np.partition(np.hstack((best[open_], ranked)), -k, axis=1)[:, -k:]

        def descend(points: np.ndarray, open_: np.ndarray) -> None:
            splits = _spread_points(lifted[points[:: max(1, len(points) // SAMPLE)]]) if len(points) > LEAF else []
            if len(splits) < 2:
                return compare(points, open_)
            apart, gaps = _distances(lifted[points], splits), _distances(lifted_asks[open_], splits)
            owner = apart.argmin(1)
            for j in np.unique(owner):
                below = owner == j
                least = best[open_].min(1)
                bound = np.where(least > NONE, np.maximum(low[open_], least // n), low[open_])
                near, far = _annulus(q[open_], bound, high[open_], square)
                still = _reachable(gaps, apart[below].min(0), apart[below].max(0), near, far)
                if still.any():
                    descend(points[below], open_[still])

        lifted, lifted_asks = _lifted(x, square), np.hstack((q, np.zeros((len(q), 1))))
        descend(np.arange(n), np.arange(len(q)))
        ask, place = np.nonzero(best > NONE)
        score, place = np.divmod(best[ask, place], n)
        return pa.table({"anchor": own[ask], "positive": asks["positive"].to_numpy()[ask], "id": ids[n - 1 - place], "score": score})

    return search


class HyperplaneTree:
    """The first level of the tree over a table of ``id``, ``label`` and integer ``vector``."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        norm = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
        self.square = float(rows.agg(F.max(norm)).first()[0] or 0.0)
        sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
        self.splits = splits = _spread_points(_lifted(np.stack(sample), self.square)) if len(sample) else np.zeros((0, 1))
        square = self.square

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    apart = _distances(_lifted(_matrix(batch.column("vector")), square), splits)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(1).astype(np.int32)), pa.array(list(apart))], names=[*batch.schema.names, "cell", "apart"])

        dealt = checkpointed(spark, rows.mapInArrow(assign, "id long, label string, vector array<double>, cell int, apart array<double>"))
        ends = [f(F.col("apart")[i]).alias(f"{name}{i}") for i in range(len(splits)) for name, f in (("a", F.min), ("b", F.max))]
        cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), *ends).collect()  # one row for each split point at most
        self.cells = {r["cell"]: (-(-r["n"] // BLOCK), np.array([r[f"a{i}"] for i in range(len(splits))]), np.array([r[f"b{i}"] for i in range(len(splits))])) for r in cells}
        parts = F.create_map(*[F.lit(x) for c, (n, _, _) in self.cells.items() for x in (c, n)]) if cells else F.create_map(F.lit(0), F.lit(1))
        self.rows = dealt.select("id", "label", "vector", "cell", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int").alias("part"))

    def _routes(self, asks: DataFrame, own: bool | None) -> DataFrame:
        """``asks`` once for each block that they can't pass over: of the subtree they belong to, of the others, or of all."""
        splits, cells, square = self.splits, self.cells, self.square

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                q = _matrix(batch.column("vector"))
                gaps = _distances(np.hstack((q, np.zeros((len(q), 1)))), splits)
                home = _distances(_lifted(q, square), splits).argmin(1)
                near, far = _annulus(q, batch.column("low").to_numpy(), batch.column("high").to_numpy(), square)
                for cell, (parts, least, greatest) in cells.items():
                    going = _reachable(gaps, least, greatest, near, far)
                    going &= True if own is None else (home == cell) == own
                    sent = batch.filter(pa.array(going))
                    for part in range(parts):
                        places = [pa.array(np.full(len(sent), x, np.int32)) for x in (cell, part)]
                        yield pa.RecordBatch.from_arrays([*sent.columns, *places], names=[*sent.schema.names, "cell", "part"])

        return asks.mapInArrow(route, f"{_ASKS}, cell int, part int")

    def search(self, asks: DataFrame, k: int, own: bool | None = None) -> DataFrame:
        """``(anchor, positive, id, score)``: at least the best ``k`` rows for each of ``asks``, of all blocks together."""
        batches = max(1, -(-asks.count() // BATCH))
        batch = F.pmod(F.xxhash64("anchor", "positive"), F.lit(batches)).cast("int")
        sent = self._routes(asks, own).withColumn("batch", batch)
        rows = self.rows.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        both = rows.unionByName(sent, allowMissingColumns=True)
        return both.groupBy("cell", "part", "batch").applyInArrow(_tree_search(k, self.square), "anchor long, positive long, id long, score long")


def quantised(vector: str = "embedding", scale: int = 256):
    """Each component of a vector column as the greatest whole number not above ``scale`` times it, as an expression."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def _first(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of quantised vectors. An anchor's positives
    are the ``positives`` best other rows of its label. For each of them, the
    result has the ``negatives`` best rows of other labels whose score is at
    most the positive's and at least ``least_percent`` of it. Ties go to the
    lesser id. Both lists are exact, and shorter where there are fewer rows.

    Rows with a null key, label or vector, or with a null or non-finite
    component, take no part; nor do vectors whose length isn't the commonest
    one (of equally common ones, the least). A row is never matched with its
    own id. Equal copies of a row count once. An empty table gives no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        known = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
        return known.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), quantised(vector, scale).alias("vector"))

    rows, asking = usable(vectors), usable(anchors)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    tree = HyperplaneTree(rows.where(F.size("vector") == length))
    asking = asking.where(F.size("vector") == length).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    everything = float(1 << 60)
    asks = checkpointed(rows.sparkSession, asking.select(
        F.col("id").alias("anchor"), F.lit(0).cast("long").alias("positive"), "row.label", "row.vector",
        F.lit(-everything).alias("low"), F.lit(everything).alias("high"), F.lit(True).alias("same"),
    ))
    # The subtree that an anchor belongs to gives a first bound on its positives, which spares most other subtrees.
    near = checkpointed(rows.sparkSession, tree.search(asks, positives, own=True))
    bounds = _first(near, positives).where(F.col("rank") == positives).select("anchor", F.col("score").cast("double").alias("bound"))
    bounded = asks.join(broadcast_if_small(bounds), "anchor", "left").withColumn("low", F.coalesce("bound", "low")).drop("bound")
    found = _first(near.union(tree.search(bounded.select(*asks.columns), positives, own=False)), positives)
    chosen = checkpointed(rows.sparkSession, found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))
    windows = asks.drop("positive", "low", "high", "same").join(broadcast_if_small(chosen), "anchor").select(
        "anchor", "positive", "label", "vector",
        F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"), F.lit(False).alias("same"),
    )
    worst = _first(tree.search(windows.where("low <= high"), negatives), negatives)
    return worst.join(broadcast_if_small(chosen), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
