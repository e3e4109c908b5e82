"""Nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each
of its random planes, and keeps the strings sorted. Vectors that share a
long prefix point in similar directions. A query descends in each tree to
its longest matching prefix. It then ascends in all trees together, one bit
at a time, until enough candidates share its prefixes, and these are
compared exactly.

The vectors are dealt to blocks of bounded size, each with a forest of its
own. Queries go to all blocks in batches of bounded size, and the best
of each block are merged. A block's forest, and so its recall, doesn't
depend on how many blocks there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block and queries in a batch, on average.
BLOCK, BATCH = 8192, 4096
TREES, BITS = 64, 32
#: Candidates that a query takes from a block at least, counted once for each tree.
CANDIDATES = 8192


def _forest_search(k: int, trees: int, candidates: int):
    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        vectors = table["vector"].combine_chunks().values.to_numpy().astype(np.float64).reshape(len(ids), -1)
        order = np.lexsort((asks, ids))
        order = order[np.concatenate((asks[order][1:] != asks[order][:-1], [True])) | np.concatenate((ids[order][1:] != ids[order][:-1], [True]))]
        rows, queries = order[~asks[order]], order[asks[order]]
        out = {"query": [], "id": [], "score": []}
        if len(rows) and len(queries):
            x, q = vectors[rows], vectors[queries]
            x_norm, q_norm = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
            rng = np.random.default_rng(7)
            forest = []
            for _ in range(trees):
                planes = rng.normal(size=(x.shape[1], BITS))
                strings, asked = (np.packbits(v @ planes > 0, axis=1).view(">u4").ravel().astype(np.int64) for v in (x, q))
                sort = np.argsort(strings, kind="stable")
                forest.append((sort, strings[sort], asked))
            low, high = np.zeros((2, trees, len(q)), np.int64)
            open_ = np.arange(len(q))
            for free in range(BITS + 1):  # bits given up so far, in all trees alike
                for t, (_, strings, asked) in enumerate(forest):
                    prefix = asked[open_] >> free << free
                    low[t, open_] = np.searchsorted(strings, prefix)
                    high[t, open_] = np.searchsorted(strings, prefix + (1 << free))
                open_ = open_[(high - low)[:, open_].sum(0) < candidates]
                if not len(open_):
                    break
            for i, at in enumerate(queries):
                near = np.zeros(len(x), bool)
                for t, (sort, _, _) in enumerate(forest):
                    near[sort[low[t, i] : high[t, i]]] = True
                near &= ids[rows] != ids[at]
                near = np.flatnonzero(near)
                score = (x[near] * q[i]).sum(1) / (x_norm[near] * q_norm[i])
                if len(near) > k:
                    best = score >= np.partition(score, -k)[-k]
                    near, score = near[best], score[best]
                best = np.lexsort((ids[rows][near], -score))[:k]
                out["query"].append(np.full(len(best), ids[at]))
                out["id"].append(ids[rows][near[best]])
                out["score"].append(score[best])
        kinds = {"query": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in out.items()})

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", trees: int = TREES, candidates: int = CANDIDATES
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Nearness is the cosine of the original vectors in double precision; ties
    go to the lesser id. Both tables have an integer ``key`` and an array
    ``vector``. A query is not its own neighbour: rows with its id are left
    out. Rows that repeat an id count once. Null and zero vectors, and those
    with null or non-finite components, take no part. Only vectors of one
    length are compared.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null and vector is not null")
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.where(finite & F.exists("vector", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    blocks, batches = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (queries, BATCH)))
    spread = F.xxhash64("id")
    rows = vectors.select("*", F.lit(False).alias("asks"), F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    asked = queries.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(spread, F.lit(batches)).cast("int").alias("batch"))
    found = rows.union(asked).groupBy(F.size("vector").alias("length"), "block", "batch").applyInArrow(_forest_search(k, trees, candidates), "query long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
