"""Benchmark items that stand inside training documents.

An item counts as contained if a document holds at least a given share of
its five-word shingles. Items are grouped by size, and each group has a
MinHash sketch of its own length: as many of an item's least hashes as may
be missing from a document that contains it, and one more. Every such
document therefore holds at least one hash of the sketch, however long it
is. Documents are looked up by all their shingles, since a sketch of a long
document would lose a short item. Candidates are then verified with the
items' full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.joins import broadcast_if_small
from cadence.llm.word_runs import run_hash, word_runs, words_of
from cadence.session import gathered

SHINGLE = 5
CONTAINED = 0.8


def _hashes(df: DataFrame, text: str, keys: list[str], k: int) -> DataFrame:
    runs = word_runs(df.select(*keys, words_of(F.col(text)).alias("words")), "words", k)
    return runs.where("at is not null").select(*keys, run_hash(k).alias("hash"))


def contained_items(
    docs: DataFrame, items: DataFrame, share: float = CONTAINED, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """``(key, item, n_shared, n_item, containment)`` of every document that contains an item.

    An item of fewer than five words is one shingle, its whole sequence of
    words. Items without words, or with null text or id, are contained
    nowhere, as are null and empty documents. Rows with one id count as one
    document or item; a null document id can't be reported.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    items = items.where(F.col(item).isNotNull()).select(F.col(item).alias("_item"), F.col(text).alias("_text"))
    items = items.withColumn("_k", F.least(F.lit(SHINGLE), F.size(words_of(F.col("_text"))))).where("_k > 0")
    lengths = sorted(row[0] for row in items.select("_k").distinct().collect())  # five values at most
    result = None
    for k in lengths:
        shingles = _hashes(items.where(F.col("_k") == k), "_text", ["_item"], k).distinct()
        by_item = Window.partitionBy("_item")
        shingles = shingles.withColumn("_size", F.count("*").over(by_item)).withColumn("_rank", F.row_number().over(by_item.orderBy(F.xxhash64("hash"))))
        shingles = gathered(spark, shingles)
        largest = F.pow(F.lit(2), F.floor(F.log2("_size")) + 1) - 1  # of the size group
        sketch = shingles.where(F.col("_rank") <= F.floor((1 - share) * largest + 1e-9) + 1)
        candidates = _hashes(docs, "_text", ["_doc"], k).join(broadcast_if_small(sketch.select("hash", "_item")), "hash")
        candidates = gathered(spark, candidates.groupBy("_doc").agg(F.collect_set("_item").alias("_items")))
        suspects = docs.join(broadcast_if_small(candidates), "_doc")
        shared = (
            _hashes(suspects, "_text", ["_doc", "_items"], k)
            .join(broadcast_if_small(shingles.select("hash", "_item", "_size")), "hash")
            .where(F.array_contains("_items", F.col("_item")))
            .groupBy("_doc", "_item", "_size")
            .agg(F.count_distinct("hash").alias("n_shared"))
            .where(F.col("n_shared") >= share * F.col("_size") - 1e-9)
        )
        result = shared if result is None else result.union(shared)
    if result is None:
        nothing = F.lit(None).cast(items.schema["_item"].dataType)
        result = docs.limit(0).select("_doc", nothing.alias("_item"), F.lit(0).alias("_size"), F.lit(0).cast("long").alias("n_shared"))
    return result.select(
        F.col("_doc").alias(key), F.col("_item").alias(item), "n_shared", F.col("_size").cast("long").alias("n_item"), (F.col("n_shared") / F.col("_size")).alias("containment")
    )
