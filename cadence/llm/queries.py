"""The corpus queries: each applies one operator to whole tables of a folder.

Every function takes ``(spark, folder)`` and reads ``<table>.parquet`` from
the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, domain_mixing, hash_forest, language_id, license_scan, secret_scan, sharding, similar_documents, token_counts, toxicity
from cadence.llm.joins import broadcast_if_small, held_out


#: Shares of all tokens that a corpus is to have from each domain.
DOMAIN_TARGETS = {"ordinary": 0.93, "poor": 0.05, "toxic": 0.02}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs.join(broadcast_if_small(labels), "doc_id"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(~held_out()))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by four-word shingle sets with a Jaccard similarity of 0.85 or more."""
    return similar_documents.similar_document_classes(_table(spark, folder, "documents"), k=4, percent=85)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.license_labels(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a limit; ``TOKENIZER_DIR`` names the default vocabulary's folder."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document; shards have nearly the same number of bytes."""
    dealt = sharding.shard_documents(_table(spark, folder, "documents"), shards)
    return dealt.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def labelled_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labelled documents with their domain: toxic, poor or ordinary."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "ordinary")
    return docs.select("doc_id", "text").join(broadcast_if_small(labels.select("doc_id", domain.alias("domain"))), "doc_id")


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the domains have their target shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return domain_mixing.mix_domains(docs, labelled_domains(spark, docs, folder), DOMAIN_TARGETS).select("doc_id", "rate", "copies")
