"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept and a folder of
tables, and returns documents. ``run`` writes each stage's result to the
shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, domain_mixing, language_id, secret_scan, similar_documents
from cadence.llm.joins import broadcast_if_small
from cadence.llm.queries import DOMAIN_TARGETS, labelled_domains
from cadence.session import fresh_path


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters, or that fit no language best, go."""
    found = language_id.identify(docs, language_id.fit_language_model(docs))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= 0.5)).select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id. Documents without id stay."""
    classes = similar_documents.similar_document_classes(docs)
    gone = classes.where("component_id != doc_id").select("doc_id").distinct()
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(broadcast_if_small(gone), "doc_id", "left_anti")
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(broadcast_if_small(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``rate`` and ``copies``, mixed to the target shares; those to be used no time go."""
    return domain_mixing.mix_domains(docs, labelled_domains(spark, docs, folder), DOMAIN_TARGETS).where("copies > 0")


STAGES = [
    ("identified", identified),
    ("distinct", distinct),
    ("decontaminated", decontaminated),
    ("redacted", redacted),
    ("mixed", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
