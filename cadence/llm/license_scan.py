"""License notices in texts, found by diagonal voting.

Every run of three words of a text is joined to the places where the run
stands in a template. A match at word ``i`` of the text and word ``j`` of
the template votes for the diagonal ``i - j``, where the template would
start. A diagonal with all of a template's runs is an exact occurrence.
Neighbouring diagonals, which a missing or added word leaves behind, are
merged, and a span counts if it covers enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.word_runs import run_hash, word_runs, words_of

RUN = 3
#: Words that may be missing or added between parts of one notice.
SLACK = 3
#: Share of a template's runs that a span must hold to count without being exact.
COVERAGE = 0.7

#: Phrases whose exact occurrences are counted, with their labels.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Sentences typical of a license's notice, with their labels.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
]


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Each run of each template with its hash and place."""
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, text string, exact boolean").withColumn("words", words_of(F.col("text")))
    runs = word_runs(table.withColumn("runs", F.size("words") - RUN + 1).drop("text"), "words", RUN)
    return runs.select("template", "label", "exact", "runs", F.col("at").alias("place"), run_hash(RUN).alias("hash"), *[F.col(f"w{j}").alias(f"t{j}") for j in range(RUN)])


def license_spans(docs: DataFrame, text: str, keys: list[str], phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The spans of license notices: ``keys``, ``n_words``, ``label``, ``exact``, ``start``, ``end`` and ``coverage``.

    ``start`` and ``end`` count words from 0, end exclusive. A text without a
    span has one row with nulls in their place. ``keys`` must tell the rows of
    ``docs`` apart. Templates need at least three words.
    """
    runs = word_runs(docs.select(*keys, words_of(F.col(text)).alias("words")).withColumn("n_words", F.size("words")), "words", RUN)
    templates = template_runs(docs.sparkSession, phrases, notices)
    same = (run_hash(RUN) == F.col("hash")) & (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2"))
    keys = [*keys, "n_words"]
    votes = (
        runs.join(F.broadcast(templates), same, "left")  # the templates are a short list
        .groupBy(*keys, "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min(F.when(F.col("template").isNotNull(), F.col("at"))).alias("start"), (F.max("at") + RUN).alias("end"))
    )
    by_place = Window.partitionBy(*keys, "template").orderBy("diagonal", "start")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_place) > SLACK), 1).otherwise(0)
    merged = (
        votes.withColumn("group", apart)
        .withColumn("group", F.sum("group").over(by_place))
        .groupBy(*keys, "template", "label", "exact", "runs", "group")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("coverage", F.when(F.col("template").isNotNull(), F.least(F.lit(1.0), F.col("votes") / F.col("runs"))))
    )
    found = F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(F.col("coverage") >= COVERAGE)
    return merged.select(*keys, *[F.when(found, F.col(c)).alias(c) for c in ("label", "exact", "start", "end", "coverage")])


def license_labels(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each row of ``docs``: ``keys``, counts and places of exact phrases, labels, and a score.

    ``n_base``, ``first_word`` and ``last_word`` count the exact phrases and
    give the least and greatest word where one starts. ``base_labels`` are
    their labels, ``labels`` those of all spans, both distinct, sorted and
    joined by commas. ``score`` is the coverage of the best span, 0 without
    one. A null or empty text has no words and no labels. Repeated rows stay
    apart.
    """
    numbered = docs.select(*keys, text, F.monotonically_increasing_id().alias("_row"))
    spans = license_spans(numbered, text, [*keys, "_row"])

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    exact = F.coalesce("exact", F.lit(False))
    return spans.groupBy(*keys, "_row", "n_words").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    ).withColumn("n_words", F.col("n_words").cast("long")).drop("_row")
