"""Searches of texts against plain versions that look at every place, and the operators on empty tables and clashing columns."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cadence.llm import chat_windows, decontamination, domain_mixing, hash_forest, language_id, license_scan, secret_scan, similar_documents, token_counts, toxicity

# Columns named like those that the operators add or use inside.
CLASHES = ["spans", "base_spans", "n_tokens", "n_words", "labels", "score", "lang_pred", "lang_score", "toxicity", "rate", "copies", "component_id", "words", "hash", "at", "_row", "_text", "_ratio"]


def made_up(pieces, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_secrets_equal_a_search_at_every_place(spark):
    # Made-up pieces of credentials; none is real.
    pieces = ["password", "PassWd", "secret", "api_key", "apikey", "token", '"', "'", " ", "\x20\x20", "=", ":", ": ", "abc", "Zz9/+", "AKIA", "AKIA" + "B2" * 9, "0a1b2c3d", "deadbeef" * 3, "é", "\n", "x", "_.-"]
    texts = [None, "", *made_up(pieces, 400, 1)]
    rules = [
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
        ("hex", r"[0-9a-f]+", 0, 0, 24),
    ]
    want = {}
    for i, text in enumerate(texts):
        found = []
        for rank, (kind, pattern, flags, group, least) in enumerate(rules):
            found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        want[i] = [(kind, a, b) for a, _, kind, b in sorted(found)]
    assert sum(map(len, want.values())) > 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.scan_secrets(docs).collect():
        assert [tuple(s) for s in row.base_spans] == want[row.doc_id]
        assert set(row.base_spans) <= set(row.spans)


def test_license_phrases_equal_a_search_at_every_word(spark):
    pieces = ["under ", "the ", "MIT ", "license-", "apache ", "License. ", "version\n", "2 ", "cc", "-by-", "nc ", "é ", "under the mit license ", "cc by nc ", "Apache License, Version 2.0 "]
    texts = [None, "", *made_up(pieces, 300, 2)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {label: [at for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()] for label, phrase in license_scan.PHRASES}
        starts = sum(places.values(), [])
        want[i] = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(k for k, v in places.items() if v)))
    assert sum(w[1] for w in want.values()) > 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_scan.license_labels(docs).collect()}
    assert got == want


def test_notices_count_by_how_much_of_them_is_there(spark):
    label, notice = license_scan.NOTICES[0]
    words = notice.split()
    texts = [f"Some words, {notice}!", " ".join([*words[:8], "really", *words[8:]]), " ".join(words[: len(words) // 3]), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.labels, r.score) for r in license_scan.license_labels(docs).orderBy("doc_id").collect()]
    assert got[0] == (label, 1.0) and got[2:] == [("", 0.0)] * 2
    assert got[1] == (label, pytest.approx(1 - 2 / (len(words) - 2)))  # an added word breaks two runs of three words


def test_contained_items_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.choice([3, 5, 8, 20, 60]))] for _ in range(40)]
    texts = []
    for _ in range(150):
        part = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            part[rng.randrange(len(part))] = word()
        texts.append([word() for _ in range(rng.randrange(80))] + part + [word() for _ in range(rng.randrange(300))])

    def shingles(words, k):
        return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}

    want = {}
    for j, item in enumerate(items):
        own = shingles(item, min(5, len(item)))
        for i, text in enumerate(texts):
            shared = len(own & shingles(text, min(5, len(item))))
            if 10 * shared >= 8 * len(own):
                want[i, j] = (shared, len(own))
    assert len(want) > 60
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], "item_id long, text string")
    found = decontamination.contained_items(docs.union(docs.limit(5)), table)
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_item) for r in found.collect()} == want


def _mixed(docs):
    return domain_mixing.mix_domains(docs, docs.select("doc_id", "text", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain")), {"a": 0.5, "b": 0.5})


OPERATORS = {
    "secrets": secret_scan.scan_secrets,
    "redaction": secret_scan.redact_secrets,
    "tokens": lambda docs: token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "classes": similar_documents.similar_document_classes,
    "licenses": license_scan.license_labels,
    "languages": lambda docs: language_id.identify(docs, language_id.fit_language_model(docs.withColumn("lang", F.lit("en")))),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs.withColumn("toxic", (F.col("doc_id") % 2).cast("int")))),
    "mixing": _mixed,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    rows = [(i, text) for i, text in enumerate(["some plain words here", "other words there", None, "", "some plain words here"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("mine") for c in CLASHES})
    assert OPERATORS[name](docs).count() == len(rows)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_empty_vectors_turns_and_items(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert hash_forest.nearest_neighbours(vectors, vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_windows.conversation_digests(chat_windows.chat_windows(turns)).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decontamination.contained_items(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
