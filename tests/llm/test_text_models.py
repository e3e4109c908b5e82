"""Results that must not depend on neighbouring rows, and work in proportion to a text. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import domain_mixing, language_id, token_counts


def test_language_of_a_text_depends_on_no_other_row(spark):
    rng = random.Random(1)
    parts = {"de": ["der", "und", "nicht", "schön", "de"], "en": ["the", "and", "not", "fine", "house"], "es": ["el", "niño", "que", "de", "la"]}
    rows = [(i, " ".join(rng.choices(parts[lang], k=rng.randrange(1, 9))), lang) for i, lang in enumerate(rng.choices(list(parts), k=600))]
    rows += [(1000, "de", None), (1001, "", None), (1002, None, None), (1003, "la " * 200_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(df)
    found = [
        {r.doc_id: r[1:] for r in language_id.identify(df.repartition(n).orderBy(order), model, keep=["doc_id"]).collect()}
        for n, order in ((1, F.col("doc_id")), (3, F.xxhash64("doc_id")), (8, F.desc("doc_id")))
    ]
    assert found[0] == found[1] == found[2]
    right = sum(found[0][i][0] == lang for i, _, lang in rows if lang)
    assert right > 500
    again = language_id.fit_language_model(df.orderBy(F.desc("doc_id")))
    assert (again.weights == model.weights).all()


def test_tokens_of_long_texts_without_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    rng, library = random.Random(2), Tokenizer.from_file(path)
    texts = ["".join(rng.choices(letters, k=150_000)) for letters in ("ab", "abc0", "é.'s", "ab cd0\n")]
    got = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), path)
    assert {r.text: r.n_tokens for r in got.collect()} == {t: len(library.encode(t, add_special_tokens=False).ids) for t in texts}


def test_rare_words_go_straight_to_the_merge_rules(monkeypatch):
    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, encoded = tokenizers.Tokenizer.from_str(definition), []

    class Recorder:
        from_str = staticmethod(lambda _: Recorder())
        __getattr__ = lambda self, name: getattr(library, name)

        def encode(self, text, **options):
            encoded.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorder)
    rng = random.Random(4)
    scripts = [range(0x41, 0x5B), range(0x61, 0x7B), range(0xC0, 0x250), range(0x391, 0x3CF), range(0x400, 0x482)]
    scripts += [range(0x5D0, 0x5EB), range(0x621, 0x63B), range(0x640, 0x64B), range(0x4E00, 0x9FA6), range(0xAC00, 0xD7A4)]
    letters = [chr(c) for script in scripts for c in script if chr(c).isalpha()]
    words = ["".join(rng.choices(letters if i % 2 else letters[:52], k=rng.randint(1, 12))) for i in range(20_000)]
    texts = ["".join(w + rng.choice([" ", " ", " ", ", ", ".\n", "...\n ", "’ ", "' "]) for w in words[i : i + 100]) for i in range(0, len(words), 100)]
    texts += [*letters, *[f"a{c}" for c in letters], "<|endoftext|>", "a<|endoftext|>b c<|endoftext|>", "it's 'tis we'll' x_y"]
    token_counts._tokenizer.cache_clear()
    try:
        assert token_counts._counts(pa.array(texts), definition) == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    finally:
        token_counts._tokenizer.cache_clear()
    assert sum(map(len, encoded)) < 0.01 * sum(map(len, texts))


@pytest.mark.parametrize("n", [200_000, 1_600_000])
def test_work_on_texts_without_boundaries_is_in_proportion(n):
    encoded = []

    def starts(text):
        encoded.append(len(text))
        return [*range(0, len(text), 2)]

    token_counts.spliced_count("x" * n, starts)
    assert sum(encoded) < 12 * n


def test_rates_meet_targets_without_dropping_the_corpus(spark):
    rng = np.random.default_rng(3)
    sure = rng.beta(8, 1, size=4000)
    toxic = rng.random(4000) < 0.2
    posterior = np.where(toxic[:, None], np.column_stack((1 - sure, sure)), np.column_stack((sure, 1 - sure)))
    size = rng.integers(0, 900, 4000)
    members = spark.createDataFrame([(i, int(n), [float(x) for x in p]) for i, (n, p) in enumerate(zip(size, posterior))], "i long, n_tokens long, posterior array<double>")
    rate = domain_mixing.fit_rates(members, ["ordinary", "toxic"], {"ordinary": 0.8, "toxic": 0.2})
    rates = np.array([r.rate for r in members.select("i", rate.alias("rate")).orderBy("i").collect()])

    assert abs((size * rates) @ posterior / size.sum() - [0.8, 0.2]).max() < 1e-3
    apart = size @ (rates - 1) ** 2
    for _ in range(50):  # no other rates with these shares are closer to 1
        other = rates + rng.normal(size=4000) / 10
        gram = (posterior * size[:, None]).T @ posterior
        other -= posterior @ np.linalg.solve(gram, (size * (other - rates)) @ posterior)
        assert size @ (other - 1) ** 2 >= apart
    assert rates[~toxic].min() > 0.5 and rates[toxic].mean() < rates[~toxic].mean()


def test_each_stage_of_the_pipeline_keeps_ordinary_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    given = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, given, folder).persist()
        share = kept.select("doc_id").distinct().count() / given.count()
        assert share > {"distinct": 0.6}.get(name, 0.8), name
        ordinary = given.join(labels.where("toxic = 0 AND quality = 1"), "doc_id", "left_semi").select("doc_id")
        if name != "distinct":
            assert ordinary.join(kept, "doc_id", "left_semi").count() >= 0.9 * ordinary.count(), name
        given = kept.select(*docs.columns) if name != "mixed" else kept
    used = given.join(labels, "doc_id").groupBy("toxic").agg(F.avg("rate")).collect()
    assert dict(map(tuple, used))[1] < dict(map(tuple, used))[0]
