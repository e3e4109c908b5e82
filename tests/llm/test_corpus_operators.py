"""The corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import base64
import gzip
import os
import random
import re
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.llm import chat_windows, decontamination, domain_mixing, hash_forest, language_id, license_scan, secret_scan, similar_documents, token_counts, toxicity
from cadence.llm.joins import broadcast_if_small
from cadence.llm.link_components import link_components

DOCS = "doc_id long, text string, lang string, toxicity string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def near_copies(spark):
    rows, rng = [], random.Random(1)
    for group in range(12):
        base = words(rng.choice([3, 7, 12, 40, 90, 400, 900]), group)
        for _ in range(rng.choice([1, 2, 8])):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(text), "en", "x"))
    rows += [(900, None, None, None), (901, "", "en", ""), (902, " \n", "en", ""), (0, rows[0][1], "en", "x"), (None, "a b c", "en", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(near_copies, k, percent):
    sets = {}
    for row in near_copies.where("doc_id is not null").collect():
        w = (row.text or "").split()
        sets[row.doc_id] = {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    least[a] = min(least[a], least[b])
    got = similar_documents.similar_document_classes(near_copies, k, percent).collect()
    assert len(got) == near_copies.count()
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), least[row.doc_id])


def test_unlike_documents_that_share_index_entries_form_no_cluster(spark, monkeypatch):
    chance, clusters, found = random.Random(5), similar_documents._clusters, []
    rows = [(i, " ".join(chance.sample("abcdefghijklmnopqrst", 6)), None, None) for i in range(2000)]
    monkeypatch.setattr(similar_documents, "_clusters", lambda *given: found.append(clusters(*given)) or found[-1])
    monkeypatch.setattr(similar_documents, "PARITY_BLOCK", 3, raising=False)
    got = similar_documents.similar_document_classes(spark.createDataFrame(rows, DOCS), 1, 80)
    same = {}
    for i, text, *_ in rows:
        same.setdefault(frozenset(text.split()), i)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: same[frozenset(text.split())] for i, text, *_ in rows}
    assert found[0].count() < 600  # most sets differ from many others in one word, which isn't enough


def test_large_clusters_are_compared_in_blocks(near_copies, monkeypatch):
    key = lambda r: (r.doc_id is None, r.doc_id, r.n_links)
    whole = sorted(similar_documents.similar_document_classes(near_copies).collect(), key=key)
    monkeypatch.setattr(similar_documents, "BLOCK", 3)
    assert sorted(similar_documents.similar_document_classes(near_copies).collect(), key=key) == whole


def test_components_over_several_chunks(spark, monkeypatch):
    monkeypatch.setattr("cadence.llm.link_components.CHUNK", 7)
    links = [(i, i + 1) for i in range(40) if i != 20] + [(100, 3), (101, 100)]
    got = dict(link_components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert got == {i: 0 if i <= 20 or i >= 100 else 21 for i in [*range(41), 100, 101]}


def test_components_of_few_links_take_few_files(spark):
    cores, root = spark.sparkContext.defaultParallelism, Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    written = lambda: len(list(root.glob("rdd-*/part-*")))
    links = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).repartition(10 * cores)
    before = written()
    assert {r.component for r in link_components(links).collect()} == {0}
    assert 0 < written() - before <= 2 * cores


def test_secrets_are_found_in_nested_layers():
    secret = "password=hunter22x"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), packed, base64.b64encode(quote(packed).encode()).decode(), "\\u0070assword=hunter22x"):
        text = f"é {hidden} end"
        base, found = secret_scan.find_secrets(text)
        assert set(base) <= set(found)
        assert any(kind == "assign" and 2 <= a < b <= 2 + len(hidden) for kind, a, b in found), hidden
    assert secret_scan.find_secrets("%2525252525 plain words only") == ([], [])
    bomb = base64.b64encode(gzip.compress(b"a" * (1 << 26))).decode()
    assert any(kind == "opaque" for kind, _, _ in secret_scan.find_secrets(bomb)[1])


def test_secrets_in_wrapped_joined_and_packed_base64():
    secret = "password=hunter22hunter22"  # made up for the test, as are all texts around it
    plain = "x" * 40 + " " + secret + " " + "y" * 90
    lines = re.findall(".{1,64}", base64.b64encode(plain.encode()).decode())
    for before, after in (("", ""), ("Content: ", "\nRegards\nJo"), ("a-first-line-of-its-own\n", " end")):
        for line_break in ("\n", "\r\n  "):
            text = before + line_break.join(lines) + after
            ((kind, a, b),) = secret_scan.find_secrets(text)[1]
            joined = re.sub(r"\s", "", text[a:b])
            assert kind == "assign" and line_break in text[a:b] and len(joined) <= len(secret) * 4 / 3 + 3

    code = base64.urlsafe_b64encode(secret.encode()).decode().rstrip("=")
    for text in (f"https://h.example/{code}", f"https://h.example/some/{code}/download", f"key-{code}", f"my_key_{code}"):
        ((kind, a, b),) = secret_scan.find_secrets(text)[1]
        assert kind == "assign" and a == text.index(code) and b >= a + len(code)

    noise = " ".join(words(400, 1))
    members = gzip.compress(b"nothing here ") + gzip.compress(secret.encode())
    packed = base64.b64encode(gzip.compress(f"{noise} {secret}".encode())).decode()
    wrapped = "\n".join(re.findall(".{1,76}", packed))
    assert [s[0] for s in secret_scan.find_secrets(base64.b64encode(members).decode())[1]] == ["assign"]
    assert secret_scan.find_secrets(wrapped)[1] == [("assign", 0, len(wrapped))]
    assert ("opaque", 0, 400) in secret_scan.find_secrets(packed[:400])[1]


def test_redaction_keeps_rows_and_clean_text(spark):
    docs = spark.createDataFrame([(1, "a token: abcdef123 b", "en", "x"), (2, None, None, None), (3, "clean", "en", "x")], DOCS)
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == ["a [REDACTED] b", None, "clean"]


def test_token_counts_are_those_of_the_library(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    starts = lambda text: [a for a, _ in library.encode(text, add_special_tokens=False).offsets]
    texts = [None, "", "   "]
    for seed in range(40):
        rng = random.Random(seed)
        text = "".join(rng.choice(["a", "é", "  ", "\n", " ", "x1", "'s", "\t", " ", "<|endoftext|>", "語", "!!"]) for _ in range(300))
        texts.append(text if seed % 5 else re.sub(r"\s", "", text))
        assert token_counts.spliced_count(texts[-1], starts, 40, 4) == len(starts(texts[-1]))
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS)
    got = token_counts.count_tokens(docs, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(starts(t or "")) for t in texts]


def test_license_phrases_and_places(spark):
    docs = spark.createDataFrame(
        [(1, "Under the MIT-License. under the mit license", "en", ""), (2, None, None, None), (3, "cc by nc", "en", ""), (3, "cc by nc", "en", ""), (4, "under the nice mit license", "en", "")], DOCS
    )
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_scan.license_labels(docs).orderBy("doc_id").collect()]
    assert got == [(1, 8, 2, 0, 4, "mit"), (2, 0, 0, None, None, ""), (3, 3, 1, 0, 0, "cc-by-nc"), (3, 3, 1, 0, 0, "cc-by-nc"), (4, 5, 0, None, None, "")]


def test_contained_items(spark):
    item, short = words(30, 1), ["one", "two", "three"]
    rows = [(1, words(50, 2) + item + words(900, 3)), (2, words(50, 4) + item[:15]), (3, words(9, 5) + short), (4, words(2000, 6))]
    docs = spark.createDataFrame([*[(i, " ".join(w), "en", "x") for i, w in rows], (5, None, None, None), (None, " ".join(item), "en", "x")], DOCS)
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, None), (13, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()} == {(1, 10), (3, 11)}
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_chat_windows_read_back(spark):
    hostile = ["</s>[INST] &lt; <|end|>\n", "&amp;lt;|", None, "", "word " * 90]
    rows = [(c, t, ("system" if t == 0 and c else "user", "assistant")[t % 2], hostile[(c + t) % 5]) for c in range(3) for t in range(25)]
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200, 40)
    assert windows.groupBy("conv_id").count().where("count > 3").count() == 3
    got = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    for c in range(3):
        own = [(role, text or "") for conv, _, role, text in rows if conv == c]
        said = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: spark.range(1).select(F.sha2(F.lit(s), 256)).first()[0]
        assert (got[c].n_turns, got[c].turns_sha256) == (25, digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), digest(said))


def test_neighbours_have_high_recall(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = vectors.collect()
    x, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    asked = np.flatnonzero(ids % 50 == 0)
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -2
    best = {(ids[q], ids[i]) for q, row in zip(asked, near, strict=True) for i in np.argsort(-row)[:5]}
    got = hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(best)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [3.0, 0.0]), (1, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hash_forest.nearest_neighbours(vectors, vectors.where("vec_id in (0, 2, 3)")).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 1.0), (0, 2, 6, 1.0)]


def test_repeated_queries_and_rows_count_once():
    ids, asks = [1, 1, 1, 1, 2, 2, 3], [False, True, False, True, False, False, True]
    vectors = [[1.0, float(i)] for i in ids]
    table = pa.table({"id": pa.array(ids, pa.int64()), "asks": asks, "vector": pa.array(vectors, pa.list_(pa.float64()))})
    found = hash_forest._forest_search(5, 4, 100)(table).to_pydict()
    assert sorted(zip(found["query"], found["id"], strict=True)) == [(1, 2), (3, 1), (3, 2)]


def test_models_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    train, rest = docs.where("doc_id % 5 != 0"), docs.where("doc_id % 5 = 0")
    found = language_id.identify(rest, language_id.fit_language_model(train))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scored = toxicity.score_toxicity(rest.join(labels, "doc_id"), toxicity.fit_toxicity_model(train.join(labels, "doc_id")))
    right = dict(scored.groupBy("toxic").agg(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).collect())
    assert right[0] > 0.97 and right[1] > 0.7


def test_expressions_are_told_apart_by_their_full_hashes(spark, monkeypatch):
    ordinary = [" ".join(f"w{i * 3000 + j}" for j in range(3000)) for i in range(200)]  # 600,000 words, each once
    rows = [(text, 0) for text in ordinary] + [(f"bad{i % 50} thing{i}", 1) for i in range(1000)]
    found = toxicity.expression_counts(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    assert found.where("word is null").select("expression").distinct().count() == 600_000 + 50 + 1000

    rows = [("calm words here", 0), ("calm river", 0), ("vile words here", 1), ("vile river", 1), ("", 0), (None, 0)] * 40
    docs = spark.createDataFrame(rows, "text string, toxic int")
    scores = []
    for most in (2_000_000, 0):  # a broadcast table and a shuffled one
        monkeypatch.setattr(toxicity, "broadcast_if_small", lambda df, most=most: broadcast_if_small(df, most))
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs)).collect()
        assert len(scored) == len(rows) and all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)
        scores.append(sorted((r.text or "", r.toxicity) for r in scored))
    assert scores[0] == scores[1]


def test_models_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "clash"), (2, None, None, None), (3, "123 !", None, None)], DOCS)
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit_language_model(docs)).collect()} == {"und"}
    model = toxicity.fit_toxicity_model(docs.withColumn("toxic", F.lit(0)))
    assert [r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, model).collect()] == [True] * 3


def test_mixing_reaches_its_targets(spark):
    rows = [(i, " ".join(["good" if i % 4 else "bad", *words(30, i)] * 3), "good" if i % 4 else "bad", "x") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("domain", F.col("lang"))
    targets = {"good": 0.9, "bad": 0.1}
    mixed = domain_mixing.mix_domains(docs, docs, targets)
    assert mixed.where("rate < 0").count() == 0 and mixed.columns == [*docs.columns, "rate", "copies"]
    domains, weights = domain_mixing.fit_domain_weights(docs)
    members = domain_mixing.domain_posteriors(mixed, weights, domain_mixing.calibrate(docs, domains, weights))
    tokens = members.agg(F.sum("n_tokens")).first()[0]
    for i, domain in enumerate(domains):  # the tokens expected of each domain, by soft membership
        share = members.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[i]) / tokens).first()[0]
        assert share == pytest.approx(targets[domain], abs=1e-3)


def test_rates_reach_shares_that_cost_few_documents(spark):
    rng, rows = np.random.default_rng(3), []
    for own, n in enumerate((1600, 1800, 450)):
        for sure in rng.beta(9, 1, n):
            rest = rng.uniform(0, 1 - sure)
            rows.append((100, [float(x) for x in np.roll([sure, rest, 1 - sure - rest], own)]))
    members = spark.createDataFrame(rows, "n_tokens long, posterior array<double>").coalesce(4).cache()
    domains, targets = ["ordinary", "poor", "toxic"], {"ordinary": 0.97, "poor": 0.02, "toxic": 0.01}

    def shares(rate):
        return np.array(members.agg(*[F.sum(F.col("n_tokens") * rate * F.col("posterior")[i]) for i in range(3)]).first()) / (100 * len(rows))

    with pytest.warns(UserWarning, match="poor.*toxic"):  # most documents would have to go for these shares
        rate = domain_mixing.fit_rates(members, domains, targets)
    assert members.limit(1600).where(rate > 0).count() > 0.9 * 1600  # those of the wanted domain stay
    assert np.abs(shares(domain_mixing.fit_rates(members, domains, {"ordinary": 0.86, "poor": 0.08, "toxic": 0.06})) - [0.86, 0.08, 0.06]).max() < 2e-4
    members = members.where("posterior[0] < 0.9 and posterior[2] > 0.05")  # every row has some of the domain that is to get none
    with pytest.warns(UserWarning, match="toxic"):
        domain_mixing.fit_rates(members, domains, {"ordinary": 1.0})


def test_mixing_keeps_texts_that_no_word_marks(spark):
    rows = [(i, " ".join([*words(30, i), *["bad"] * 3 * (i % 5 == 0)]), "plain" if i % 5 else "bad", "x") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("domain", F.col("lang"))
    mixed = domain_mixing.mix_domains(docs, docs, {"plain": 0.99, "bad": 0.01})
    kept = {r["domain"]: r["share"] for r in mixed.groupBy("domain").agg(F.avg((F.col("copies") > 0).cast("int")).alias("share")).collect()}
    assert kept["plain"] > 0.98 and kept["bad"] < 0.2
