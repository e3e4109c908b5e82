"""Conversation tries, hard negatives and shards against brute force. All rows are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import hard_negatives, sharding
from cadence.llm.conversation_trie import conversation_trie

TURNS = "key string, conv_id long, turns array<struct<role: string, text: string>>"


def expected_trie(conversations):
    members, saved, leaves, children = defaultdict(list), Counter(), Counter(), Counter()
    whole = [(k, tuple((r or "", t or "") for r, t in turns or ())) for k, turns in conversations if k is not None]
    for k, turns in whole:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(k)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
            leaves[p[:d]] += not children[p]
    ends = {p: ",".join(map(str, sorted(k for k, turns in whole if turns == p))) for p in members}
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()
    )


def trie_rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_conversation_trie_equals_brute_force(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None, "ü" * 9])) for _ in range(rng.choice([0, 1, 2, 3, 5, 12]))]
        rows.append((i - 7, turns))
    chain = [("user", str(i)) for i in range(70)]
    rows += [(1000 + i, chain[:i]) for i in range(70)] + [(5000 + i, chain) for i in range(300)]  # a deep path, and many equal ones
    rows += [(2000, None), (None, chain), (3, chain[:2]), (3, chain[:2])]  # no turns, no key, a repeated row
    df = spark.createDataFrame([("x", k, t) for k, t in rows], TURNS)
    assert trie_rows(conversation_trie(df)) == expected_trie(rows)


def test_conversation_trie_of_nothing(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    alone = spark.createDataFrame([("x", 5, [])], TURNS)
    assert trie_rows(conversation_trie(alone))[0][:7] == (5, 0, -1, 1, 0, 1, 0)


VECTORS = "vec_id long, embedding array<float>, label int, score string"


def expected_negatives(rows, anchors):
    usable = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, label, _ in rows if None not in (i, v, label) and len(v) == 8 and None not in v and np.isfinite(v).all()}
    found = []
    for a in anchors:
        if a not in usable:
            continue
        label, v = usable[a]
        ranked = sorted((-int(v @ x), i, other) for i, (other, x) in usable.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(n, j) for n, j, other in ranked if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            found += [(a, i, r + 1, j, -p, -n) for r, (n, j) in enumerate(fits[:5])]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 400)
    monkeypatch.setattr(hard_negatives, "BATCH", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) / 9)], int(rng.integers(4)), "x") for i in range(900)]
    rows += [(1000 + i, [1.0] * 8, i % 2, "x") for i in range(300)]  # many equal vectors
    rows += [(2000, None, 1, "x"), (2010, [0.0] * 8, None, "x"), (2020, [float("nan")] * 8, 1, "x"), (2030, [None] * 8, 1, "x"), (2040, [1.0], 1, "x"), (2050, [0.0] * 8, 1, "x")]
    df = spark.createDataFrame(rows + rows[:20], VECTORS)  # rows that repeat
    got = hard_negatives.hard_negatives(df, df.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(none, none).count() == 0


DOCS = "doc_id long, text string, shard string"


@pytest.mark.parametrize("copies", [0, 3000])
def test_shards_have_equal_bytes_and_gapless_slots(spark, copies):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, "", "é" * rng.randrange(1, 300), f"text {i}"]), "x") for i in range(2500)] + [(10_000 + i, "the same text", "x") for i in range(copies)]
    df = spark.createDataFrame(rows, DOCS)
    got = sharding.shard_documents(df, 8).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in got)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 8
    assert all(abs(s - mean) <= 2 * (sharding.TOLERANCE * mean + 600) for s in sizes.values())


def test_shards_of_few_rows_and_none(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).count() == 0
    same = spark.createDataFrame([(1, "a", "x")] * 5, DOCS)  # equal rows can't be told apart
    got = sharding.shard_documents(same).select("shard", "slot").collect()
    assert len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == list(range(5))
    assert sharding.shard_documents(spark.createDataFrame([(None, None, "x")], DOCS)).select("size", "slot").first() == (1, 0)
