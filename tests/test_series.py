import random

import numpy as np

from cadence.operators import series as S
from cadence.operators.components import connected_components
from cadence.sources.adjacency import normalize_edges

CASES = {
    "A": [1, 2, 3, 4, 5],
    "B": [2, 4, 6, 8, 10],
    "C": [5, 4, 3, 2, 1],
    "G": [1, 0, 2, 0, 3],
    "K": [2, 2, 2, 2, 2],
}


def _series(spark, cases):
    return spark.createDataFrame([(k, v) for k, v in cases.items()], "beat string, counts array<bigint>")


def _pairs(df):
    return {(r.key_a, r.key_b): r.r for r in df.collect()}


def test_known_correlations_and_constant_series(spark):
    got = _pairs(S.all_pair_correlations(_series(spark, CASES), "beat"))
    assert len(got) == 10
    assert got[("A", "B")] == 1.0 and got[("A", "C")] == -1.0
    assert got[("A", "G")] == 0.485071
    assert all(got[p] is None for p in got if "K" in p)


def test_pairs_over_many_buckets_equal_numpy(spark):
    rnd = random.Random(3)
    cases = {f"{i:04d}": [rnd.randint(0, 9) for _ in range(5)] for i in range(60)}
    r = np.corrcoef(list(cases.values()))
    want = {(a, b): r[int(a), int(b)] for a in cases for b in cases if a < b}
    for bucket_keys in (7, 1000):
        df = S.all_pair_correlations(_series(spark, cases), "beat", bucket_keys=bucket_keys)
        assert df.count() == len(want)
        got = _pairs(df)
        assert got.keys() == want.keys()
        assert all(abs(got[p] - want[p]) <= 1e-6 for p in want)


def test_count_series_zero_fills(spark):
    df = spark.createDataFrame([("x", 2015), ("x", 2017), ("x", 2017), ("y", 2019), ("y", 2014)], "beat string, year int")
    got = {r.beat: r.counts for r in S.count_series(df, "beat", "year", [2015, 2016, 2017, 2018, 2019]).collect()}
    assert got == {"x": [1, 0, 2, 0, 0], "y": [0, 0, 0, 0, 1]}


def test_linear_slope(spark):
    df = _series(spark, {"A": [1, 2, 3, 4, 5], "K": [2, 2, 2, 2, 2], "C": [5, 4, 3, 2, 1]})
    got = {r.beat: r.s for r in df.select("beat", S.linear_slope("counts", [2015, 2016, 2017, 2018, 2019]).alias("s")).collect()}
    assert got == {"A": 1.0, "K": 0.0, "C": -1.0}


def test_normalize_edges(spark):
    edges = spark.createDataFrame(
        [("553", "0554"), ("0554", "0553"), ("0553", "0554"), ("0111", "111"), ("0112", "0111")],
        "beat_a string, beat_b string",
    )
    got = sorted(tuple(r) for r in normalize_edges(edges).collect())
    assert got == [("0111", "0112"), ("0553", "0554")]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == want
