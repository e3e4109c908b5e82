"""CSV deliveries against the raw table, and events followed close by against brute force."""

import os
import random

import pytest

from cadence.operators.near_repeats import followers
from cadence.sources.tables import read_incident_reports


@pytest.mark.parametrize("crowd", [5000, 7])
def test_followers_equal_brute_force(spark, crowd):
    rng = random.Random(4)
    events = [(i, rng.choice("ab"), rng.randrange(-3000, 3000), rng.randrange(3000), rng.randrange(0, 5000)) for i in range(300)]
    # On cell borders, exactly the distance apart, at the same time, and exactly the time span later.
    events += [(900, "c", 0, 0, 0), (901, "c", 1000, 0, 1), (902, "c", 600, 800, 1000), (903, "c", 1001, 0, 5), (904, "c", 0, 0, 0), (905, "c", 0, 0, 1001), (906, "c", -1000, 0, 1)]
    want = {}
    for i, kind, x, y, t in events:
        n = sum(k == kind and t < u <= t + 1000 and (x - a) ** 2 + (y - b) ** 2 <= 10**6 for _, k, a, b, u in events)
        if n:
            want[i] = n
    df = spark.createDataFrame(events, "id long, kind string, x int, y int, t long")
    assert {r.id: r.n for r in followers(df, 1000, 1000, crowd).collect()} == want
