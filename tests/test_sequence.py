"""The distributed previous-row operator against a brute-force pandas version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordgate.operators.sequence import with_previous


def brute_force(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        prev = None
        for r in items:
            out[r[3]] = None if prev is None else prev[4]
            prev = r
    return out


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_previous_matches_brute_force_with_a_hot_key(spark, width):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randrange(200)}")
        rows.append((key, rng.randrange(2), i, i, f"v{i}"))
    df = spark.createDataFrame(rows, "k string, phase int, seq int, id int, v string")
    chunk = F.when(F.col("phase") == 0, F.lit(-1)).otherwise(F.floor(F.col("seq") / width))
    rows = [(k, 0 if i % 5 == 0 else 1, s, i, v) for (k, _, s, i, v) in rows]
    df = spark.createDataFrame(rows, "k string, phase int, seq int, id int, v string")
    got = {r.id: r.prev_v for r in with_previous(df, "k", ["phase", "seq"], ["v"], chunk).collect()}
    assert got == brute_force(rows)
