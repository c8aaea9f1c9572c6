"""Near-copies inside groups too large for one task. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from recordgate.llm import near_copies as module
from recordgate.llm.near_copies import near_copies


@pytest.mark.parametrize("part_size, part_shingles", [(500, 300_000), (60, 20_000)])
def test_every_pair_in_a_large_group_of_look_alikes_is_found(spark, monkeypatch, part_size, part_shingles):
    monkeypatch.setattr(module, "PART_SIZE", part_size, raising=False)
    monkeypatch.setattr(module, "PART_SHINGLES", part_shingles, raising=False)
    rng = random.Random(5)
    form = [f"w{rng.randrange(10**6)}" for _ in range(170)]
    texts = []
    for k in range(250):  # two copies of each filled-in form; different ones share 70 per cent of their shingles
        filled = form + [f"v{rng.randrange(10**9)}" for _ in range(35)]
        texts += [filled, filled[:-4]]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_copies(rows, percent=85).collect()}
    assert found == {k: k - k % 2 for k in range(len(texts))}


def test_a_branching_node_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(module, "NODE_SIZE", 1)
    rng = random.Random(6)
    texts = []
    for k in range(400):
        words = [f"w{rng.randrange(10**9)}" for _ in range(100)]
        texts += [words, words[:-12]]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_copies(rows, percent=85).collect()}
    assert found == {k: k - k % 2 for k in range(len(texts))}
