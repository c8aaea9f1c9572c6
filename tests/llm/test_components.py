"""Connected components against a union-find over the same links."""

import random

import pytest

from recordgate.llm.components import connected_components


def _by_union_find(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if None not in (a, b) and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


@pytest.mark.parametrize("links", [
    [],
    [(5, 5), (None, 3), (3, None)],
    [(k, 1) for k in range(2, 30)],
    [(k, k + 1) for k in range(40)],
    [(random.Random(k).randrange(200), random.Random(-k - 1).randrange(200)) for k in range(150)] * 2,
], ids=["empty", "loops and nulls", "star", "chain", "random, repeated"])
def test_components_equal_union_find(spark, links):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _by_union_find(links)
