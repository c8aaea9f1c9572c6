"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge from either end, from one pass over the edges."""
    return edges.select(F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which hangs on none."""
    ends = _both_ways(edges).groupBy("a").agg(F.count_if(F.col("b") < F.col("a")).alias("smaller"), F.count("*").alias("all"))
    return ends.where("smaller > 1 or (smaller = 1 and all > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats, loops and
    NULLs don't matter. Returns ``node`` and ``component`` for every node that has a
    link to another. Each round hangs larger neighbours, then smaller ones, on the smallest neighbour
    seen, until every node hangs on the smallest of its component. Links that have that
    shape already need no round. Rounds are checkpointed, so a lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _settled(edges):
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        # every row of ``larger`` points from a node to a smaller one
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        hung = F.inline(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))))
        edges = larger.join(least, "a").select(hung).where("a <> b").distinct().checkpoint()
    return (edges.unionByName(edges.select(F.col("b").alias("a"), "b").distinct())
            .select(F.col("a").alias("node"), F.col("b").alias("component")))
