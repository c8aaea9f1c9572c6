"""Links among the members of groups of any size.

A group that fits one task is compared there. The members of a larger one are first dealt
over several parts, each with the same few leaders, which joins most of them. Whatever is then
still apart from the group's commonest component is compared with every member, in tiles of two
parts. So a pair is passed over only if other links join it already, and no task holds more than a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.components import connected_components
from recordgate.session import ensure_checkpoint_dir


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the labels of linked members, in place; returns which links were needed for it."""
    needed = [np.zeros(0, np.int64)]
    while True:
        x, y = label[a], label[b]
        apart = np.flatnonzero(x != y)
        if not len(apart):
            return np.concatenate(needed)
        upper, once = np.unique(np.maximum(x, y)[apart], return_index=True)
        once = apart[once]
        root = np.arange(label.max() + 1)
        root[upper] = np.minimum(x, y)[once]
        while (root[root] != root).any():
            root = root[root]
        label[:] = root[label]
        needed.append(once)


def _dealt(parts: str, deal: int):
    return F.pmod(F.xxhash64("node", F.lit(deal)), parts)


def _each(count: str, block: Callable):
    return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1), block)


def linked_within(members: DataFrame, details: DataFrame, size: int,
                  compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Links (a, b) that join the members of each bucket as a comparison of all its pairs would.

    ``members`` has ``bucket`` and ``node`` (bigint) and ``weight``; a part weighs about ``size``. ``details`` has
    ``node`` and what ``compare`` needs of it. ``compare`` takes batches sorted by ``block`` and yields the links in
    every block; nodes with the same ``label`` are joined already.
    """
    ensure_checkpoint_dir(members.sparkSession)

    def compared(placed: DataFrame) -> DataFrame:
        return (placed.join(details, "node").repartition("block").sortWithinPartitions("block")
                .mapInArrow(compare, "a bigint, b bigint"))

    own = F.col("node").alias("label")
    leaders = F.array(F.min("node"), F.max("node"), F.min_by("node", F.xxhash64("node"))).alias("leaders")
    parts = (members.groupBy("bucket").agg(F.ceil(F.sum("weight") / size).alias("parts"), leaders)
             .where("parts > 1").checkpoint())
    if parts.isEmpty():
        return compared(members.select("node", own, F.col("bucket").alias("block")))
    small = compared(members.join(parts, "bucket", "left_anti").select("node", own, F.col("bucket").alias("block")))
    large = members.join(parts, "bucket").checkpoint()
    blocks = (F.when(F.array_contains("leaders", F.col("node")), _each("parts", lambda k: F.xxhash64("bucket", k)))
              .otherwise(F.array(F.xxhash64("bucket", _dealt("parts", 1)))))
    first = compared(large.select("node", own, F.explode(blocks).alias("block"))).checkpoint()

    labelled = (large.join(connected_components(first), "node", "left")
                .withColumn("label", F.coalesce("component", "node")).drop("component").checkpoint())
    commonest = (labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
                 .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("commonest")))
    labelled = labelled.join(commonest, "bucket").withColumn("apart", F.col("label") != F.col("commonest"))
    rows = labelled.where("apart").groupBy("bucket").agg(F.ceil(F.sum("weight") / size).alias("rows")).checkpoint()
    if rows.isEmpty():
        return small.unionByName(first)
    row, column = _dealt("rows", 2), _dealt("parts", 3)
    down = _each("rows", lambda k: F.xxhash64("bucket", k, column))
    across = F.when(F.col("apart"), _each("parts", lambda k: F.xxhash64("bucket", row, k))).otherwise(F.array().cast("array<bigint>"))
    tiles = labelled.join(rows, "bucket").select("node", "label", F.explode(F.array_union(down, across)).alias("block"))
    return small.unionByName(first).unionByName(compared(tiles))
