"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order. Inverted lists
from pivot to vectors retrieve the pairs that share enough of them, and each such pair is
verified by its exact cosine. Equal vectors are one entry with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.components import connected_components
from recordgate.llm.near_copies import _groups
from recordgate.session import ensure_checkpoint_dir

NEAREST = 12
LEAST_SHARED = 2
BLOCK = 1024
#: Pivots grow with the root of the number of vectors, which keeps the lists short, up to
#: this many; that bounds what every task holds.
MOST_PIVOTS = 8192


def _unit_rows(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _describe(pivots: np.ndarray):
    """One row per vector and near pivot, with the pivots in order of nearness."""
    near = min(NEAREST, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 2000):
                batch = whole.slice(k, 2000)
                cosine = _unit_rows(batch.column("embedding"), pivots.shape[1]) @ pivots.T
                order = np.argsort(-cosine, axis=1, kind="stable")[:, :near].astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("copies"), batch.column("embedding"),
                     pa.array([r.tobytes() for r in order], pa.binary()), pa.array(order.tolist(), pa.list_(pa.int32()))],
                    names=["vec_id", "copies", "embedding", "order", "pivots"])
    return run


def _verify(size: int, cosine: float):
    """Links among the vectors of one tile of a pivot's list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, "tile"):
            tile = tile.combine_chunks()
            pivot, row, col = (tile.column(c)[0].as_py() for c in ("pivot", "row", "col"))
            part = tile.column("part").to_numpy()
            ids, copies = tile.column("vec_id").to_numpy(), tile.column("copies").to_numpy()
            order = np.frombuffer(b"".join(tile.column("order").to_pylist()), "<i4").reshape(len(ids), -1)
            x = _unit_rows(tile.column("embedding").chunk(0), size)
            a, b = np.flatnonzero(part == row), np.flatnonzero(part == col)
            links, root = np.zeros(len(ids), np.int64), ids.copy()
            for k in range(0, len(a), 128):
                some = a[k : k + 128]
                i, j = np.nonzero(x[some] @ x[b].T >= cosine)
                i, j = some[i], b[j]
                once = ids[i] < ids[j] if row == col else ids[i] != ids[j]
                i, j = i[once], j[once]
                for s in range(0, len(i), 100_000):
                    p, q = i[s : s + 100_000], j[s : s + 100_000]
                    shared = (order[p][:, :, None] == order[q][:, None, :]).any(axis=2)
                    first = np.where(shared, order[p], np.iinfo(np.int32).max).min(axis=1)
                    good = (shared.sum(axis=1) >= min(LEAST_SHARED, order.shape[1])) & (first == pivot)
                    p, q = p[good], q[good]  # a pair counts in the list of its first shared pivot only
                    np.add.at(links, p, copies[q])
                    np.add.at(links, q, copies[p])
                    while True:
                        least = np.minimum(root[p], root[q])
                        if (least == root[p]).all() and (least == root[q]).all():
                            break
                        np.minimum.at(root, p, least)
                        np.minimum.at(root, q, least)
            hit = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(root[hit])],
                                             names=["vec_id", "links", "root"])
    return run


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    ``vectors`` needs ``vec_id`` (bigint, unique) and ``embedding`` (array of numbers); other columns are
    ignored. Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is the vector itself).

    Every link reported is exact. A link is found if both vectors share two of their
    nearest pivots. Vectors that are NULL, empty, zero or hold NULL or non-finite components link with nothing,
    nor do vectors of different length. Equal vectors are linked. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                          & F.exists("embedding", lambda x: x != 0))
    classes = sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    found = None
    for size, total in classes.groupBy(F.size("embedding")).count().collect():  # one row per vector length
        same = classes.where(F.size("embedding") == size)
        wanted = min(MOST_PIVOTS, max(16, math.ceil(2 * math.sqrt(total))))
        drawn = same.orderBy(F.xxhash64("vec_id")).limit(wanted).select("embedding").toPandas()
        pivots = np.array(drawn.embedding.tolist(), np.float64)
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        lists = same.mapInArrow(_describe(pivots), "vec_id bigint, copies bigint, embedding array<double>, "
                                "order binary, pivots array<int>").withColumn("pivot", F.explode("pivots")).drop("pivots")
        blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        each = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
        tiles = (lists.join(F.broadcast(blocks), "pivot")  # one row per pivot
                 .withColumn("part", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(each))
                 .withColumn("row", F.least("part", "other")).withColumn("col", F.greatest("part", "other"))
                 .drop("blocks", "other").withColumn("tile", F.xxhash64("pivot", "row", "col")))
        links = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
            _verify(size, cosine), "vec_id bigint, links bigint, root bigint")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counted, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
               .select("embedding", F.coalesce("component", "vec_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("class_links")))
    component = F.coalesce("class_id", "vec_id")
    linked = sound.join(classes, "embedding").select("vec_id", "class_links", "class_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("class_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
