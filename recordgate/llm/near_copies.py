"""Near-copies of documents by a chosen-path set similarity join.

Every document is a set of word shingles. Independent trees branch the documents by
minwise tokens of their sets: documents that pick the same tokens end in the same
node. A large node branches once more, by each further token. The members of a node, however
many, are compared with each other on their token sketches. Groups found this way are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.components import connected_components
from recordgate.llm.group_links import linked_within
from recordgate.llm.hashing import mix, shingle_sets, text_bytes, text_slices
from recordgate.session import ensure_checkpoint_dir

TREES = 10
DEPTH = 4
FIRST_BRANCH = 2
#: A node with more members branches further.
NODE_SIZE = 96
#: Members of one node that a task compares at once.
PART_SIZE = 500
#: Shingles of one group that a task compares at once.
PART_SHINGLES = 300_000
#: Agreeing tokens of two sketches, of TREES * DEPTH, from which a pair is confirmed. A pair at
#: similarity 0.8 falls below it less than once in two hundred times.
LEAST_AGREEING = 25

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(101, TREES * DEPTH + 101, dtype=np.uint64)) | np.uint64(1)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets([t.lower() for t in text_bytes(batch.column("text"))], width)
            tokens = [
                b"" if not len(s) else
                b"".join((np.min(s * f + seed) >> np.uint64(32)).astype("<u4").tobytes()
                         for f, seed in zip(_FACTORS, _SEEDS))
                for s in sets
            ]
            digest = [(int(s.sum(dtype=np.uint64).astype(np.int64)), int(mix(s).sum(dtype=np.uint64).astype(np.int64)))
                      for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([d[0] for d in digest], pa.int64()), pa.array([d[1] for d in digest], pa.int64()),
                pa.array(tokens, pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _link_batches(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Links in batches of some thousand rows."""
    a: list[np.ndarray] = []
    b: list[np.ndarray] = []
    for x, y in pairs:
        a.append(x)
        b.append(y)
        if len(a) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _spread(linked: np.ndarray) -> np.ndarray:
    """Smallest member reachable by links, for a square matrix of links."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    label = np.arange(n)
    while True:
        least = np.where(linked, label, n).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _compare_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def links():
        for node in _groups(batches, "block"):
            ids = node.column("node").to_numpy()
            order = np.argsort(ids)
            ids = ids[order]
            tokens = np.frombuffer(b"".join(node.column("tokens").to_pylist()), "<u4").reshape(len(ids), -1)[order]
            agreeing = sum((tokens[:, None, k] == tokens[None, :, k]).astype(np.int8) for k in range(tokens.shape[1]))
            label = _spread(agreeing >= LEAST_AGREEING)
            rest = label != np.arange(len(ids))
            if rest.any():
                yield ids[rest], ids[label[rest]]
    yield from _link_batches(links())


def set_components(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Component of each set, by exact links at ``percent`` per cent similarity or more.

    Sets with the same ``known`` label are joined from the start. Each set outside the commonest
    component is compared with all others; links inside one component change nothing.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    items, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    _, first, group, counts = np.unique(np.arange(n) if known is None else known,
                                        return_index=True, return_inverse=True, return_counts=True)
    label, main = first[group], first[np.argmax(counts)]
    for lead in range(n):
        if label[lead] == label[main] and lead != main:
            continue
        start = np.searchsorted(items, sets[lead])
        count = np.searchsorted(items, sets[lead], "right") - start
        place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[place], minlength=n)
        near = (100 * shared >= percent * (sizes + sizes[lead] - shared)) & (shared > 0)
        joined = np.isin(label, label[near])
        if joined.any():
            label[joined] = label[joined].min()
    return label


def _confirm_block(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links():
            for block in _groups(batches, "block"):
                ids, first = np.unique(block.column("node").to_numpy(), return_index=True)
                texts = text_bytes(block.column("text").take(pa.array(first)))
                known = block.column("label").to_numpy()[first]
                label = set_components(shingle_sets([t.lower() for t in texts], width), percent, known)
                rest = label != np.arange(len(ids))
                if rest.any():
                    yield ids[rest], ids[label[rest]]
        yield from _link_batches(links())
    return run


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-copies: per document its set size, its group and whether it is kept.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Two
    documents are linked when their sets of ``width``-word shingles (letters A-Z in lower case)
    overlap by ``percent`` per cent of their union or more; ``component_id`` is the smallest
    ``doc_id`` reachable by links, and that document alone is ``kept``.

    NULL, empty and word-free texts have no shingles and stay alone; a text shorter
    than ``width`` words has one shingle. Equal texts are linked. A row without
    ``doc_id`` stays alone and is kept. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = docs.mapInArrow(
        _sketch(width), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, tokens binary").checkpoint()
    # Equal sets are one class; only its smallest document goes on.
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b")
               .agg(F.min(F.struct("doc_id", "tokens")).alias("least"))
               .select("n_shingles", "set_a", "set_b", "least.*").checkpoint())
    step = 4 * DEPTH
    paths = classes.select("doc_id", F.posexplode(F.array(
        *(F.substring("tokens", 1 + step * t, step) for t in range(TREES)))).alias("tree", "path"))
    paths = paths.withColumn("start", F.substring("path", 1, 4 * FIRST_BRANCH))
    sizes = paths.groupBy("tree", "start").agg(F.count("*").alias("size")).where("size > 1")
    further = (F.xxhash64("tree", "start", F.lit(k), F.substring("path", 1 + 4 * k, 4)) for k in range(FIRST_BRANCH, DEPTH))
    node = F.when(F.col("size") > NODE_SIZE, F.array(*further)).otherwise(F.array(F.xxhash64("tree", "start")))
    nodes = paths.join(sizes, ["tree", "start"]).select(
        F.col("doc_id").alias("node"), F.explode(node).alias("bucket"), F.lit(1).alias("weight"))
    candidates = linked_within(nodes, classes.select(F.col("doc_id").alias("node"), "tokens"), PART_SIZE, _compare_node)
    clusters = (connected_components(candidates).join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
                .select(F.col("component").alias("bucket"), "node", F.col("n_shingles").alias("weight")).checkpoint())
    texts = (docs.select(F.col("doc_id").alias("node"), "text").join(clusters.select("node"), "node", "left_semi")
             .checkpoint())
    links = linked_within(clusters, texts, PART_SHINGLES, _confirm_block(width, percent))
    groups = connected_components(links)
    found = (classes.join(groups, classes.doc_id == groups.node, "left")
             .select("n_shingles", "set_a", "set_b", F.coalesce("component", "doc_id").alias("class_id")))
    component = F.coalesce("class_id", "doc_id")
    return (sketches.drop("tokens").join(found, ["n_shingles", "set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
