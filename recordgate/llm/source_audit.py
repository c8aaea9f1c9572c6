"""How far the sources of one language differ in the words they use.

Each source of a language, and the language as a whole, gives every kept term a share in parts
per billion, with one occurrence added to every count. Where a source's share is p and another's is
q, the term adds ``(p - q)**2 / q``, rounded down, to what the first source shows against the other.

Every unordered pair of sources is a task of its own: it brings the two sorted lists of (term
number, count) together, looks the shorter one up in the longer one, and prices shared, one-sided and
absent terms in both directions at once. Terms are dealt into blocks of bounded size, so a task
holds two short lists, and a language that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.llm.hashing import text_bytes, text_slices
from recordgate.llm.terms import LETTERS_ONLY, segments
from recordgate.session import ensure_checkpoint_dir

#: Documents of a language that must hold a term for it to be kept.
LEAST_DOCS = 3
#: Terms reported per source as used more than in the language as a whole.
TOP_TERMS = 200
#: Terms of one language that a task compares at once, on average.
BLOCK_TERMS = 4096
#: Different terms that one task counts before it hands its counts on.
TASK_TERMS = 500_000
BILLION = 1_000_000_000

_COUNTS = "lang string, source string, term string, count bigint, docs bigint"
_PRICES = "lang string, source string, item string, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source.

    Each group also has a row without a term, so that one without any term is known too.
    """
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, docs) in groups.items():
            terms = [None, *(t.decode("utf-8", "replace") for t in total)]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                pa.array([0, *total.values()], pa.int64()), pa.array([0, *(docs[t] for t in total)], pa.int64()),
            ], names=["lang", "source", "term", "count", "docs"])
        groups.clear()

    held = 0
    for batch in text_slices(batches):
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, text_bytes(batch.column("text"))):
            total, docs = groups.setdefault(key, (Counter(), Counter()))
            before, seen = len(total), set()
            for part in segments(text.translate(LETTERS_ONLY), b" "):
                words = part.split()
                total.update(words)
                seen.update(words)
            docs.update(seen)
            held += len(total) - before
            if held > TASK_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _shares(counts: np.ndarray, group_count: int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / (group_count + terms))`` by long division, three digits a step."""
    whole, rest, by = np.zeros(len(counts), np.int64), counts + 1, group_count + terms
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // by, rest * 1000 % by
    return whole + 1


def _cost(p: np.ndarray, q: np.ndarray) -> int:
    """What shares ``p`` show against ``q``. All squares of a pair sum to less than 2**63."""
    return int(((p - q) ** 2 // q).sum())


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both values of every pair of sources over one block of terms."""
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            get = {name: batch.column(name)[row] for name in batch.schema.names}
            sides = []
            for side in ("a", "b"):
                terms, counts = (get[f"{c}_{side}"].values.to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                group_count, kept = get[f"group_count_{side}"].as_py(), get[f"kept_{side}"].as_py()
                shares = _shares(np.append(counts, 0), group_count, kept)
                sides.append((terms, shares[:-1], shares[-1:]))
            swapped = len(sides[0][0]) > len(sides[1][0])
            (few, p, p0), (many, q, q0) = sides[::-1] if swapped else sides
            at = np.searchsorted(many, few)  # ascending keys: each search goes on from the last hit
            shared = np.append(many, -1)[at] == few
            lone = np.ones(len(many), bool)
            lone[at[shared]] = False
            absent = get["block_terms"].as_py() - len(few) - int(lone.sum())
            pairs = [(p[shared], q[at[shared]]), (p[~shared], q0), (p0, q[lone])]
            onward, back = (sum(_cost(x[i], x[1 - i]) for x in pairs) + absent * _cost((p0, q0)[i], (p0, q0)[1 - i])
                            for i in (0, 1))
            names = get["source_a"].as_py(), get["source_b"].as_py()
            out += [(*names, back if swapped else onward), (*names[::-1], onward if swapped else back)]
        lang = np.repeat(np.arange(batch.num_rows), 2)
        source, item, value = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            batch.column("lang").take(pa.array(lang)), pa.array(source, pa.string()), pa.array(item, pa.string()),
            pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])


def _share(count: str, group_count: str) -> Column:
    return F.expr(f"1 + (CAST({BILLION} AS DECIMAL(19,0)) * CAST({count} + 1 AS DECIMAL(19,0))) div ({group_count} + kept)")


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """What each source shows against each other one of its language, over all kept terms."""
    most = groups.agg(F.max("kept")).first()[0] or 0
    blocks = most // BLOCK_TERMS + 1
    found = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "count",
                         F.lit(None).cast("bigint").alias("group_count"), F.lit(None).cast("bigint").alias("kept"))
    # One row without a term per source and block, so that a source without terms there takes part too.
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    every = groups.select("lang", all_blocks.alias("block"), "source", F.lit(None).cast("string").alias("term"),
                          F.lit(None).cast("bigint").alias("count"), "group_count", "kept")
    block = Window.partitionBy("lang", "block")
    numbered = found.unionByName(every).withColumn("number", F.dense_rank().over(block.orderBy("term")))
    entry = F.when(F.col("term").isNotNull(), F.struct("number", "count"))
    lists = (
        numbered.withColumn("block_terms", F.max("number").over(block) - 1)
        .groupBy("lang", "block", "source")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"), F.max("group_count").alias("group_count"),
             F.max("kept").alias("kept"), F.max("block_terms").alias("block_terms"))
        .select("lang", "block", "source", F.col("entries.number").alias("terms"), F.col("entries.count").alias("counts"),
                "group_count", "kept", "block_terms")
    )
    sides = [lists.select("lang", "block", *[F.col(c).alias(f"{c}_{side}") for c in
                                             ("source", "terms", "counts", "group_count", "kept")],
                          *(["block_terms"] if side == "a" else [])) for side in ("a", "b")]
    pairs = sides[0].join(sides[1], ["lang", "block"]).where("source_a < source_b").drop("block")
    return pairs.mapInArrow(_price_pairs, _PRICES).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the terms that set each source apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; NULLs count as empty text, other columns are ignored.
    Terms are runs of letters and non-ASCII characters, with A-Z in lower case, found in at least
    three documents of the language. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source of the language, by what this source shows against it;
    - part ``term``: the ``top_terms`` terms that this source uses more than the language does.

    Equal values are ranked by item. A language without kept terms has pairs of value 0 and no terms, a
    source alone in its language has no pairs, and an empty table gives an empty result. Repeated rows count as
    documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = texts.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    known = (
        counts.select("lang", "source", "term", "count", F.sum("docs").over(of_term).alias("lang_docs"),
                      F.sum("count").over(of_term).alias("lang_count"))
        .where(F.col("term").isNull() | (F.col("lang_docs") >= LEAST_DOCS)).drop("lang_docs").checkpoint()
    )
    terms = known.where("term is not null")
    langs = known.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("count").alias("lang_total"))
    groups = known.groupBy("lang", "source").agg(F.sum("count").alias("group_count")).join(langs, "lang")
    p, q = _share("count", "group_count"), _share("lang_count", "lang_total")
    raised = (
        terms.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    pairs = _pair_values(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (raised.withColumn("rank", rank).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("rank", rank)))
