"""Phrases whose words occur together far more often than chance would have it.

Words are counted first, then pairs, then longer phrases. Every task keeps the word windows it meets
in a trie of word numbers: a container per first word holds its windows in a hash table, and one that
grows large bursts into a container per second word. When the trie is full, its largest subtrees are
written out whole, as sorted runs of phrases and counts, and the runs are merged in partitions by
the phrases' first two words.

A phrase can only be frequent if its words and pairs are, so windows end before a rare one. Which are
frequent is told by bitmaps of fixed size. They never rule out a frequent one; when they fill up, with
a very large vocabulary, more rare ones pass and the runs grow longer, but results stay exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.llm.hashing import text_bytes, text_slices
from recordgate.llm.terms import segments
from recordgate.session import ensure_checkpoint_dir

LEAST_COUNT = 100
LONGEST = 5
PER_LANGUAGE = 2000
UNKNOWN = "und"

#: Different words that one task counts before it hands its counts on.
TASK_WORDS = 500_000
#: Windows that one task keeps in its trie, and those of one container before it bursts.
TASK_WINDOWS = 1_000_000
CONTAINER_WINDOWS = 4096
#: Bits of the maps of frequent words and pairs: 16 MB each.
BITMAP_BITS = 1 << 27
_BUCKET_BITS = 32_768
#: The hash of a pair is the sum of its words' hashes times these.
_PAIR_FACTORS = 1_000_003, 741_455_831
_CHUNK_WORDS = 200_000
_RUN_PHRASES = 500_000
#: Parts that runs are merged in, at least.
_PARTS = 2048

#: A-Z become small letters, a tab a space, and what ends a piece of text a full stop.
_PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_ROWS = "lang string, phrase string, count bigint"


def _rows(lang: str, counts: dict[bytes | None, int]) -> pa.RecordBatch:
    phrases = [p if p is None else p.decode("utf-8", "replace") for p in counts]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                       pa.array(counts.values(), pa.int64())], names=["lang", "phrase", "count"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language, and of all words under NULL."""
    langs: defaultdict[str, Counter] = defaultdict(Counter)
    for batch in text_slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
            counts = langs[lang]
            for part in segments(text.translate(_PIECES), b" ."):
                words = part.replace(b".", b" ").split()
                counts.update(words)
                counts[None] += len(words)
        if sum(map(len, langs.values())) > TASK_WORDS:
            yield from (_rows(lang, counts) for lang, counts in langs.items())
            langs.clear()
    yield from (_rows(lang, counts) for lang, counts in langs.items())


class WordNumbers(dict):
    """Numbers of one language's words; rare words and ends of pieces are 0.

    ``names`` and ``hashes`` are shared by all languages of a task.
    """

    def __init__(self, lang: str, frequent: bytes, names: list[tuple[str, bytes]], hashes: list[int]):
        super().__init__({b".": 0})
        self._lang, self._frequent, self._names, self._hashes = lang, frequent, names, hashes
        self._seed = zlib.crc32(lang.encode() + b" ")

    def __missing__(self, word: bytes) -> int:
        found = zlib.crc32(word, self._seed)
        bit = found % BITMAP_BITS
        if not self._frequent[bit >> 3] >> (bit & 7) & 1:
            return 0
        self[word] = number = len(self._names)
        self._names.append((self._lang, word))
        self._hashes.append(found)
        return number


class PhraseTrie:
    """Counts of windows: by first word, then by second word once a container has burst."""

    def __init__(self) -> None:
        self._roots: dict[int, dict] = {}

    def add(self, first: Iterable[int], rest: Iterable[tuple[int, ...]]) -> None:
        roots = self._roots
        for word, window in zip(first, rest):
            box = roots.get(word)
            if box is None:
                box = roots[word] = defaultdict(int)
            elif type(box) is dict:
                box = box.get(window[0]) or box.setdefault(window[0], defaultdict(int))
            box[window] += 1

    def _size(self, word: int) -> int:
        box = self._roots[word]
        return sum(map(len, box.values())) if type(box) is dict else len(box)

    def settle(self, room: int) -> Iterator[tuple[int, dict[tuple[int, ...], int]]]:
        """Burst large containers of windows with words to come; beyond ``room`` windows, take out the largest subtrees until half is free.

        Each subtree taken out is its first word and the windows of one container.
        """
        for word, box in self._roots.items():
            if type(box) is not dict and len(box) > CONTAINER_WINDOWS and len(next(iter(box))) > 1:
                parts: dict[int, dict] = {}
                for window, count in box.items():
                    parts.setdefault(window[0], defaultdict(int))[window] = count
                self._roots[word] = parts
        sizes = {word: self._size(word) for word in self._roots}
        held = sum(sizes.values())
        if held <= room:
            return
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if held <= room // 2:
                break
            box = self._roots.pop(word)
            held -= sizes[word]
            yield from ((word, part) for part in (box.values() if type(box) is dict else [box]))


def _joined(numbers: np.ndarray, hashes: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
    """Whether each word and the next one may form a frequent pair."""
    first, second = numbers[:-1], numbers[1:]
    joined = (first > 0) & (second > 0)
    if pairs is not None:
        at = np.flatnonzero(joined)
        bit = (hashes[first[at]] * _PAIR_FACTORS[0] + hashes[second[at]] * _PAIR_FACTORS[1]) % BITMAP_BITS
        joined[at] = pairs[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
    return joined


def _windows(numbers: np.ndarray, joined: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[list[int], Iterator]]:
    """Windows of ``shortest`` joined words or more: the first word, and the next ones, 0 where they end."""
    padded = np.append(numbers, np.zeros(longest, numbers.dtype))
    joined = np.append(joined, np.zeros(longest + 1, bool))
    for start in range(0, len(numbers), _CHUNK_WORDS):
        end = min(start + _CHUNK_WORDS, len(numbers))
        goes_on, rest = np.ones(end - start, bool), []
        for k in range(1, longest):
            goes_on = goes_on & joined[start + k - 1 : end + k - 1]
            rest.append(np.where(goes_on, padded[start + k : end + k], 0))
        found = rest[shortest - 2] > 0
        yield padded[start:end][found].tolist(), zip(*(r[found].tolist() for r in rest))


def _runs(subtrees: Iterable[tuple[int, dict]], names: list[tuple[str, bytes]], hashes: list[int], shortest: int,
          parts: int) -> Iterator[pa.RecordBatch]:
    """Subtrees as sorted runs, one per language and part: every phrase that their windows begin with, and how often.

    The first two words tell a phrase's part. Those of a very common first word are spread over sixteen parts.
    """
    runs: defaultdict[tuple[str, int], list[tuple[bytes, int]]] = defaultdict(list)
    held = 0

    def batch() -> pa.RecordBatch:
        found = [(*key, *zip(*sorted(run))) for key, run in runs.items()]
        langs, part, phrases, counts = zip(*found)
        runs.clear()
        return pa.RecordBatch.from_arrays([
            pa.array(langs), pa.array(part, pa.int32()), pa.array([b"\n".join(p).decode("utf-8", "replace") for p in phrases]),
            pa.array(counts, pa.list_(pa.int64()))], names=["lang", "part", "phrases", "counts"])

    for first, windows in subtrees:
        totals: defaultdict[tuple[int, ...], int] = defaultdict(int)
        for window, count in windows.items():
            for end in range(shortest - 1, len(window) + 1):
                if not window[end - 1]:
                    break
                totals[window[:end]] += count
        (lang, word), spread = names[first], hashes[first]
        for phrase, count in totals.items():
            text = b" ".join([word, *[names[n][1] for n in phrase]])
            runs[lang, (spread + hashes[phrase[0]] % 16 * 97) % parts].append((text, count))
        held += len(totals)
        if held > _RUN_PHRASES:
            yield batch()
            held = 0
    if runs:
        yield batch()


def _phrase_counts(docs: DataFrame, words: bytes, pairs: bytes | None, shortest: int, longest: int) -> DataFrame:
    """Occurrences of all phrases of ``shortest`` to ``longest`` words that may be frequent."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((words, pairs))
    parts = max(_PARTS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pair_bits = shared.value
        pair_bits = None if pair_bits is None else np.frombuffer(pair_bits, np.uint8)
        trie, names, hashes, langs = PhraseTrie(), [("", b"")], [0], {}

        def spill(room: int) -> Iterator[pa.RecordBatch]:
            return _runs(trie.settle(room), names, hashes, shortest, parts)

        for batch in text_slices(batches):
            found = []
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
                if lang not in langs:
                    langs[lang] = WordNumbers(lang, frequent, names, hashes)
                number = langs[lang].__getitem__
                for part in segments(text.translate(_PIECES), b" ."):
                    split = part.replace(b".", b" . ").split()
                    found.append(np.fromiter(map(number, split), np.int32, len(split)))
                found.append(np.zeros(1, np.int32))
            numbers = np.concatenate(found)
            joined = _joined(numbers, np.array(hashes, np.int64), pair_bits)
            for first, rest in _windows(numbers, joined, shortest, longest):
                trie.add(first, rest)
                yield from spill(TASK_WINDOWS)
            if len(names) > TASK_WORDS:
                yield from spill(0)
                trie, names, hashes, langs = PhraseTrie(), [("", b"")], [0], {}
        yield from spill(0)

    runs = docs.mapInArrow(run, "lang string, part int, phrases string, counts array<bigint>").repartition("part")
    found = F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("count")))
    return runs.select("part", "lang", found).groupBy("part", "lang", "phrase").agg(F.sum("count").alias("a")).drop("part")


def _hash(word: Column) -> Column:
    return F.crc32(F.concat_ws(" ", "lang", word).cast("binary"))


def _bitmap(rows: DataFrame, hashed: Column) -> bytes:
    """One bit per row, at its hash."""
    parts = rows.select((hashed % BITMAP_BITS).alias("bit")).groupBy(F.expr(f"bit div {_BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BUCKET_BITS).alias("bits"))
    out, size = bytearray(BITMAP_BITS // 8), _BUCKET_BITS // 8
    for bucket, bits in parts.collect():
        out[bucket * size : (bucket + 1) * size] = bits
    return bytes(out)


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut into two parts, the earliest one on a tie."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = phrases.withColumn("words", F.split("phrase", " ")).select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, LONGEST), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    whole = "DECIMAL(19,0)"
    score = F.expr(f"(CAST(1000 * a AS {whole}) * CAST(n AS {whole})) div (CAST(l AS {whole}) * CAST(r AS {whole}))")
    return (
        cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )


def mine_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of two to five words that hold together best, per language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A NULL text is empty and a NULL
    language ``und``. Words are what spaces, tabs and ``.,;:!?`` or line ends leave, with A-Z in lower case;
    phrases don't cross punctuation or line ends. A phrase counts from ``least_count`` occurrences ``a`` on. Cut into
    parts that occur ``l`` and ``r`` times among ``n`` words, it scores ``1000 * a * n / (l * r)``, rounded
    down, at its lowest-scoring cut. Phrases that only occur inside a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for the first ``per_language``
    phrases by score, then occurrences, then text. Repeated rows count each time. Tables without frequent
    phrases give an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, _ROWS).groupBy("lang", "phrase").agg(F.sum("count").alias("a"))
    words = words.where(F.col("phrase").isNull() | (F.col("a") >= least_count)).checkpoint()
    totals = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    words = words.where("phrase is not null")
    of_words = _bitmap(words, _hash(F.col("phrase")))
    pairs = _phrase_counts(texts, of_words, None, 2, 2).where(F.col("a") >= least_count).checkpoint()
    sides = [_hash(F.substring_index("phrase", " ", end)) * factor for end, factor in zip((1, -1), _PAIR_FACTORS)]
    longer = _phrase_counts(texts, of_words, _bitmap(pairs, sides[0] + sides[1]), 3, LONGEST).where(F.col("a") >= least_count)
    phrases = pairs.unionByName(longer).checkpoint()
    # A phrase occurs at least as often as a longer one around it, and only inside it if the counts are equal.
    inner = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))
    within = phrases.select("lang", F.explode(inner).alias("phrase"), "a")
    scored = _scored(phrases.join(within, ["lang", "phrase", "a"], "left_anti"), words.unionByName(phrases), totals)
    order = F.desc("score"), F.desc("a"), "phrase"
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = scored.withColumn("rank", F.row_number().over(part.orderBy(*order))).where(F.col("rank") <= per_language)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return (best.withColumn("rank", rank).where(F.col("rank") <= per_language)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
