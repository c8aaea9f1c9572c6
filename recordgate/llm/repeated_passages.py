"""Remove passages that already occurred, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``length`` bytes, by passes from the
most significant digit on, and a group that has come down to one suffix takes no part
in later passes. After the last pass, equal groups are exactly the repeated windows.

1. The first digit is the least 32-byte gram of the window, by hash. Neighbouring
   suffixes mostly share it, so a run of them travels as one row.
2. The second digit is the whole content of such a run. Runs that are equal in it
   are equal in every window.
3. Only runs that share the first digit but differ in the second, as happens where a
   shared passage begins or ends, go on with their bytes. Their windows are sorted by
   eight bytes a pass until the full length is compared.

Each task settles repeats among its own rows first, so a passage that occurs in a third
of all documents sends one row per task and digit, not one per document. Runs of a very common
first digit are dealt over tasks by whole windows instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordgate.llm.hashing import RangeHasher, mix, text_bytes, text_slices
from recordgate.llm.row_numbers import number_rows
from recordgate.session import ensure_checkpoint_dir

GRAM = 32
#: Open runs with one first digit from which they are dealt by whole windows.
COMMON = 2000
SEGMENT = 1 << 20
#: Bits that hold a run's number of windows where runs are packed; longer runs are split.
LENGTH_BITS = 22
LONGEST = (1 << LENGTH_BITS) - 1
_PLACE = np.uint64((1 << 21) - 1)

RUN_SCHEMA = "settled boolean, digit bigint, content bigint, doc_id bigint, start bigint, n bigint"


def _segments(ids: list[int], texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buffers of about one segment: bytes, first byte, document and place in it of each piece."""
    pieces, begins, size = [], [], 0

    def made():
        lengths = np.array([len(p) for p in pieces])
        begin = np.array(begins, np.int64)
        return (np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, begin[:, 0], begin[:, 1])

    for doc_id, text in zip(ids, texts):
        for start in range(0, max(len(text) - length + 1, 0), SEGMENT):
            piece = text[start : start + SEGMENT + length - 1]
            if pieces and size + len(piece) > SEGMENT:
                yield made()
                pieces, begins, size = [], [], 0
            pieces.append(piece)
            begins.append((doc_id, start))
            size += len(piece)
    if pieces:
        yield made()


def _least_grams(hasher: RangeHasher, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram at every place, and the place of each window's least gram, leftmost first."""
    place = np.arange(size - GRAM + 1)
    grams = hasher(place, place + GRAM)
    least = (grams & ~_PLACE) | place.astype(np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return grams, (least & _PLACE).astype(np.int64)


def _settle(digit: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of one task: repeats of an earlier row are settled, and neighbours among them joined."""
    order = np.lexsort((start, doc, content, digit))
    again = np.zeros(len(order), bool)
    again[order[1:]] = ((digit[order[1:]] == digit[order[:-1]]) & (content[order[1:]] == content[order[:-1]]))
    late = np.flatnonzero(again)
    late = late[np.lexsort((start[late], doc[late]))]
    d, s, m = doc[late], start[late], n[late]
    first = np.ones(len(late), bool)
    first[1:] = (d[1:] != d[:-1]) | (s[1:] != s[:-1] + m[:-1])
    total = np.add.reduceat(m, np.flatnonzero(first)) if len(late) else m
    d, s = d[first], s[first]
    parts = -(-total // LONGEST)
    before = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST
    d, s, total = np.repeat(d, parts), np.repeat(s, parts) + before, np.minimum(np.repeat(total, parts) - before, LONGEST)
    alone = mix(mix(d.astype(np.uint64)) + s.astype(np.uint64))  # spreads settled rows evenly over tasks
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([np.zeros(len(order) - len(late), bool), np.ones(len(d), bool)])),
        pa.array(np.concatenate([digit[~again], alone]).view(np.int64)),
        pa.array(np.concatenate([content[~again], alone]).view(np.int64)),
        pa.array(np.concatenate([doc[~again], d])), pa.array(np.concatenate([start[~again], s])),
        pa.array(np.concatenate([n[~again], total])),
    ], names=["settled", "digit", "content", "doc_id", "start", "n"])


def _runs(length: int):
    """Runs of neighbouring windows that share their least gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for buffer, begin, doc, offset in _segments(
                    batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), length):
                hasher = RangeHasher(buffer)
                grams, least = _least_grams(hasher, len(buffer), length)
                piece = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(buffer))))
                whole = piece[: len(least)] == piece[length - 1 :]
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]) | (piece[1 : len(least)] != piece[: len(least) - 1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(least)))
                first, n = first[whole[first]], n[whole[first]]
                owner = piece[first]
                found.append((grams[least[first]], hasher(first, first + n - 1 + length) + n.astype(np.uint64),
                              doc[owner], first - begin[owner] + offset[owner], n))
            if found:
                yield _settle(*(np.concatenate(c) for c in zip(*found)))
    return run


def _open_runs(length: int):
    """The bytes of runs still open, keyed by first digit, or by the whole window where that is common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, windows = [], {}
            for doc_id, text, runs in sorted(zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                                 batch.column("runs").to_pylist()), key=lambda r: r[0]):
                start, n, state = _unpack(runs)
                for s, m, kind in sorted(zip(start.tolist(), n.tolist(), state.tolist())):
                    if kind == 1:
                        rows.append((doc_id, s, m, text[s : s + m - 1 + length], False))
                    elif kind == 2:
                        for k in range(s, s + m):
                            window = text[k : k + length]
                            rows.append((doc_id, k, 1, b"" if window in windows else window, True))
                            windows[window] = True
            for k in range(0, len(rows), 5000):
                doc, start, n, content, common = zip(*rows[k : k + 5000])
                sizes = np.array([len(c) for c in content])
                begin = np.cumsum(sizes) - sizes
                hasher = RangeHasher(np.frombuffer(b"".join(content), np.uint8))
                key = mix(np.array(doc, np.int64).astype(np.uint64) + np.array(start, np.uint64))
                if sizes.any():
                    grams, least = _least_grams(hasher, int(sizes.sum()), length)
                    key = np.where(sizes > 0, grams[least[np.minimum(begin, len(least) - 1)]], key)
                    whole = np.array(common) & (sizes > 0)
                    key[whole] = hasher(begin[whole], begin[whole] + length)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                                                  pa.array(n, pa.int64()), pa.array(content, pa.binary())],
                                                 names=["key", "doc_id", "start", "n", "content"])
    return run


def _equal_windows(group: np.ndarray, at: np.ndarray, buffer: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort of the windows at ``at``, within ``group``: those with an equal, and their final group."""
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)]).astype(np.uint64)
    digits = np.zeros(len(buffer), np.uint64)
    for k in range(8):
        digits = digits << np.uint64(8) | padded[k : k + len(buffer)]
    rows = np.arange(len(at))
    for depth in range(0, length, 8):
        digit = digits[at[rows] + depth] >> np.uint64(8 * max(0, depth + 8 - length))
        order = np.lexsort((digit, group))
        rows, group, digit = rows[order], group[order], digit[order]
        new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])) if len(rows) else np.zeros(0, bool)
        alone = new & np.append(new[1:], True)
        group, rows = np.cumsum(new)[~alone], rows[~alone]
    return rows, group


def _sort_windows(length: int):
    """Windows of open runs that repeat an earlier one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def judged() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            key, doc, start, n = (table.column(c).to_numpy() for c in ("key", "doc_id", "start", "n"))
            content = table.column("content").to_pylist()
            sizes = np.array([len(c) for c in content])
            full = sizes > 0
            windows = np.where(full, n, 0)
            inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            owner = np.repeat(np.arange(len(key)), windows)
            rows, group = _equal_windows(key[owner], (np.cumsum(sizes) - sizes)[owner] + inside,
                                         np.frombuffer(b"".join(content), np.uint8), length)
            d, s = doc[owner[rows]], start[owner[rows]] + inside[rows]
            order = np.lexsort((s, d, group))
            late = order[1:][group[order[1:]] == group[order[:-1]]]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([d[late], doc[~full]])),
                                               pa.array(np.concatenate([s[late], start[~full]]))], names=["doc_id", "start"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
            if held and (last or held[-1].column("key")[-1].as_py() != keys[0]):
                # a key may go on in the next batch, so its rows wait
                ends = int(np.searchsorted(keys != held[-1].column("key")[-1].as_py(), True)) if last else 0
                held.append(batch.slice(0, max(ends, last)))
                yield judged()
                held = []
                batch = batch.slice(max(ends, last))
            if batch.num_rows:
                held.append(batch)
        if held:
            yield judged()
    return run


def _unpack(runs: list[int] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and state (0 repeated, 1 open, 2 open and common) of packed runs."""
    packed = np.array(runs or [], np.int64)
    return packed >> (LENGTH_BITS + 2), (packed >> 2) & LONGEST, packed & 3


def _per_document(rows: DataFrame) -> DataFrame:
    """Repeated runs and runs still open, packed into one array per document."""
    group = Window.partitionBy("settled", "digit")
    same = F.col("content") == F.lag("content").over(group.orderBy("content", "doc_id", "start"))
    mixed = F.min("content").over(group) != F.max("content").over(group)
    return (rows.withColumn("again", F.col("settled") | F.coalesce(same, F.lit(False)))
            .withColumn("open", mixed).withColumn("size", F.count("*").over(group)).where("again or open")
            .groupBy("doc_id").agg(F.collect_list(F.expr(
                f"shiftleft(start, {LENGTH_BITS + 2}) + shiftleft(n, 2) + if(again, 0L, if(size > {COMMON}, 2L, 1L))")).alias("runs")))


def _cut(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, runs, windows in zip(text_bytes(batch.column("text")), batch.column("runs").to_pylist(),
                                           batch.column("windows").to_pylist()):
                kept, position, removed, spans = [], 0, 0, 0
                if runs or windows:
                    start, n, state = _unpack(runs)
                    start = np.concatenate([start[state == 0], np.array(windows or [], np.int64)])
                    n = np.concatenate([n[state == 0], np.ones(len(start) - (state == 0).sum(), np.int64)])
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + n - 1 + length)[order])
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else np.zeros(0, int)
                    for s, e in zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist() if len(new) else []):
                        kept.append(text[position:s])
                        position, removed, spans = e, removed + e - s, spans + 1
                kept.append(text[position:])
                rest = b"".join(kept)
                rows.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest(),
                             rest.decode("utf-8", "ignore") if with_text else None))
            n_bytes, removed, spans, digest, left = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("given_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digest, pa.string()), pa.array(left, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 100, with_text: bool = True) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts earlier.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Earlier means in a document of smaller ``doc_id``, or before it in the same one. Rows that share
    a ``doc_id`` are documents of their own, in no set order, so one copy of a repeated row stays. Texts are
    judged as UTF-8 bytes on the input, not on what is left. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of
    the bytes left and, unless ``with_text`` is false, those bytes as ``text``, without
    characters that lost a part.

    NULL counts as empty. Texts shorter than ``length`` are kept whole, and so are rows without
    ``doc_id``. An empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} bytes or more")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = number_rows(docs.where("doc_id is not null")).select(
        F.col("row").alias("doc_id"), F.col("doc_id").alias("given_id"), "text")
    runs = _per_document(known.mapInArrow(_runs(length), RUN_SCHEMA)).checkpoint()
    unclear = runs.where("exists(runs, r -> r % 4 <> 0)")
    bytes_of_runs = known.join(unclear, "doc_id").mapInArrow(
        _open_runs(length), "key bigint, doc_id bigint, start bigint, n bigint, content binary")
    windows = (bytes_of_runs.repartition("key").sortWithinPartitions("key")
               .mapInArrow(_sort_windows(length), "doc_id bigint, start bigint")
               .groupBy("doc_id").agg(F.collect_list("start").alias("windows")))
    cut, schema = _cut(length, with_text), ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                            "kept_sha256 string, text string")
    none = F.lit(None).cast("array<bigint>")
    unnumbered = docs.where("doc_id is null").withColumns({"given_id": F.col("doc_id"), "runs": none, "windows": none})
    # Cutting comes before the union, so that both joins share one shuffle of the texts.
    return (known.join(runs, "doc_id", "left").join(windows, "doc_id", "left").mapInArrow(cut, schema)
            .unionByName(unnumbered.mapInArrow(cut, schema)))
