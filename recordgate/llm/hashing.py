"""Vectorised hashing of words, shingles and byte ranges inside Arrow tasks.

Hashes are 64 bits wide, depend on the bytes alone and are equal in every process,
so rows made by different executors can be joined on them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from exponent 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SEGMENT_BYTES * 2)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class RangeHasher:
    """Hash of any byte range of a buffer in constant time."""

    def __init__(self, buffer: np.ndarray):
        power, self._inverse = _power_tables(len(buffer))
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_VALUES[buffer] * power[: len(buffer)], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; NULL counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of one slice hold about ``limit`` bytes, or one row."""
    for batch in batches:
        start = total = 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def _space_cuts(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about one segment that end where a word ends."""
    start = 0
    while len(text) - start > SEGMENT_BYTES:
        end = start + SEGMENT_BYTES
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    edge = np.diff(np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the number of words of each text.

    Words are runs of bytes other than space, tab, newline, vertical tab, form feed and
    carriage return.
    """
    found: list[np.ndarray] = []
    counts = np.zeros(len(texts), np.int64)
    pieces: list[bytes] = []
    owners: list[int] = []

    def flush() -> None:
        joined = b"\n".join(pieces)
        start, end = word_spans(joined)
        if len(start):
            found.append(RangeHasher(np.frombuffer(joined, np.uint8))(start, end))
            begins = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
            owner = np.asarray(owners)[np.searchsorted(begins, start, "right") - 1]
            np.add.at(counts, *np.unique(owner, return_counts=True))
        pieces.clear()
        owners.clear()

    size = 0
    for i, text in enumerate(texts):
        for piece in _space_cuts(text):
            pieces.append(piece)
            owners.append(i)
            size += len(piece) + 1
            if size >= SEGMENT_BYTES:
                flush()
                size = 0
    if pieces:
        flush()
    return np.concatenate(found) if found else np.zeros(0, np.uint64), counts


def shingle_sets(texts: Sequence[bytes], width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, counts = word_hashes(texts)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    n = max(len(words) - width + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled += words[k : k + n] * weights[k]
    rolled = mix(rolled)
    out, start = [], 0
    for count in counts.tolist():
        if count >= width:
            out.append(np.unique(rolled[start : start + count - width + 1]))
        elif count:
            total = np.sum(words[start : start + count] * weights[:count], dtype=np.uint64)
            out.append(mix(np.array([total + np.uint64(count)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        start += count
    return out
