"""Results per distinct word, computed once and looked up for every occurrence.

Text is cut into spans (words, for instance) whose results don't depend on each other. The
table keeps results by a 64-bit hash of the span, in sorted arrays, so that a whole slice of
text is looked up in a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from recordgate.llm.hashing import RangeHasher

#: Spans kept by one task; beyond it the half not met for longest is dropped.
TABLE_SPANS = 1_000_000
BUFFER_BYTES = 2 << 20


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + size]``, one after the other."""
    before = np.cumsum(size) - size
    return flat[np.repeat(start - before, size) + np.arange(int(size.sum()))]


def joined_texts(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Neighbouring texts joined by newlines up to some megabytes: first text, end, and bytes."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BUFFER_BYTES:
            yield first, i, b"\n".join(texts[first:i])
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts), b"\n".join(texts[first:])


class SpanTable:
    """``compute`` gives, for a list of spans, their results in one array and the size of each."""

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._compute = compute
        self._hash = np.zeros(0, np.uint64)
        self._start, self._size, self._met = (np.zeros(0, np.int64) for _ in range(3))
        self._flat = np.zeros(0, np.uint32)
        self._round = 0

    def look_up(self, text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Results of the spans of ``text``, in order, and the size of each."""
        if not len(start):
            return self._flat[:0], np.zeros(0, np.int64)
        self._round += 1
        found, first, inverse = np.unique(RangeHasher(np.frombuffer(text, np.uint8))(start, end),
                                          return_index=True, return_inverse=True)
        place = np.searchsorted(self._hash, found)
        known = place < len(self._hash)
        known[known] = self._hash[place[known]] == found[known]
        self._met[place[known]] = self._round
        new = ~known
        if new.any():
            at = first[new]
            self._add(found[new], *self._compute([text[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]))
            place = np.searchsorted(self._hash, found)
        size = self._size[place][inverse]
        result = gather(self._flat, self._start[place][inverse], size)
        if len(self._hash) > TABLE_SPANS:
            self._forget()
        return result, size

    def _add(self, found: np.ndarray, flat: np.ndarray, size: np.ndarray) -> None:
        start = np.cumsum(size) - size + len(self._flat)
        self._flat = np.concatenate([self._flat, flat.astype(np.uint32)])
        hashes = np.concatenate([self._hash, found])
        order = np.argsort(hashes, kind="stable")
        self._hash = hashes[order]
        self._start = np.concatenate([self._start, start])[order]
        self._size = np.concatenate([self._size, size])[order]
        self._met = np.concatenate([self._met, np.full(len(found), self._round)])[order]

    def _forget(self) -> None:
        keep = self._met > np.median(self._met)
        size = self._size[keep]
        self._flat = gather(self._flat, self._start[keep], size)
        self._hash, self._size, self._met = self._hash[keep], size, self._met[keep]
        self._start = np.cumsum(size) - size
