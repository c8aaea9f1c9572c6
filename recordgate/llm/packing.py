"""Pack documents into token sequences of fixed capacity by the sum-of-squares rule.

A document goes where the squared counts of open sequences per residual gap
become smallest. That keeps gaps of many sizes at hand, so later documents find one that
they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.hashing import text_bytes, text_slices
from recordgate.llm.token_automaton import automaton

CAPACITY = 4096
END_OF_DOCUMENT = 1


class SumOfSquaresPacker:
    """Open sequences by residual gap, and the rule that places one more document."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.next_id = capacity, first_id
        self._count = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a document of ``size`` tokens."""
        count, capacity = self._count, self.capacity
        # Change of the sum when gap g becomes g - size; a filled sequence no longer counts.
        change = count[: capacity + 1 - size] - count[size:] + 1
        change[0] = -count[size]
        options = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
        rest = int(options.argmin())
        fits = count[rest + size] > 0
        if fits:
            sequence, gap = self._open[rest + size].pop(), rest + size
            count[gap] -= 1
        else:
            sequence, gap, rest = self.next_id, capacity, capacity - size
            self.next_id += 1
        if rest:
            self._open[rest].append(sequence)
            count[rest] += 1
        return sequence, capacity - gap


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, end it with token 1, and pack the documents into sequences.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a tokenizers file that all executors can
    read. Only documents longer than ``capacity`` are cut, into pieces of that length and a rest.
    Returns per piece ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (packed little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``; the pieces of
    a sequence follow each other without gaps.

    Each task fills sequences of its own, longest documents first within a slice of its rows, so
    nothing is shuffled and a repeated task makes the same sequences again. NULL and blank
    texts are one token long. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(vocabulary)
        packer = SumOfSquaresPacker(capacity, TaskContext.get().partitionId() << 36)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in text_slices(batches):
            pieces = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(text_bytes(batch.column("text")))):
                ids += end
                for k in range(0, len(ids), 4 * capacity):
                    pieces.append((doc_id, k // (4 * capacity), k // 4, ids[k : k + 4 * capacity]))
            pieces.sort(key=lambda p: -len(p[3]))
            placed = [packer.place(len(p[3]) // 4) for p in pieces]
            doc_id, piece, start, ids = zip(*pieces)
            sequence, offset = zip(*placed)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
            ], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
