"""Count the tokens of every text as the tokenizers library gives them.

Huge documents are encoded as overlapping chunks with offsets. Two neighbouring chunks are
spliced where both have a boundary between the same pre-split words: the splitter keeps no memory across
such a boundary, so from there on both encodings are those of the whole text. If the overlap
has no common boundary, it is widened.

Other documents are cut where white space follows a word, which is such a boundary in any
text, and each distinct part is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordgate.llm.hashing import text_bytes, text_slices
from recordgate.llm.span_table import BUFFER_BYTES, SpanTable

HUGE_BYTES = 65_536
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_NONE = np.zeros(0, np.int64)


def part_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Cut where an ASCII space follows a character that is no white space.

    After C2 and after three-byte characters from E1 to E3, which include all other white space of
    Unicode, nothing is cut; the parts are longer there.
    """
    b = np.concatenate([np.full(3, 32, np.uint8), np.frombuffer(text, np.uint8)])
    space = (b == 32) | ((b >= 9) & (b <= 13))
    unsure = (b[1:-2] == 0xC2) | ((b[:-3] >= 0xE1) & (b[:-3] <= 0xE3))
    cut = np.flatnonzero(space[3:] & ~space[2:-1] & ~unsure)
    cut = np.unique(np.append(0, cut))
    return cut, np.append(cut[1:], len(text))


class TokenCounter:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._table = SpanTable(self._encoded)

    def _encoded(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [p.decode("utf-8", "replace") for p in parts]
        counts = [len(found) for k in range(0, len(texts), 10_000)
                  for found in self._tokenizer.encode_batch_fast(texts[k : k + 10_000], add_special_tokens=False)]
        return np.array(counts, np.int64), np.ones(len(parts), np.int64)

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of texts of ordinary length."""
        spans = [part_spans(t) if t else (_NONE, _NONE) for t in texts]
        begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
        start, end = (np.concatenate([s[k] + b for s, b in zip(spans, begins.tolist())]) for k in (0, 1))
        counts, _ = self._table.look_up(b"".join(texts), start, end)
        owner = np.repeat(np.arange(len(texts)), [len(s[0]) for s in spans])
        return np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64).tolist()

    def _uncut(self, text: str, at: int) -> int:
        """The place ``at``, or the end of the special string that lies across it.

        The splitter treats white space before a special string otherwise than before a part of one.
        """
        while True:
            ends = [found + len(s) for s in self._special
                    if 0 <= (found := text.find(s, max(at - len(s) + 1, 0), at + len(s) - 1)) < at]
            if not ends:
                return at
            at = max(ends)

    def _boundaries(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places in the text where a pre-split word begins, the tokens before each, and all tokens."""
        start, end = self._uncut(text, start), self._uncut(text, end)
        found = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 - i if w is None else w for i, w in enumerate(found.word_ids)], np.int64)
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
        offsets = np.array([o[0] for o in found.offsets], np.int64)
        return offsets[first] + start, first, len(words)

    def count_huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of a text of any length, from overlapping chunks."""
        total, start, end = 0, 0, chunk
        skipped = 0  # tokens of this chunk that the chunk before it has counted
        left = self._boundaries(text, 0, min(chunk + overlap, len(text)))
        while end + overlap < len(text):
            right = self._boundaries(text, end, min(end + chunk + overlap, len(text)))
            wide = overlap
            while True:
                # The last word of a chunk may go on behind it, so its end is no boundary yet.
                common, i, j = np.intersect1d(left[0][:-1], right[0][1:-1], return_indices=True)
                if len(common) or end + wide >= len(text):
                    break
                wide *= 2
                left = self._boundaries(text, start, min(end + wide, len(text)))
                if wide > chunk:
                    right = self._boundaries(text, end, min(end + chunk + wide, len(text)))
            if not len(common):
                return total + left[2] - skipped
            total += int(left[1][i[0]]) - skipped
            skipped = int(right[1][j[0] + 1])
            left, start, end = right, end, end + chunk
            if wide > chunk:
                end += wide
        if end < len(text) or start:
            left = self._boundaries(text, start, len(text))
        return total + left[2] - skipped


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file; each Python worker builds it once."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Token count of every text, without added special tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a tokenizers file that all executors
    can read. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    NULL and empty texts have no tokens. Special strings in a text count as the library takes
    them. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in text_slices(batches, limit=BUFFER_BYTES):
            texts = text_bytes(batch.column("text"))
            found = np.zeros(len(texts), np.int64)
            huge = np.array([len(t) > HUGE_BYTES for t in texts])
            found[~huge] = tokens.count([t for t, h in zip(texts, huge) if not h])
            found[huge] = [tokens.count_huge(t.decode()) for t, h in zip(texts, huge) if h]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found), pa.array(found > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", n_bytes).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
