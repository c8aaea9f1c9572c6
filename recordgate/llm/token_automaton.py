"""Encode and decode text with a word-level BPE vocabulary by a tokenization automaton.

Texts are split into words as the tokenizer file says. The distinct words of a task form an
automaton with one chain of arcs per word, labelled with bytes at first. Merges act on it as
gadgets, in the order of the vocabulary: a path of two arcs ``a``, ``b`` becomes one arc ``ab``.
When no gadget fits any more, the labels along a word's chain are its tokens. They
are kept in a transition table from word to labels, so that each occurrence of
a word costs one table step. Decoding emits the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordgate.llm.hashing import text_bytes, text_slices, word_spans
from recordgate.llm.span_table import SpanTable, gather, joined_texts

# Letters and numbers up to U+017F, where lower case and composition need no look at neighbours.
_ODD = re.compile("[^\x00-įı-ſ]|<[|]")
_LETTER = "a-zªµºß-öø-ſ"
_NUMBER = "0-9²³¹¼½¾"
_PIECES = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\t-\r \x85\xa0{_LETTER}{_NUMBER}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in shown}
    for n, b in enumerate(b for b in range(256) if b not in symbols):
        symbols[b] = chr(256 + n)
    return [symbols[b] for b in range(256)]


class TokenAutomaton:
    """Table-driven encoder for one vocabulary file; its results equal the tokenizers library's."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model = described["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        if not suffix:
            raise ValueError(f"{path} has no end-of-word suffix")
        self._library = Tokenizer.from_file(path)
        self._special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self.labels: list[bytes] = [b""] * (max([*vocab.values(), *self._special.values()]) + 1)
        for token, i in [*vocab.items(), *self._special.items()]:
            self.labels[i] = token.encode()
        symbols = byte_symbols()
        self._byte_of = {s: b for b, s in enumerate(symbols)}
        self._inner = np.array([vocab[s] for s in symbols], np.int64)
        self._final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 20 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._merged = keys[order], order, pairs[order, 2]
        self._table = SpanTable(self._transitions)

    def _odd_pieces(self, word: str) -> Iterator[str | bytes | int]:
        """Parts of a word with special tokens or characters outside the plain range."""
        for part in self._special_split.split(word):
            if part in self._special:
                yield self._special[part]
            elif _ODD.search(part):
                part = self._library.normalizer.normalize_str(part)
                for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(part):
                    yield bytes(self._byte_of[c] for c in piece)
            else:
                yield from _PIECES.findall(part.lower())

    def _transitions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of space-delimited words, in one array, and the number of each."""
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        odd = {i: list(self._odd_pieces(t)) for i, t in enumerate(texts) if _ODD.search(t)}
        for i in odd:
            texts[i] = ""
        index: dict[str | bytes | int, int] = {"\n": -1}
        plain = np.array([index.setdefault(p, len(index) - 1) for p in _PIECES.findall("\n".join(texts).lower())], np.int64)
        owner = np.cumsum(plain < 0)[plain >= 0]
        strange = [(i, index.setdefault(p, len(index) - 1)) for i, pieces in odd.items() for p in pieces]
        piece = plain[plain >= 0]
        if strange:
            extra = np.array(strange, np.int64)
            owner, piece = np.concatenate([owner, extra[:, 0]]), np.concatenate([piece, extra[:, 1]])
            order = np.argsort(owner, kind="stable")
            owner, piece = owner[order], piece[order]
        distinct = list(index)[1:]
        ids, size = self._compile([p.encode() if isinstance(p, str) else p if isinstance(p, bytes) else b"!" for p in distinct])
        start = np.cumsum(size) - size
        for k, p in enumerate(distinct):
            if isinstance(p, int):
                ids[start[k]] = p
        total = np.bincount(owner, weights=size[piece], minlength=len(words)).astype(np.int64)
        return gather(ids, start[piece], size[piece]), total

    def _compile(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Run the merge gadgets on the chains of ``words``: labels left on them, and how many on each."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        arcs = self._inner[np.frombuffer(b"".join(words), np.uint8)]
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        arcs[ends - 1] = self._final[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        chain = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self._keys)
        while len(arcs):
            key = arcs[:-1] << 20 | arcs[1:]
            place = np.minimum(np.searchsorted(self._keys, key), none - 1)
            fits = (self._keys[place] == key) & (chain[:-1] == chain[1:])
            rank = np.append(np.where(fits, self._rank[place], none), none)
            first = np.flatnonzero(np.append(True, chain[1:] != chain[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(arcs))))
            over = least == none
            if over.any():
                done.append((chain[over], arcs[over]))
            chosen = (rank == least) & ~over
            at = np.flatnonzero(chosen)
            if len(at):  # of overlapping paths the left one merges
                run = np.flatnonzero(np.append(True, np.diff(at) > 1))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
                arcs[at] = self._merged[place[at]]
            keep = ~over
            keep[at + 1] = False
            arcs, chain = arcs[keep], chain[keep]
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for first, end, joined in joined_texts(texts):
            start, stop = word_spans(joined)
            ids, size = self._table.look_up(joined, start, stop)
            begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:end]])
            tokens = np.append(0, np.cumsum(size))[np.searchsorted(start, begins)]
            packed, cuts = ids.astype("<u4").tobytes(), (tokens * 4).tolist()
            out += [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The labels of packed token ids, joined by spaces as the vocabulary's decoder does."""
        return b" ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def automaton(path: str) -> TokenAutomaton:
    """The automaton of a vocabulary file; each Python worker builds it once."""
    return TokenAutomaton(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a tokenizers file that all
    executors can read. Returns ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit
    integers), ``ids_sha256`` and ``decoded_sha256``. NULL and blank texts have no tokens. Special
    strings in a text become their special tokens. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(vocabulary)
        for batch in text_slices(batches):
            ids = coder.encode(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(coder.decode(i)).hexdigest() for i in ids]),
            ], names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary, ids_sha256 string, decoded_sha256 string")
