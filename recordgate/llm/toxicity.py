"""Toxic spans of texts, tagged by a linear-chain conditional random field.

Each token is toxic or not; its word, the word's beginning and the state of the tokens beside it speak for
either. Labels exist for whole documents only, so training tokens are labelled first: a token of a
toxic document is toxic if its word, or the word's beginning, is met after many different words in toxic
documents and hardly in others. Counting the words before it keeps copies of one document from
making all of its words look toxic. Forward-backward messages give each token's chance of being
toxic, and a document is scored by the number of toxic tokens to be expected in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.hashing import RangeHasher, text_bytes, text_slices, word_spans
from recordgate.llm.terms import LETTERS_ONLY, segments

#: Documents of each label that the model is fitted on, about, and the longest text among them.
SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 100_000

_BUCKETS = 1 << 17
_BEGINNING_BYTES = 5
#: Tokens on each side of a toxic one that it is learned with.
_CONTEXT = 6
#: Different words that a word must follow in toxic documents to be taken for toxic.
_LEAST_SEEN = 8
_SLICE_BYTES = 4 << 20


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all tokens (two columns), their first bytes and ends, and the tokens of each text."""
    joined = b" ".join(texts).translate(LETTERS_ONLY)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    found, offset = [], 0
    for part in segments(joined, b" "):
        start, end = word_spans(part)
        hashed = RangeHasher(np.frombuffer(part, np.uint8))
        word, beginning = hashed(start, end), hashed(start, np.minimum(end, start + _BEGINNING_BYTES))
        features = np.stack([word % _BUCKETS, beginning % _BUCKETS + _BUCKETS], axis=1).astype(np.int32)
        found.append((features, start + offset, end + offset))
        offset += len(part)
    features, start, end = (np.concatenate(x) for x in zip(*found))
    owner = np.searchsorted(begins, start, "right") - 1
    return features, start - begins[owner], end - begins[owner], np.bincount(owner, minlength=len(texts))


def _firsts(counts: np.ndarray) -> np.ndarray:
    """Marks the first token of every text."""
    first = np.zeros(int(counts.sum()), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return first


def messages(odds: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Odds of the toxic state that the tokens before each token hand on to it.

    ``odds`` is what each token itself says, ``step[i, j]`` the weight of state j after i, and nothing is handed
    on to a ``first`` token. One step maps odds u to (a u + b) / (c u + d), and such maps can be combined: the chain is
    folded into a square, all rows are combined side by side, then their entries are known and filled in.
    """
    if not len(odds):
        return odds
    width = int(np.sqrt(len(odds))) + 1
    before = np.append(1.0, odds[:-1])
    maps = np.where(first, np.array([[0.0], [1.0], [0.0], [1.0]]),
                    [step[1, 1] * before, np.full(len(odds), step[0, 1]), step[1, 0] * before, np.full(len(odds), step[0, 0])])
    padded = np.zeros((4, -(-len(odds) // width) * width))
    padded[:, : len(odds)] = maps
    padded[3, len(odds):] = 1
    a, b, c, d = padded.reshape(4, -1, width).transpose(0, 2, 1).copy()
    rows = a.shape[1]
    whole = np.stack([np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)])
    for k in range(width):
        p, q, r, s = whole
        whole = np.stack([a[k] * p + b[k] * r, a[k] * q + b[k] * s, c[k] * p + d[k] * r, c[k] * q + d[k] * s])
        whole /= whole.sum(axis=0)
    entry, u = np.empty(rows), 1.0
    for row, (p, q, r, s) in enumerate(whole.T.tolist()):
        entry[row] = u
        u = (p * u + q) / (r * u + s)
    out = np.empty((width, rows))
    for k in range(width):
        entry = out[k] = (a[k] * entry + b[k]) / (c[k] * entry + d[k])
    return out.T.ravel()[: len(odds)]


def _both_ways(odds: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages from the tokens before and from those behind."""
    last = np.append(first[1:], True)[: len(first)]
    return messages(odds, first, step), messages(odds[::-1], last[::-1], step.T)[::-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts whose word or beginning follows many different words there, and hardly any elsewhere."""
    before = np.where(first, 0, np.append(0, features[:-1, 0])).astype(np.uint64)
    found = np.zeros(len(features), bool)
    for column in features.T:
        pair = column.astype(np.uint64) * np.uint64(_BUCKETS) + before
        here, elsewhere = (np.bincount(column[of][np.unique(pair[of], return_index=True)[1]], minlength=2 * _BUCKETS)
                           for of in (toxic, ~toxic))
        ratio = (here + 0.1) / max(toxic.sum(), 1) / ((elsewhere + 0.1) / max((~toxic).sum(), 1))
        found |= ((here >= _LEAST_SEEN) & (ratio > 10))[column]
    return found & toxic


class ToxicityModel:
    """Weights of the field, fitted on a bounded sample of labelled documents."""

    def __init__(self, weights: np.ndarray, bias: float, step: np.ndarray, scale: tuple[float, float]):
        self.weights, self.bias, self.step, self.scale = weights, bias, step, scale

    def chances(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Chance of each token to be toxic."""
        odds = np.exp(np.clip(self.weights[features].sum(axis=1, dtype=np.float64) + self.bias, -30, 30))
        before, behind = _both_ways(odds, _firsts(counts), self.step)
        odds = odds * before * behind
        return odds / (1 + odds)

    def scores(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Chance of each text to be toxic, from the number of toxic tokens to be expected."""
        expected = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=chances, minlength=len(counts))
        return _sigmoid(self.scale[0] + self.scale[1] * np.log(expected + 0.01))

    def _learn(self, features: np.ndarray, first: np.ndarray, state: np.ndarray, rounds: int = 80) -> None:
        """Raise the likelihood of the tokens' states by steps that adapt to each weight."""
        theta = np.zeros(2 * _BUCKETS + 4)  # word and beginning weights, bias, steps 0-1, 1-0 and 1-1
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        inner, states = ~first[1:], state.astype(float)
        was, now = states[:-1][inner], states[1:][inner]
        seen = np.array([((1 - was) * now).sum(), (was * (1 - now)).sum(), (was * now).sum()])
        for turn in range(1, rounds + 1):
            step = np.exp(np.clip([[0, theta[-3]], [theta[-2], theta[-1]]], -10, 10))
            odds = np.exp(np.clip(theta[features].sum(axis=1) + theta[-4], -30, 30))
            before, behind = _both_ways(odds, first, step)
            chance = odds * before * behind
            error = states - chance / (1 + chance)
            left, right = (odds * before)[:-1][inner], (odds * behind)[1:][inner]
            pairs = np.stack([step[0, 1] * right, step[1, 0] * left, step[1, 1] * left * right])
            slope = np.append(np.bincount(features.ravel(), np.repeat(error, 2), 2 * _BUCKETS),
                              [error.sum(), *(seen - (pairs / (1 + pairs.sum(axis=0))).sum(axis=1))]) - 0.05 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta += 0.3 * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-3)
        self.weights, self.bias = theta[:-4].astype(np.float32), float(theta[-4])
        self.step = np.exp(np.clip([[0, theta[-3]], [theta[-2], theta[-1]]], -10, 10))

    def _calibrate(self, expected: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Fit the score to the labels, each weighted by the documents it stands for."""
        x = np.stack([np.ones(len(expected)), np.log(expected + 0.01)])
        at = np.zeros(2)
        for _ in range(25):
            p = _sigmoid(at @ x)
            slope = x @ (weight * (toxic - p)) - 0.01 * at
            at = at + np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 0.01 * np.eye(2), slope)
            at = np.clip(at, -20, 20)
        self.scale = float(at[0]), max(float(at[1]), 0.0)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
        """Fit on about ``per_label`` documents of either label, picked by a hash of ``doc_id``.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). That number bounds what reaches the driver; texts of more than
        100,000 characters are not learned from. With labels of one kind only, or none, every
        text gets the same score: the share of toxic labels.
        """
        known = labels.select("doc_id", "toxic").where("toxic in (0, 1)").distinct()
        totals = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
        share = totals.get(1, 0) / max(sum(totals.values()), 1)
        model = cls(np.zeros(2 * _BUCKETS, np.float32), -20.0, np.ones((2, 2)),
                    (float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))), 0.0))
        if len(totals) < 2:
            return model
        rate = {label: min(1.0, per_label / count) for label, count in totals.items()}
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0]) * 1_000_000
        texts = docs.select("doc_id", "text").where(F.char_length("text") <= SAMPLE_CHARS)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, limit=_SLICE_BYTES):
                features, _, _, counts = tokens(text_bytes(batch.column("text")))
                parts = np.split(features, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([p.tobytes() for p in parts], pa.binary())],
                                                 names=["toxic", "features"])

        sample = texts.join(F.broadcast(known.where(drawn)), "doc_id").select(F.col("toxic").cast("int"), "text")
        # Sorted, so that the model doesn't depend on how the table is split.
        rows = sorted(set(map(tuple, sample.mapInArrow(encode, "toxic int, features binary").collect())))
        toxic = np.array([row[0] == 1 for row in rows], bool)
        if not toxic.any() or toxic.all():
            return model
        counts = np.array([len(row[1]) // 8 for row in rows])
        features, first = np.frombuffer(b"".join(row[1] for row in rows), np.int32).reshape(-1, 2), _firsts(counts)
        state = _telling(features, first, np.repeat(toxic, counts))
        # Learn from the surroundings of toxic tokens and from as many stretches of other texts.
        centres = np.flatnonzero(state)
        others = np.flatnonzero(~np.repeat(toxic, counts))
        centres = np.append(centres, others[:: max(len(others) // max(2 * len(centres), 1000), 1)])
        chosen = np.unique(np.clip(centres[:, None] + np.arange(-_CONTEXT, _CONTEXT + 1), 0, len(features) - 1))
        model._learn(features[chosen], first[chosen] | np.append(True, np.diff(chosen) > 1), state[chosen])
        chances = model.chances(features, counts)
        expected = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=chances, minlength=len(counts))
        model._calibrate(expected, toxic, np.where(toxic, 1 / rate[1], 1 / rate[0]))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` (0 to 1) and the toxic ``spans`` of every text of ``docs``.

        A span is a run of toxic tokens, given by its first character and its end, counted from 0. NULL and empty
        texts have no spans and the score of a text without toxic tokens. Every row is scored, repeated ones too.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, limit=_SLICE_BYTES):
                texts = text_bytes(batch.column("text"))
                features, start, end, counts = tokens(texts)
                chances = self.chances(features, counts)
                toxic, first = chances >= 0.5, _firsts(counts)
                opens = np.flatnonzero(toxic & (first | ~np.append(False, toxic[:-1])))
                closes = np.flatnonzero(toxic & np.append(first[1:] | ~toxic[1:], True)[: len(toxic)])
                owner = np.searchsorted(np.cumsum(counts), opens, "right")
                spans: list[list[dict]] = [[] for _ in texts]
                for text in np.unique(owner):
                    # Characters before each byte: all bytes but those that go on with one.
                    chars = np.append(0, np.cumsum(np.frombuffer(texts[text], np.uint8) & 0xC0 != 0x80))
                    of = owner == text
                    spans[text] = [{"start": a, "end": b} for a, b in
                                   zip(chars[start[opens[of]]].tolist(), chars[end[closes[of]]].tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(self.scores(chances, counts)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "score", "spans"])

        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            run, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>")
