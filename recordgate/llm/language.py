"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter trigrams, scaled to length one. The vectors
of each language are clustered, and a text takes the language of the centroid with the
highest cosine. A text that is far from all centroids is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.hashing import text_bytes, text_slices

DIMENSIONS = 2048
CENTROIDS = 4
MOST_LANGUAGES = 1000
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Cosine below which a text is too far from every language. Short texts lie further away than
#: long ones, so the limit for a text of ``n`` trigrams is this times ``n / (n + 50)``.
LEAST_COSINE = 0.35

_CHUNK_TEXTS = 128
#: ASCII capitals become small letters, and other ASCII characters a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed trigrams, one row per text."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        for start in range(0, len(text), 1 << 20):
            piece = b" " * (start == 0) + text[start : start + (1 << 20) + 2].translate(_FOLD) + b" "
            b = np.frombuffer(piece, np.uint8).astype(np.uint32)
            gram = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:])
            blank = (b[1:-1] == 32)
            hashed = (gram[~blank] * np.uint32(2654435761)) >> np.uint32(21)
            out[i] += np.bincount(hashed, minlength=DIMENSIONS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = np.minimum(trigram_counts(text_bytes(batch.column("text"))), 65535).astype("<u2")
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())],
                                         names=["lang", "counts"])


def _cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, seeded by rows far from those already chosen."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([x[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c]
                                   for c in range(len(centres))]))
    return centres


class LanguageModel:
    """Centroids per language, fitted on a bounded sample of labelled texts."""

    def __init__(self, languages: list[str], weights: np.ndarray, centres: np.ndarray):
        self.languages, self.weights, self.centres = languages, weights, centres

    @classmethod
    def fit(cls, docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
        """Fit on about ``per_language`` texts of each non-NULL ``lang``, picked by a hash of the text.

        That number and ``MOST_LANGUAGES``, the languages learned at most, bound what reaches the driver. Texts don't
        move before they are drawn. Rows without text or language are left out.
        """
        known = docs.select("lang", "text").where("lang is not null and text is not null")
        totals = known.groupBy("lang").count().withColumnRenamed("lang", "of").orderBy(F.desc("count"), "of").limit(MOST_LANGUAGES)
        drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < per_language * 1_000_000
        sample = known.join(F.broadcast(totals), known.lang == totals.of).where(drawn).select("lang", "text")
        rows = sample.mapInArrow(_counts, "lang string, counts binary").toPandas()
        if not len(rows):
            return cls([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32))
        counts = np.frombuffer(b"".join(rows.counts), "<u2").reshape(len(rows), -1).astype(np.float32)
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
        x = _unit(np.sqrt(counts) * weights)
        names, centres = [], []
        for lang in sorted(set(rows.lang)):
            found = _cluster(x[(rows.lang == lang).to_numpy()], CENTROIDS)
            names += [lang] * len(found)
            centres.append(found)
        return cls(names, weights, np.vstack(centres).astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` (``doc_id``, ``text``) with the language found for every row.

        Returns ``doc_id``, ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1) and ``accepted``.
        NULL texts and texts without a letter are ``und`` with score 0 and not accepted, as is every text
        if the model was fitted on no rows.
        """
        languages, weights, centres = np.array([*self.languages, UNKNOWN], object), self.weights, self.centres

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                texts, lettered = text_bytes(batch.column("text")), batch.column("lettered").to_numpy(zero_copy_only=False)
                best, score, limit = (np.zeros(len(texts), t) for t in (np.int64, np.float64, np.float64))
                for start in range(0, len(texts) if len(centres) else 0, _CHUNK_TEXTS):
                    counts = trigram_counts(texts[start : start + _CHUNK_TEXTS])
                    cosine = _unit(np.sqrt(counts) * weights) @ centres.T
                    part, total = slice(start, start + len(counts)), counts.sum(axis=1)
                    best[part], score[part] = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
                    limit[part] = LEAST_COSINE * total / (total + 50)
                known = lettered.astype(bool) & (len(centres) > 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(languages[np.where(known, best, len(languages) - 1)], pa.string()),
                    pa.array(np.where(known, score, 0.0)), pa.array(known & (score >= limit)),
                ], names=["doc_id", "lang_pred", "score", "accepted"])

        lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered")
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", lettered).mapInArrow(
            run, "doc_id bigint, lang_pred string, score double, accepted boolean")
