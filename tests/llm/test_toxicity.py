"""The toxicity model: exact marginals, and accuracy and spans on texts it wasn't fitted on.

The texts and the rude words in them are made up for the tests.
"""

import itertools
import random

import numpy as np
import pytest

from recordgate.llm.toxicity import ToxicityModel, messages

RUDE = ["grobnik", "flarnhead", "zorpface", "flarnling"]
PLAIN = [f"{a}{b}" for a in ("lan", "mor", "ste", "vil", "pra", "dun") for b in ("d", "ning", "ato", "ée", "sk", "wer", "il")]
SCHEMA = "doc_id bigint, text string, lang string, score string, spans string, toxic string"


def made_text(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice(PLAIN) for _ in range(rng.randint(30, 80))]
    for _ in range(4 * toxic):
        words[rng.randrange(len(words))] = rng.choice(RUDE).title()
    return " ".join(words)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(3)
    labels = [(k, k % 4 == 0) for k in range(800)]
    docs = spark.createDataFrame([(k, made_text(rng, toxic), None, "s", "p", "t") for k, toxic in labels], SCHEMA)
    labels = spark.createDataFrame([(k, int(toxic)) for k, toxic in labels] + [(5, None), (None, 1), (9999, 1)], "doc_id bigint, toxic int")
    return ToxicityModel.fit(docs, labels), docs, labels


def test_chances_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(5)
    for sizes in ([1], [2, 5], [3, 1, 6]):
        counts = np.array(sizes)
        features = np.arange(2 * counts.sum(), dtype=np.int32).reshape(-1, 2)
        step = np.array([[1.0, 0.3], [0.6, 4.0]])
        model = ToxicityModel(rng.normal(size=features.size), 0.2, step, (0.0, 1.0))
        found, start = model.chances(features, counts), 0
        for size in sizes:
            says = np.exp(model.weights[features[start : start + size]].sum(axis=1) + model.bias)
            total, toxic = 0.0, np.zeros(size)
            for tags in itertools.product((0, 1), repeat=size):
                weight = np.prod([says[k] if tag else 1.0 for k, tag in enumerate(tags)])
                weight *= np.prod([step[a, b] for a, b in itertools.pairwise(tags)])
                total, toxic = total + weight, toxic + weight * np.array(tags)
            np.testing.assert_allclose(found[start : start + size], toxic / total, rtol=1e-9)
            start += size


def test_messages_of_long_chains_equal_single_steps():
    rng, step = np.random.default_rng(6), np.array([[1.0, 0.01], [0.2, 7.0]])
    odds, first = np.exp(rng.normal(size=1000) * 8), rng.random(1000) < 0.01
    first[0], expected = True, []
    for k in range(1000):
        u = 0 if first[k] else expected[-1] * odds[k - 1]
        expected.append(1.0 if first[k] else (u * step[1, 1] + step[0, 1]) / (u * step[1, 0] + step[0, 0]))
    np.testing.assert_allclose(messages(odds, first, step), expected, rtol=1e-9)


def test_new_texts_are_told_apart_and_their_rude_words_found(spark, fitted):
    rng = random.Random(4)
    rows = [(k, made_text(rng, k % 3 == 0), None, "s", "p", "t") for k in range(300)]
    found = fitted[0].score(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 300
    right, hits, spans, words = 0, 0, 0, 0
    for row in found:
        text = rows[row.doc_id][1]
        right += (row.score >= 0.5) == (row.doc_id % 3 == 0)
        marked = " ".join(text[s.start : s.end] for s in row.spans).split()
        rude = [w for w in text.split() if w.lower() in RUDE]
        words, spans, hits = words + len(rude), spans + len(marked), hits + sum(w in rude for w in marked)
    assert right >= 297 and hits >= 0.97 * words and hits >= 0.97 * spans


def test_odd_rows_get_a_score(spark, fitted):
    long = " ".join(PLAIN) * 8000 + " grobnik zorpface flarnhead grobnik"
    rows = [(1, None), (2, ""), (3, " 12 .. "), (4, long), (None, "grobnik"), (5, "x" * 3_000_000), (5, "x" * 3_000_000)]
    docs = spark.createDataFrame([(k, t, None, "s", "p", "t") for k, t in rows], SCHEMA)
    found = fitted[0].score(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(k) for k, _ in rows)
    by_id = {r.doc_id: r for r in found}
    assert all(0 <= r.score <= 1 for r in found)
    assert by_id[1].score == by_id[2].score == by_id[3].score < 0.5 and by_id[1].spans == []
    assert long[by_id[4].spans[-1].start :].endswith("grobnik")
    assert fitted[0].score(docs.limit(0)).collect() == []


def test_the_fit_does_not_depend_on_partitions_or_repeated_rows(fitted):
    model, docs, labels = fitted
    again = ToxicityModel.fit(docs.union(docs).repartition(7), labels)
    assert np.array_equal(model.weights, again.weights) and model.scale == again.scale


def test_labels_of_one_kind_or_none_give_one_score(spark, fitted):
    _, docs, labels = fitted
    for some in (labels.limit(0), labels.where("toxic = 0")):
        scores = {r.score for r in ToxicityModel.fit(docs, some).score(docs.limit(20)).collect()}
        assert len(scores) == 1 and max(scores) < 0.01
