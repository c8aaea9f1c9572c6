"""Source audits against a plain computation in exact integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from recordgate.llm import source_audit
from recordgate.llm.source_audit import audit_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, count string, kept string"


def made_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["Haus", "élan", "tree", "Ärger", "日本", "x", "lamp", "stone", "river", "gate"]
    rows = [(" ".join(rng.choice(words[: 3 + k % 8]) + rng.choice(["", "7", ",", "\n"]) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "ç", "", None])) for k in range(60)]
    rows += [(None, None, "only-null"), ("  12 ,", "xx", "s1"), ("rare", "xx", "s2"), ("", "en", "empty"), *rows[:4]]
    return [(k, *row, "t", "c", "k") for k, row in enumerate(rows)]


def plain(rows: list[tuple], top: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = [s for at, s in counts if at == lang]
        total = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // size for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(total)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_terms,task_terms,top", [(4096, 500_000, 200), (2, 3, 2)])
def test_values_and_ranks_are_exact(spark, monkeypatch, block_terms, task_terms, top):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_audit, "TASK_TERMS", task_terms)
    rows = made_rows(block_terms)
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, top)


def test_shares_of_very_frequent_terms_are_exact():
    import numpy as np
    counts = np.array([0, 5, 7_999_999_999_999_999])
    expected = [1 + 10**9 * (int(c) + 1) // (8 * 10**15 + 13) for c in counts]
    assert source_audit._shares(counts, 8 * 10**15, 13).tolist() == expected


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
