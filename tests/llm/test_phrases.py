"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from recordgate.llm import phrases
from recordgate.llm.phrases import mine_phrases

SCHEMA = "doc_id bigint, text string, lang string, source string, phrase string, count string, a string"


def made_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["The", "of", "Été", "sea", "日本", "x'y", "\x1c", "land", "(or)", "rain"]
    fixed = ["the old  grey\tmill by sea", "New York City hall", "Été of land"]
    rows = [(" ".join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ".", "\n", "\v", "?"])
                      for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(50)]
    rows += [(None, "en"), ("", "de"), (" \t. ,", None), ("a " * 3000, "aa"), ("one two three four five six seven", "few"), *rows[:5]]
    return [(k, *row, "s", "p", "c", "a") for k, row in enumerate(rows)]


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        found = []
        for p in frequent:
            inside = any(len(q) > len(p) and 100 * f[q] >= 100 * f[p] and any(q[k : k + len(p)] == p for k in range(len(q)))
                         for q in frequent)
            if not inside:
                score, _, l, r = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("room,container,bits,least,top", [(500_000, 4096, 1 << 27, 6, 2000), (40, 3, 1 << 16, 4, 12)])
def test_phrases_counts_and_ranks(spark, monkeypatch, room, container, bits, least, top):
    monkeypatch.setattr(phrases, "CONTAINER_WINDOWS", container)
    rows = made_rows(room)
    if room == 40:  # a small trie spills and its windows end in the middle of texts
        monkeypatch.setattr(phrases, "_CHUNK_WORDS", 7)
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, least, top)


def test_trie_gives_out_whole_subtrees(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_WINDOWS", 5)
    rng, trie, expected, found = random.Random(1), phrases.PhraseTrie(), Counter(), Counter()
    for _ in range(40):
        windows = [tuple(rng.randint(1, 4) for _ in range(5)) for _ in range(50)]
        expected.update(windows)
        trie.add([w[0] for w in windows], [w[1:] for w in windows])
        for word, box in trie.settle(60):
            found.update({(word, *rest): n for rest, n in box.items()})
    for word, box in trie.settle(0):
        found.update({(word, *rest): n for rest, n in box.items()})
    assert found == expected


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
