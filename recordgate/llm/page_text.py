"""Extract the main text of web pages with a recurrent block labeller.

A page becomes a sequence of text blocks. Each block is a vector of its hashed tag path, its hashed
words and a few measures. A bidirectional LSTM reads the sequence and says for every block whether it
belongs to the article, so a block is judged in the context of the whole page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.llm.hashing import text_slices, word_hashes

PATH_SIZE, WORD_SIZE, MEASURES = 512, 32, 6
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 16
#: Blocks that are read at once, if they aren't those of one page.
BATCH_BLOCKS = 16_384
#: Share of each weight that a training step takes away, so that chance words don't count.
DECAY = 0.001

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
#: Elements whose content is no text of the page. Without an end tag they are read like any other.
_UNREAD = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "template", "svg", "select", "object")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """Text blocks in page order: text, the names along its tag path, and its share of link text."""
    blocks: list[tuple[str, tuple[str, ...], float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = position = links = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text.append(html.unescape(raw) if "&" in raw else raw)
            linked += len(text[-1]) if links else 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = "".join(text)
            if content := " ".join(joined.split()):
                blocks.append((content, tuple(n for _, names in stack for n in names), linked / len(joined)))
            text.clear()
        linked = 0

    unclosed: set[str] = set()
    while m := _MARKUP.search(page, position):
        add(page[position : m.start()])
        position = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "svg" and m[4].endswith("/"):
            continue
        if tag in _UNREAD and not m[2] and tag not in unclosed:
            if end := _UNREAD[tag].search(page, position):
                position = end.end()
                continue
            unclosed.add(tag)
        if tag == "a":
            links = max(0, links + (-1 if m[2] else 1))
        if tag == "br":
            text.append(" ")
        if tag in _INLINE or tag == "br":
            continue
        flush()
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag in _CLOSES_ITSELF and stack and stack[-1][0] == tag:
                stack.pop()
            names = [w for found in _NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w]
            stack.append((tag, (tag, *("." + w for w in names))))
    add(page[position:])
    flush()
    return blocks


def block_vectors(blocks: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """One input row per block."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for i, (text, path, linked) in enumerate(blocks):
        for name in path:
            x[i, zlib.crc32(name.encode()) % PATH_SIZE] = 1
        if path:
            x[i, zlib.crc32(b"/" + path[-1].encode()) % PATH_SIZE] = 1
        x[i, -MEASURES:] = (np.log1p(len(text)) / 6, linked, text.count(",") * 20 / (len(text) + 20),
                            text[-1] in ".!?", i / len(blocks), 1)
    words, counts = word_hashes([b[0].lower().encode("utf-8", "replace") for b in blocks])
    place = np.repeat(np.arange(len(blocks)), counts) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
    seen = np.bincount(place, minlength=len(blocks) * WORD_SIZE).reshape(len(blocks), WORD_SIZE)
    x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.sqrt(seen / np.maximum(counts, 1)[:, None])
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over block vectors; its states and the block's own vector give the article probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.15, s).astype(np.float32) for s in (
            (INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (2 * HIDDEN,), (INPUTS,))]

    def _read(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray):
        """States of one direction; ``x`` is time, page, input."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps, gates = [], (x.reshape(-1, INPUTS) @ w).reshape(*x.shape[:2], -1)
        for t in range(len(x)):
            z = gates[t] + h @ u
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, old = h, c
            c = np.where(mask[t], f * old + i * g, old)
            h = np.where(mask[t], o * np.tanh(c), before)
            steps.append((i, f, o, g, old, c, before, h))
        return steps

    def _learn(self, x, mask, u, steps, dh_out):
        """Gradients of one direction's weights, backwards through the sequence."""
        dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        du, dh, dc = np.zeros_like(u), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, old, c, before, _ = steps[t]
            dh = dh + dh_out[t]
            squashed = np.tanh(c)
            through = dc + dh * o * (1 - squashed**2)
            dz = np.hstack([through * g * i * (1 - i), through * old * f * (1 - f), dh * squashed * o * (1 - o),
                            through * i * (1 - g**2)]) * mask[t]
            dz_all[t] = dz
            du += before.T @ dz
            dc = np.where(mask[t], through * f, dc)
            dh = np.where(mask[t], dz @ u.T, dh)
        return x.reshape(-1, INPUTS).T @ dz_all.reshape(-1, 4 * HIDDEN), du

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        mask = np.zeros((*x.shape[:2], 1), bool)
        for k, p in enumerate(pages):
            x[: len(p), k], mask[: len(p), k] = p, True
        return x, mask

    def _states(self, x: np.ndarray, mask: np.ndarray):
        w, u, w2, u2 = self.weights[:4]
        ahead, back = self._read(x, mask, w, u), self._read(x[::-1], mask[::-1], w2, u2)
        return ahead, back, np.concatenate([np.stack([s[-1] for s in ahead]), np.stack([s[-1] for s in back])[::-1]], axis=2)

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Article probability of every block of every page; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        batches: list[list[int]] = [[]]
        for k in np.argsort([len(p) for p in pages], kind="stable").tolist():
            # Every page of a batch takes as much room as its longest, which is this one.
            if len(batches[-1]) == 64 or (len(batches[-1]) + 1) * len(pages[k]) > BATCH_BLOCKS:
                batches.append([])
            if len(pages[k]):
                batches[-1].append(k)
        for some in filter(None, batches):
            x, mask = self._batch([pages[k] for k in some])
            found = _sigmoid(self._states(x, mask)[2] @ self.weights[4] + x @ self.weights[5])
            for column, k in enumerate(some):
                out[k] = found[: len(pages[k]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, rate: float = 0.01) -> BlockLabeller:
        """Train on labelled pages by Adam."""
        rng = np.random.default_rng(11)
        m, v, step = [0.0] * 6, [0.0] * 6, 0
        alike = np.argsort([len(p) for p in pages], kind="stable")  # pages of like length make short batches
        batches = [alike[s : s + 16] for s in range(0, len(alike), 16)]
        for left in range(rounds, 0, -1):
            for some in (batches[k] for k in rng.permutation(len(batches))):
                x, mask = self._batch([pages[k] for k in some])
                y = np.zeros(x.shape[:2], np.float32)
                for column, k in enumerate(some):
                    y[: len(labels[k]), column] = labels[k]
                ahead, back, h = self._states(x, mask)
                error = (_sigmoid(h @ self.weights[4] + x @ self.weights[5]) - y) * mask[:, :, 0] / mask.sum()
                dh = error[:, :, None] * self.weights[4]
                grads = [*self._learn(x, mask, self.weights[1], ahead, dh[:, :, :HIDDEN]),
                         *self._learn(x[::-1], mask[::-1], self.weights[3], back, dh[::-1, :, HIDDEN:]),
                         np.tensordot(error, h, ([0, 1], [0, 1])), np.tensordot(error, x, ([0, 1], [0, 1]))]
                step += 1
                for k, g in enumerate(grads):
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] * (1 - DECAY) - rate * left / rounds * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)
        return self


#: Kinds of blocks around an article: tags they come in, class names, and whether they are links, short texts or sentences.
SURROUNDINGS = {
    "menu": ("nav ul div", "nav menu navbar navigation topnav breadcrumb breadcrumbs", "links"),
    "header": ("header div", "header site masthead banner branding logo top", "short"),
    "footer": ("footer div", "footer copyright bottom legal colophon", "short"),
    "sidebar": ("aside div", "sidebar widget aside related recommended popular trending more", "links"),
    "notice": ("div section p", "cookie consent notice alert gdpr privacy popup modal newsletter subscribe", "sentence"),
    "advert": ("div aside ins", "ad ads advert advertisement sponsored promo sponsor", "sentence"),
    "form": ("form div", "form search login signup subscribe contact", "short"),
    "comments": ("section div ol", "comments comment replies discussion respond reply thread", "sentence"),
    "share": ("div ul", "share social sharing tags follow", "links"),
}
ARTICLES = ("article main div section", "article content post entry story body main text page")


def made_page(rng: np.random.Generator, words: list[str]) -> tuple[str, set[str]]:
    """A made-up page for training, and the texts of its article blocks."""
    kept: set[str] = set()

    def text(low: int, high: int, stop: str = ".") -> str:
        found = [words[k] for k in rng.integers(0, len(words), rng.integers(low, high))]
        return " ".join(found).capitalize() + stop

    def wrap(tags: str, names: str, inside: str, plain: float) -> str:
        tag = rng.choice(tags.split())
        named = "" if rng.random() < plain else f' {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}"'
        return f"<{tag}{named}>{inside}</{tag}>"

    def around(kind: str) -> str:
        tags, names, form = SURROUNDINGS[kind]
        if form == "links":
            inside = "".join(f'<li><a href="#">{text(1, 5, "")}</a></li>' for _ in range(rng.integers(2, 9)))
            inside = f"<ul>{inside}</ul>"
        elif form == "short":
            inside = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<label>{}</label>", "{}"]).format(text(1, 9, "")) for _ in range(rng.integers(1, 4)))
        else:
            inside = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(text(3, 40)) for _ in range(rng.integers(1, 5)))
        semantic = tags.split()[0] not in ("div", "section", "ul")
        if semantic and rng.random() < 0.5:
            return f"<{tags.split()[0]}>{inside}</{tags.split()[0]}>"
        return wrap(tags, names, inside, 0.0)

    parts = []
    if rng.random() < 0.9:
        level = rng.integers(1, 3)
        parts.append(f"<h{level}>{text(2, 14, rng.choice(['', '.']))}</h{level}>")
    for _ in range(rng.choice([2, 5, 10, 20, 40]) if rng.random() < 0.9 else 1):
        form = rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>",
                           "<p><b>{}</b></p>", "<table><tr><td>{}</td></tr></table>", "<p><a href='#'>{}</a></p>", "<div>{}</div>"])
        parts.append(form.format(text(1, 12) if rng.random() < 0.3 else text(8, 120)))
    kept.update(b[0] for b in page_blocks("".join(parts)))
    if rng.random() < 0.3:
        parts.insert(int(rng.integers(1, len(parts) + 1)), around(rng.choice(["advert", "share", "sidebar", "notice"])))
    if rng.random() < 0.2:
        parts.append(around("comments"))
    article = wrap(*ARTICLES, "".join(parts), 0.3)
    before = [around(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [around(k) for k in ("comments", "share", "sidebar", "form", "advert", "notice", "footer") if rng.random() < 0.45]
    inside = "".join([*before, article, *after])
    return "<html><body>" + (f"<div>{inside}</div>" if rng.random() < 0.3 else inside) + "</body></html>", kept


def train_labeller(words: list[str], pages: int = 900, seed: int = 5) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages written with ``words``."""
    rng = np.random.default_rng(seed)
    x, y = [], []
    for _ in range(pages):
        page, kept = made_page(rng, words)
        blocks = page_blocks(page)
        x.append(block_vectors(blocks))
        y.append(np.array([b[0] in kept for b in blocks], np.float32))
    return BlockLabeller().fit(x, y)


def sample_words(pages: DataFrame, rows: int = 50) -> list[str]:
    """Words of at most ``rows`` pages, to write training pages with."""
    found = pages.where("html is not null").select(F.substring("html", 1, 20_000).alias("html")).limit(rows).collect()
    words = sorted({w for r in found for b in page_blocks(r.html) for w in b[0].split()[:400]})
    return words or ["text"]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """The article text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns ``page_id``, ``url``,
    ``text`` and ``n_chars`` (its code points). Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. Without a ``labeller``, one is trained on
    made-up pages with words of at most fifty of the pages.

    NULL and empty pages, and pages without an article, have an empty text. Broken markup is read as far as it
    goes. An empty table gives an empty result.
    """
    model = labeller or train_labeller(sample_words(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 4 << 20):
            blocks = [page_blocks(p or "") for p in batch.column("html").to_pylist()]
            found = model.probabilities([block_vectors(b) for b in blocks])
            texts = [" ".join(b[0] for b, p in zip(page, score) if p > 0.5) for page, score in zip(blocks, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
