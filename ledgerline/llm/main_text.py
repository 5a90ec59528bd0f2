"""Main text of web pages, by a recurrent labeller of their blocks.

A page is a sequence of blocks, the runs of text between block elements.  Every
block is described by its tag path (elements, class names and ids around it),
by its hashed words and by a few measures.  A bidirectional LSTM reads the
sequence both ways, so each block is judged in the light of the whole page, and
the blocks it takes for the article are joined.  It is trained on invented
pages (:mod:`ledgerline.llm.page_layouts`), since crawled pages bear no labels.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.page_layouts import MAIN, labelled_page

# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without content, and those whose content is not shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript svg iframe object canvas audio video".split())
# The end of any heading ends the open one.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that a new one of the same kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements of a path that describe a block: the outermost and the innermost.
OUTER, NEAR = 8, 16

BUCKETS = 1 << 12
EMBEDDED = 16
HIDDEN = 24
MEASURES = 8
TRAINING_PAGES = 1600
EPOCHS = 12
BATCH = 32
RATE = 0.01
HIDE = 0.7
FADE = 0.5
# Pages labelled together, and characters of HTML read at a time.
PAGES = 64
CHARACTERS = 1 << 22

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@lru_cache(1 << 16)
def _marks(tag: str, names: str) -> tuple[int, ...]:
    """Hashes that describe an element: its tag, and its names' words and their beginnings."""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return tuple(crc32(mark.encode()) for mark in (f"<{tag}", *words, *(f"{w[:4]}*" for w in words)))


class BlockReader(HTMLParser):
    """Splits a page into blocks: (text, characters in links, tag path)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, list]] = []
        self.path: list[tuple[str, tuple[int, ...]]] = []
        self.open: Counter = Counter()
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.path if len(self.path) <= OUTER + NEAR else self.path[:OUTER] + self.path[-NEAR:]
            self.blocks.append((text, self.linked, [marks for _, marks in around]))
        self.parts, self.linked = [], 0

    def leave(self) -> None:
        self.open[self.path.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        # An advert's <ins> is a block; a changed word's bears no name.
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if (tag in INLINE and not (tag == "ins" and names)) or tag in VOID - {"hr"}:
            return
        self.end_block()
        if tag == "hr":
            return
        ended = ENDS.get(tag, {"p"})
        while self.path and self.path[-1][0] in ended | {"p"}:
            self.leave()
        self.path.append((tag, _marks(tag, names)))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in HEADINGS and self.path and self.path[-1][0] in HEADINGS:
            tag = self.path[-1][0]
        if not self.open[tag]:
            return
        self.end_block()
        self.links = 0
        while self.open[tag]:
            last = self.path[-1][0]
            self.leave()
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not any(self.open[tag] for tag in UNSEEN):
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def read_blocks(page: str | None) -> list[tuple[str, int, list]]:
    reader = BlockReader()
    reader.feed(page or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def _bags(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All hashes in a row, as buckets, and where each list starts; none is empty."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((h for found in lists for h in found), np.int64, sizes.sum())
    return flat % BUCKETS, np.cumsum(sizes) - sizes


def describe(blocks: list[tuple[str, int, list]]) -> tuple:
    """Path and word hashes of one page's blocks, and their measures."""
    paths, words, measures = [], [], []
    for at, (text, linked, path) in enumerate(blocks):
        # The innermost elements count twice, once by their place.
        own = [h ^ (0x55555555 * (up + 1)) for up, marks in enumerate(reversed(path[-3:])) for h in marks]
        paths.append([0, *own, *(h for marks in path for h in marks)])
        hashes = list(map(crc32, text.lower().encode("utf-8", "surrogatepass").split()))
        words.append([0, *set(hashes)])
        size = len(text)
        measures.append((
            1.0, np.log1p(size) / 5, np.log1p(len(hashes)) / 4, min(1.0, linked / size), text[-1] in ".!?:;…\"”»",
            min(1.0, 20 * text.count(",") / size), at / len(blocks), np.log1p(len(blocks)) / 5,
        ))
    return paths, words, np.array(measures, np.float32).reshape(-1, MEASURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Labeller:
    """Bidirectional LSTM over blocks; ``weights`` maps names to arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, seed: int) -> Labeller:
        draw, inputs = np.random.default_rng(seed), 2 * EMBEDDED + MEASURES
        spread = {"paths": 0.1, "words": 0.0}
        shapes = {"paths": (BUCKETS, EMBEDDED), "words": (BUCKETS, EMBEDDED), "out": (2 * HIDDEN + inputs, 1)}
        for way in ("on", "back"):
            shapes |= {f"{way}_in": (inputs, 4 * HIDDEN), f"{way}_state": (HIDDEN, 4 * HIDDEN)}
        return cls({name: draw.normal(0, spread.get(name, shape[0] ** -0.5), shape).astype(np.float32) for name, shape in shapes.items()})

    def _read(self, way: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block in one direction; steps outside a page stay zero."""
        entered, state_weights = x @ self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps = []
        for t in range(len(x)) if way == "on" else reversed(range(len(x))):
            gates = entered[t] + h @ state_weights
            let_in, keep, out = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            new, before = np.tanh(gates[:, 3 * HIDDEN :]), (h, c)
            c = (keep * c + let_in * new) * there[t]
            shown = np.tanh(c)
            h = states[t] = out * shown * there[t]
            steps.append((t, before, (let_in, keep, out, new, shown)))
        return states, steps

    def _inputs(self, pages: list[tuple]) -> tuple[np.ndarray, np.ndarray, list]:
        """Padded inputs (block, page, feature), which of them exist, and the hashes used."""
        sizes = np.array([len(measures) for *_, measures in pages])
        there = np.arange(sizes.max())[:, None] < sizes
        x, bags = np.zeros((*there.shape, 2 * EMBEDDED + MEASURES), np.float32), []
        block = np.concatenate([np.arange(n) for n in sizes]), np.repeat(np.arange(len(sizes)), sizes)
        for k, name in enumerate(("paths", "words")):
            flat, starts = _bags([found for page in pages for found in page[k]])
            share = 1 / np.diff(np.append(starts, len(flat)))[:, None].astype(np.float32)
            x[*block, k * EMBEDDED : (k + 1) * EMBEDDED] = np.add.reduceat(self.weights[name][flat], starts) * share
            bags.append((name, flat, starts, share))
        x[*block, 2 * EMBEDDED :] = np.concatenate([measures for *_, measures in pages])
        return x, there[..., None].astype(np.float32), [block, bags]

    def probabilities(self, pages: list[tuple]) -> list[np.ndarray]:
        """How likely each block of each page belongs to the main text."""
        x, there, _ = self._inputs(pages)
        read = np.concatenate([self._read("on", x, there)[0], self._read("back", x, there)[0], x], 2)
        likely = _sigmoid(read @ self.weights["out"])[..., 0]
        return [likely[: len(measures), i] for i, (*_, measures) in enumerate(pages)]

    def gradients(self, pages: list[tuple], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks."""
        x, there, (block, bags) = self._inputs(pages)
        ways = {way: self._read(way, x, there) for way in ("on", "back")}
        read = np.concatenate([ways["on"][0], ways["back"][0], x], 2)
        wrong = np.zeros(there.shape, np.float32)
        wrong[*block, 0] = _sigmoid(read @ self.weights["out"])[*block, 0] - np.concatenate(labels)
        wrong /= len(block[0])
        found = {"out": np.einsum("tbf,tbo->fo", read, wrong)}
        to_read = wrong @ self.weights["out"].T
        to_x = to_read[..., 2 * HIDDEN :].copy()
        for k, (way, (_, steps)) in enumerate(ways.items()):
            to_states, state_weights = to_read[..., k * HIDDEN : (k + 1) * HIDDEN], self.weights[f"{way}_state"]
            to_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            in_state, dh, dc = np.zeros_like(state_weights), 0.0, 0.0
            for t, (h, c), (let_in, keep, out, new, shown) in reversed(steps):
                dh = (dh + to_states[t]) * there[t]
                dc = (dc + dh * out * (1 - shown**2)) * there[t]
                gates = (dc * new * let_in * (1 - let_in), dc * c * keep * (1 - keep), dh * shown * out * (1 - out), dc * let_in * (1 - new**2))
                to_gates[t] = np.concatenate(gates, 1)
                in_state += h.T @ to_gates[t]
                dh, dc = to_gates[t] @ state_weights.T, dc * keep
            found |= {f"{way}_in": np.einsum("tbf,tbg->fg", x, to_gates), f"{way}_state": in_state}
            to_x += to_gates @ self.weights[f"{way}_in"].T
        for k, (name, flat, starts, share) in enumerate(bags):
            each = to_x[*block, k * EMBEDDED : (k + 1) * EMBEDDED] * share
            found[name] = np.zeros_like(self.weights[name])
            np.add.at(found[name], flat, np.repeat(each, np.diff(np.append(starts, len(flat))), 0))
        return found


def labelled_blocks(seed: int) -> tuple[tuple, np.ndarray]:
    """An invented page's described blocks, and which of them are main text."""
    blocks = read_blocks(labelled_page(seed))
    labels = np.array([text[0] == MAIN for text, *_ in blocks], np.float32)
    return describe([(text.replace(MAIN, "") or "-", *rest) for text, *rest in blocks]), labels


@lru_cache(1)
def train_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 1) -> Labeller:
    """Train on ``pages`` invented pages by Adam, and average the later weights.

    The same settings give the same labeller.
    """
    model, draw = Labeller.new(seed), np.random.default_rng(seed)
    known = [labelled_blocks(i) for i in range(pages)]
    first = {name: np.zeros_like(w) for name, w in model.weights.items()}
    second = {name: np.zeros_like(w) for name, w in model.weights.items()}
    sizes = np.array([len(labels) for _, labels in known])
    steps = epochs * -(-pages // BATCH)
    step, mean, averaged = 0, {name: np.zeros_like(w) for name, w in model.weights.items()}, 0
    for _ in range(epochs):
        # Pages of like length train together, in an order drawn anew.
        order = np.argsort(sizes * draw.uniform(0.8, 1.2, pages))
        for start in draw.permutation(range(0, pages, BATCH)):
            held = [known[i] for i in order[start : start + BATCH]]
            # Most pages hide their words, so that layout comes first.
            held = [((paths, words if draw.random() > HIDE else [[0]] * len(words), measures), labels) for (paths, words, measures), labels in held]
            rate, step = RATE * (1 - step / steps), step + 1
            for name, slope in model.gradients([page for page, _ in held], [labels for _, labels in held]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                model.weights[name] -= rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            # Only words that keep telling something keep their weight.
            model.weights["words"] *= 1 - FADE * rate
            if step > steps // 2:
                averaged += 1
                for name, total in mean.items():
                    total += (model.weights[name] - total) / averaged
    return Labeller(mean)


def main_texts(model: Labeller, pages: Iterable[str | None]) -> Iterator[str]:
    """The main text of each page: blocks joined by an empty line, '' if there are none."""
    blocks = [read_blocks(page) for page in pages]
    texts = [""] * len(blocks)
    # Pages of like length are read together, so little is padded.
    order = sorted((i for i, found in enumerate(blocks) if found), key=lambda i: len(blocks[i]))
    for start in range(0, len(order), PAGES):
        held = order[start : start + PAGES]
        for i, likely in zip(held, model.probabilities([describe(blocks[i]) for i in held])):
            texts[i] = "\n\n".join(text for (text, *_), p in zip(blocks[i], likely) if p > 0.5)
    yield from texts


def with_main_text(pages: DataFrame, page: str = "html", key: str = "page_id", model: Labeller | None = None) -> DataFrame:
    """The main text of every page: (``key``, ``url``, ``text``, ``n_chars``).

    Markup, scripts and styles never count as text; character references are
    decoded and white space inside a block becomes one space.  NULL and empty
    pages have an empty text.
    """
    held = pages.sparkSession.sparkContext.broadcast((model or train_labeller()).weights)

    def texts(batches):
        labeller = Labeller(held.value)
        for batch in batches:
            start, size = 0, 0
            for at, html in enumerate(batch.column(2)):
                size += len(html.as_py() or "")
                if size > CHARACTERS or at + 1 == len(batch):
                    part = batch.slice(start, at + 1 - start)
                    found = pa.array(main_texts(labeller, part.column(2).to_pylist()), pa.string())
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], [key, "url", "text"])
                    start, size = at + 1, 0

    found = pages.select(key, "url", page).mapInArrow(texts, f"{key} {pages.schema[key].dataType.simpleString()}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
