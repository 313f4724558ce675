"""Main text of web pages by a recurrent labeller over all blocks of a page.

A page becomes the sequence of its text blocks, each with the path of tags and
class names above it and its words, both hashed. A bidirectional LSTM reads
the whole sequence and labels every block as main text or as something else.
The network is small and trained here, in numpy, on layouts made up by
``layout_blocks``; the same seed always gives the same weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import SPACED, find_words, text_chunks
from quayside.sources.tables import read_table

PATH_BINS, WORD_BINS, HIDDEN = 256, 32, 16
STEP_BLOCKS = 20_000  # blocks of pages that go through the network together, padding included

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split())
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text for readers.
HIDDEN_TAGS = frozenset("script style template noscript textarea select button svg iframe object".split())
# Open elements that a new one of the same group ends.
CLOSED_BY = {**{t: {"p"} for t in BLOCK_TAGS}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# Elements that such an implied end can't leave.
SCOPES = frozenset("html body table ul ol dl div article section main aside nav header footer form blockquote".split())

# Names by which layouts mark main text, and everything else.
MAIN_NAMES = "content post entry story article body text main prose".split()
OTHER_NAMES = ("nav menu sidebar footer header comment comments reply ad ads advert sponsor promo banner cookie notice consent "
               "newsletter subscribe share social related breadcrumb login search widget copyright toolbar pagination").split()


# Comments, scripts and styles with all they hold, declarations, and tags. What breaks off reaches to the page's end; a tag
# whose quotes don't match ends at the next ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"""
                    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]  #: tag, class and id names from the page's root down
    text: str
    links: float           #: share of the text that stands in links


class _Blocks:
    """The open elements of a page while its markup is read, and the blocks found so far."""

    def __init__(self) -> None:
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[Block] = []
        self.text: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = self.hidden = self.anchors = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append(Block(self.path, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def begin(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            ended = CLOSED_BY.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name in ended:
                    self.close(i)
                    if name == "p":
                        continue
                elif name in SCOPES:
                    break
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        names = [n.lower() for value in NAMES.findall(attributes) for n in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)] if attributes else ()
        self.open.append((tag, (tag, *names)))
        self.hidden += tag in HIDDEN_TAGS
        self.anchors += tag == "a"

    def close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.anchors -= tag == "a"
        del self.open[at:]

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close(i)
                break
            if tag not in BLOCK_TAGS and self.open[i][0] in SCOPES:
                break

    def add(self, data: str) -> None:
        if self.hidden:
            return
        if not self.text:
            self.path = tuple(dict.fromkeys(n for tag, names in self.open if tag in BLOCK_TAGS for n in names))
        self.text.append(data)
        self.linked += len(data) if self.anchors else 0


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space joined."""
    html = html or ""
    page, at = _Blocks(), 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            page.add(unescape(html[at:mark.start()]))
        at = mark.end()
        if mark[2]:
            tag = mark[2].lower()
            page.end(tag) if mark[1] else page.begin(tag, mark[3])
    page.add(unescape(html[at:]))
    page.flush()
    return page.found


@lru_cache(maxsize=100_000)
def _bin(name: str, bins: int) -> int:
    return crc32(name.encode("utf-8", "replace")) % bins


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: its path, its words, its length and how much of it is links."""
    rows = np.zeros((len(blocks), PATH_BINS + WORD_BINS + 2), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, block in zip(rows, blocks):
        if block.path not in paths:
            paths[block.path] = [_bin(name, PATH_BINS) for name in block.path]
        row[paths[block.path]] = 1
    words = find_words(pa.array([block.text for block in blocks], pa.string()), SPACED)
    bins = words.row * WORD_BINS + (words.key % np.uint64(WORD_BINS)).astype(np.int64)
    counts = np.bincount(bins, minlength=len(blocks) * WORD_BINS).reshape(len(blocks), WORD_BINS)
    rows[:, PATH_BINS:-2] = counts / np.maximum(words.counts, 1)[:, None]
    rows[:, -2] = np.log1p(words.counts) / 5
    rows[:, -1] = [block.links for block in blocks]
    return rows


def layout_blocks(random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A made-up page layout as labelled blocks: regions of main text among menus, notices, comments and adverts."""
    pick = lambda options: options[random.integers(len(options))]
    say = lambda low, high: " ".join([f"w{n}" for n in random.integers(0, 5000, random.integers(low, high)).tolist()])
    blocks, labels = [], []

    def region(path: tuple[str, ...], main: bool, count: int, low: int, high: int, links: float) -> None:
        for _ in range(count):
            tag = pick(["p", "p", "p", "h1", "h2", "li", "td", "blockquote", "pre"] if main else ["p", "li", "div", "span", "h3", "td"])
            inner = () if random.random() < 0.2 else ("ul", "li") if tag == "li" else (tag,)
            blocks.append(Block(tuple(dict.fromkeys(path + inner)), say(low, high), links * random.random()))
            labels.append(main)

    def other(base: tuple[str, ...]) -> None:
        marks = (pick(OTHER_NAMES),) + ((pick(OTHER_NAMES),) if random.random() < 0.3 else ())
        tag = pick(["div", "section", "ul", "nav", "aside", "footer", "header", "form"])
        plain = tag in ("nav", "aside", "footer", "header", "form") and random.random() < 0.6
        region(base + ((tag,) if plain else (tag, *marks)), False, int(random.integers(1, 9)),
               1, int(pick([3, 8, 60])), float(pick([0, 1])))

    root = ("html", "body")
    region(("html", "head", "title"), False, 1, 2, 12, 0)
    for _ in range(random.integers(0, 4)):
        other(root)
    tag = pick(["article", "article", "main", "div", "section"])
    names = (pick(MAIN_NAMES),) if tag in ("div", "section") or random.random() < 0.3 else ()
    wrap = (pick(["div", "main", "section"]),) if random.random() < 0.4 else ()
    for _ in range(random.integers(1, 4)):
        region(root + wrap + (tag, *names), True, int(random.integers(1, 12)), 1, int(pick([6, 40, 120])), float(pick([0, 0, 1])))
        if random.random() < 0.35:
            other(root + wrap + (tag, *names))
    for _ in range(random.integers(0, 5)):
        other(root + (wrap if random.random() < 0.3 else ()))
    return blocks, np.array(labels, np.float32)


class Labeller(NamedTuple):
    """Weights of the network: input, recurrent and bias of each direction, then the output's."""

    forward: tuple[np.ndarray, np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray, np.ndarray]
    out: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(cell: tuple[np.ndarray, ...], x: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction over ``x`` (steps, pages, features); padding leaves a state as it is."""
    gates = x @ cell[0] + cell[2]
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    c = h
    states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)):
        a = gates[t] + h @ cell[1]
        i, f, o = (_sigmoid(a[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(a[:, 3 * HIDDEN:])
        there = inside[t][:, None]
        now = np.where(there, f * c + i * g, c)
        if keep is not None:
            keep.append((i, f, o, g, c, h, np.tanh(now), there))
        h, c = np.where(there, o * np.tanh(now), h), now
        states[t] = h
    return states


def _learn(cell: tuple[np.ndarray, ...], x: np.ndarray, keep: list, slope: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction's weights from the gradient of its states."""
    gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    recurrent = np.zeros_like(cell[1])
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, h, tanh_c, there = keep[t]
        dh = dh + slope[t]
        inner = np.where(there, dc + dh * o * (1 - tanh_c ** 2), 0)
        gates[t] = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                   np.where(there, dh * tanh_c * o * (1 - o), 0), inner * i * (1 - g ** 2)], axis=1)
        recurrent += h.T @ gates[t]
        dh, dc = np.where(there, gates[t] @ cell[1].T, dh), np.where(there, inner * f, dc)
    flat = gates.reshape(-1, 4 * HIDDEN)
    return [x.reshape(len(flat), -1).T @ flat, recurrent, flat.sum(0)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    inside = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
        inside[:len(page), k] = True
    return x, inside


@lru_cache(maxsize=4)
def train_labeller(seed: int = 1, steps: int = 300, pages: int = 16) -> Labeller:
    """Fit the network on made-up layouts, ``pages`` of them a step."""
    random = np.random.default_rng(seed)
    size = PATH_BINS + WORD_BINS + 2
    start = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = [w for _ in range(2) for w in (start(size, 4 * HIDDEN), start(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32))]
    weights.append(start(2 * HIDDEN + 1, 1)[:, 0])
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        made = [layout_blocks(random) for _ in range(pages)]
        x, inside = _padded([block_features(blocks) for blocks, _ in made])
        wanted = _padded([labels[:, None] for _, labels in made])[0][:, :, 0]
        kept: tuple[list, list] = ([], [])
        ahead = _read(tuple(weights[:3]), x, inside, kept[0])
        back = _read(tuple(weights[3:6]), x[::-1], inside[::-1], kept[1])[::-1]
        states = np.concatenate([ahead, back, np.ones((*inside.shape, 1), np.float32)], axis=2)
        error = np.where(inside, _sigmoid(states @ weights[6]) - wanted, 0) / inside.sum()
        slope = error[:, :, None] * weights[6]
        slopes = [*_learn(tuple(weights[:3]), x, kept[0], slope[:, :, :HIDDEN]),
                  *_learn(tuple(weights[3:6]), x[::-1], kept[1], slope[::-1, :, HIDDEN:-1]),
                  np.einsum("tp,tph->h", error, states)]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, slopes, mean, spread):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Labeller(tuple(weights[:3]), tuple(weights[3:6]), weights[6])


def label_blocks(model: Labeller, pages: list[list[Block]]) -> list[np.ndarray]:
    """For every block of every page, whether it is main text."""
    labels = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        longest = len(pages[order[-1]])
        some = order[-max(1, STEP_BLOCKS // longest):]
        del order[-len(some):]
        features = block_features([block for k in some for block in pages[k]])
        x, inside = _padded(np.split(features, np.cumsum([len(pages[k]) for k in some])[:-1]))
        odds = (_read(model.forward, x, inside) @ model.out[:HIDDEN]
                + _read(model.backward, x[::-1], inside[::-1])[::-1] @ model.out[HIDDEN:-1] + model.out[-1])
        for i, k in enumerate(some):
            labels[k] = odds[:len(pages[k]), i] > 0
    return labels


def _extract(model: Labeller):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "html"):
            pages = [page_blocks(html) for html in batch["html"].to_pylist()]
            texts = ["\n\n".join(block.text for block, main in zip(page, labels) if main)
                     for page, labels in zip(pages, label_blocks(model, pages))]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])
    return of_partition


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Blocks of main text are joined by an empty line, in page order. A null or
    empty html gives an empty text; markup that breaks off is read as far as
    it goes.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extract(train_labeller()), "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, tables_dir, "pages"))
