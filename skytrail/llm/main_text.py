"""Extracts the main text of web pages.

A page is read into its elements. Boosted trees judge each from its text density, the words of its
attributes, its depth and its place among its siblings. An element is kept only if all those around
it are: the choice with the largest sum of log-odds under that rule is found from the leaves up.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrail.llm import boosting, sample_pages

#: Made-up pages for training.
PAGES = 800

#: Comments, tags and declarations; only a quote right after an equals sign opens a quoted value.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>|<[!?/][^>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that lie within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no markup, with the end tag that each reaches to.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}
#: Elements whose text isn't read; those that can't hold their like end where another one starts.
HIDDEN = frozenset("button iframe noscript select svg template".split())
ALONE = HIDDEN - {"svg", "template"}
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main menu nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
#: A new one of these ends an open one.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that a closing tag inside them doesn't reach beyond.
BARRIER = frozenset("table td th ul ol article section aside main nav header footer form div body html".split())


@dataclass
class Page:
    """A page's elements in order, each with its parent's number, and its blocks of text."""

    tags: list[str]
    parents: list[int]
    names: list[tuple[str, ...]]
    labels: list[bool]
    blocks: list[tuple[int, str]]
    link_chars: list[int]


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> tuple[str, ...]:
    values = ((m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes))
    return tuple(w for v in values for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", v).lower()))


def _markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """All markup as (start, end, slash of an end tag, tag, attributes); raw elements are one piece."""
    at = drawing = 0
    while m := MARKUP.search(html, at):
        at, slash, tag, attributes = m.end(), m[1] or "", (m[2] or "").lower(), m[3] or ""
        closed = attributes.endswith("/")
        if tag == "svg" and not closed:
            drawing = max(drawing + (-1 if slash else 1), 0)
        elif tag in RAW and not slash and not (drawing and closed):
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        yield m.start(), at, slash, tag, attributes


def _hidden_ends(markup: list[tuple[int, int, str, str, str]]) -> dict[int, int]:
    """Where each hidden element ends, both as places in ``markup``.

    One without an end tag reaches to the next block or to the end of the element around it.
    """
    ends: dict[int, int] = {}
    stack: list[int] = []
    blocks: list[int] = []
    opened: dict[str, int] = defaultdict(int)

    def close(at: int) -> str:
        start = stack.pop()
        tag = markup[start][3]
        opened[tag] -= 1
        if tag in HIDDEN:
            k = bisect(blocks, start)
            ends[start] = at if markup[at : at + 1] and markup[at][2:4] == ("/", tag) else blocks[k] if k < len(blocks) else at
        return tag

    for k, (_, _, slash, tag, attributes) in enumerate(markup):
        if not tag or tag in VOID or tag in RAW:
            continue
        if tag in BLOCKS:
            blocks.append(k)
        if (slash or tag in ALONE) and opened[tag]:
            while close(k) != tag:
                pass
        if not slash and not (tag == "svg" and attributes.endswith("/")):
            stack.append(k)
            opened[tag] += 1
    while stack:
        close(len(markup))
    return ends


def parse(html: str) -> Page:
    """Reads a page, however broken its markup is."""
    page = Page(["html"], [-1], [()], [True], [], [0])
    stack, parts, at, link = [0], [], 0, 0

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                page.blocks.append((stack[-1], text))
            parts.clear()

    def take(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if link:
                page.link_chars[stack[-1]] += len(text)

    markup = list(_markup(html))
    hidden_ends, resume = _hidden_ends(markup), -1
    for place, (start, end, slash, tag, attributes) in enumerate(markup):
        if place > resume:
            take(html[at:start])
        at = end
        if not tag or place < resume:
            continue
        if tag in RAW or tag in HIDDEN:
            parts.append(" ")
            resume = hidden_ends.get(place, resume)
            continue
        if tag == "a":
            link = 0 if slash else 1
        if tag in INLINE:
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
            continue
        flush()
        if tag in ("html", "body") and slash:
            continue
        if slash:
            for k in range(len(stack) - 1, 0, -1):
                if page.tags[stack[k]] == tag:
                    del stack[k:]
                    break
                if page.tags[stack[k]] in BARRIER and tag not in BARRIER:
                    break
            continue
        for k in range(len(stack) - 1, 0, -1):
            if page.tags[stack[k]] in CLOSES.get(tag, {"p"} if tag not in CLOSES else ()):
                del stack[k:]
                break
            if page.tags[stack[k]] in BARRIER:
                break
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.names.append(_names(attributes) if attributes else ())
        page.labels.append("data-main" in attributes)
        page.link_chars.append(0)
        stack.append(len(page.tags) - 1)
    if resume < len(markup):
        take(html[at:])
    flush()
    return page


def measure(page: Page, odds: dict[str, float]) -> np.ndarray:
    """A row of features for each element; ``odds`` tells how main the elements of a name are."""
    n = len(page.tags)
    chars, ends, elements, links = [0] * n, [0] * n, [1] * n, list(page.link_chars)
    for k, text in page.blocks:
        chars[k] += len(text)
        ends[k] += text.count(". ") + text.endswith(".")
    own = list(chars)
    children = [0] * n
    for k in range(n - 1, 0, -1):
        p = page.parents[k]
        for values in (chars, ends, elements, links):
            values[p] += values[k]
        children[p] += 1
    depth, named, above, place = [0] * n, [0.0] * n, [0.0] * n, [0] * n
    seen = [0] * n
    for k in range(n):
        p = page.parents[k]
        named[k] = odds.get("<" + page.tags[k], 0.0) + min((odds.get(w, 0.0) for w in page.names[k]), default=0.0)
        if k:
            depth[k], above[k], place[k] = depth[p] + 1, min(above[p], named[p]), seen[p]
            seen[p] += 1
    up = [max(p, 0) for p in page.parents]
    whole = max(chars[0], 1)
    return np.array(
        [
            (named[k], above[k], chars[k], own[k], links[k] / (chars[k] + 1), chars[k] / elements[k], ends[k] / (chars[k] + 20), depth[k],
             children[up[k]], place[k], chars[k] / (chars[up[k]] + 1), chars[k] / whole, children[k])
            for k in range(n)
        ],
        float,
    )


def choose(page: Page, scores: np.ndarray) -> list[bool]:
    """Keeps the elements of largest total score, none of them inside one that isn't kept."""
    value = scores.tolist()
    for k in range(len(value) - 1, 0, -1):
        if value[k] > 0:
            value[page.parents[k]] += value[k]
    kept = [True] * len(value)
    for k in range(1, len(value)):
        kept[k] = kept[page.parents[k]] and value[k] > 0 and page.tags[k] != "head"
    return kept


@dataclass
class Extractor:
    odds: dict[str, float]
    trees: boosting.Trees

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page; its blocks are joined by one space."""
        parsed = [parse(html) for html in pages]
        rows = [measure(p, self.odds) for p in parsed]
        scores = self.trees.log_odds(np.concatenate(rows)) if rows else np.zeros(0)
        out, at = [], 0
        for page, own in zip(parsed, rows):
            kept = choose(page, scores[at : at + len(own)])
            at += len(own)
            out.append(" ".join(text for k, text in page.blocks if kept[k]))
        return out


@lru_cache(maxsize=1)
def train(pages: int = PAGES, seed: int = 3) -> Extractor:
    """Trains on made-up pages whose elements are labelled."""
    rng = random.Random(seed)
    parsed = [parse(sample_pages.make_page(rng)) for _ in range(pages)]
    counts: dict[str, list[float]] = defaultdict(lambda: [2.0, 2.0])
    for page in parsed:
        for tag, names, label in zip(page.tags, page.names, page.labels):
            for name in {"<" + tag, *names}:
                counts[name][label] += 1
    odds = {name: float(np.log(yes / no)) for name, (no, yes) in counts.items()}
    x = np.concatenate([measure(p, odds) for p in parsed])
    return Extractor(odds, boosting.train(x, np.concatenate([p.labels for p in parsed]).astype(float)))


def extract(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one. Returns per row: page_id, url, text and n_chars (code points). A null or empty
    page, or one without main text, has an empty text; repeated rows are treated alike.
    """
    extractor = extractor or train()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = extractor.texts([x.as_py() or "" for x in part.column("html")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
