"""Main text of web pages, by a graphical model over the tree of their elements.

Every block element is main text or not. How likely follows from its tag, its
class and id words, its length and its share of link text, and from its parent:
what stands in an article mostly belongs to it. Messages run up the tree and
down again (sum-product), which gives every element's exact marginal under the
model. The potentials are learned from labelled pages: a few layouts that come
with the library, and a bounded sample of the given pages that mark their
article themselves.

Null and empty pages have no text. Character references are decoded and white
space inside a block becomes one space. Unclosed and misplaced tags are read as
browsers do, as far as that decides which block a text is in.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from .page_layouts import LAYOUTS

SAMPLE = 300
"""Pages of the table that are learned from, at most."""
LONGEST = 200_000
"""Characters of a page that is learned from, at most, so that the sample has a bounded size."""

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"']++)*+(?=>)|[^>]*+)(?:>|\Z)""", re.S)
"""Comments, declarations and tags. Nothing is read twice: a quote without its end does not hide the
end of its tag, and a tag without an end takes the rest of the page."""
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")
_HIDDEN = {"script", "style", "noscript", "template", "textarea", "select", "title", "svg", "iframe", "object", "button", "option"}
_RAW = {"script", "style", "textarea", "title", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_ENDS_PARAGRAPH = set(
    "address article aside blockquote details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


class Element:
    """A block element; ``parts`` are its own texts, each with its place on the page."""

    __slots__ = ("tag", "names", "parent", "keep", "length", "linked")

    def __init__(self, tag: str, names: list[str], parent: int, keep: bool):
        self.tag, self.names, self.parent, self.keep = tag, names, parent, keep
        self.length = self.linked = 0


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the page's blocks of text with the element each is in."""
    elements = [Element("html", [], -1, False)]
    blocks: list[tuple[int, str]] = []
    # Open tags with their element; an inline tag shares that of its block.
    stack: list[tuple[str, int]] = [("html", 0)]
    text: list[str] = []
    hidden, links, at = 0, 0, 0

    def flush() -> None:
        if text:
            if words := " ".join("".join(text).split()):
                blocks.append((stack[-1][1], words))
            text.clear()

    def pop_to(place: int) -> None:
        nonlocal hidden, links
        flush()
        for tag, _ in stack[place:]:
            hidden -= tag in _HIDDEN
            links -= tag == "a"
        del stack[place:]

    def add(raw: str) -> None:
        if raw and not hidden:
            raw = unescape(raw) if "&" in raw else raw
            own = elements[stack[-1][1]]
            own.length += len(raw)
            own.linked += len(raw) if links else 0
            text.append(raw)

    while found := _MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if place and tag in _INLINE:
                # Closing an inline tag leaves the blocks opened since as they are.
                if stack[place][1] == stack[-1][1]:
                    links -= tag == "a"
                    del stack[place]
            elif place:
                pop_to(place)
            continue
        if tag == "br" or tag == "hr":
            text.append(" ")
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in _INLINE and tag not in _HIDDEN:
            flush()
            if tag in _ENDS_PARAGRAPH and (place := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == "p"), 0)):
                pop_to(place)
            for i in range(len(stack) - 1, 0, -1) if tag in _SAME_ENDS else ():
                if stack[i][0] in _SCOPES[tag]:
                    break
                if stack[i][0] in _SAME_ENDS[tag]:
                    pop_to(i)
                    break
            names = [w for value in _NAMES.findall(found[3]) for w in _WORDS.findall(value.lower())] if found[3] else []
            elements.append(Element(tag, names, stack[-1][1], found[3].endswith("keep")))
            stack.append((tag, len(elements) - 1))
        else:
            stack.append((tag, stack[-1][1]))
            hidden += tag in _HIDDEN
            links += tag == "a"
    add(html[at:])
    flush()
    return elements, blocks


def _features(element: Element, parent: Element | None) -> list[str]:
    out = ["always", f"tag {element.tag}", *(f"name {w}" for w in element.names)]
    if element.length:
        out.append(f"length {min(int(math.log2(element.length)), 9)}")
        out.append(f"links {4 * element.linked // element.length}")
    if parent is not None:
        out.append(f"parent {parent.tag}")
        out.extend(f"within {w}" for w in parent.names)
    return out


class Model(NamedTuple):
    """Log-odds of each feature, and the log-potential of each pair of parent's and child's state."""

    weights: dict[str, float]
    pair: tuple[tuple[float, float], tuple[float, float]]


def marginals(elements: list[Element], model: Model) -> list[float]:
    """The chance of each element to be main text, given the whole tree."""
    own = [sum(model.weights.get(f, 0.0) for f in _features(e, elements[e.parent] if e.parent >= 0 else None)) for e in elements]
    (stay_out, enter), (leave, stay_in) = ((math.exp(x) for x in row) for row in model.pair)
    # Log-odds that children, and then parents, add. A message is what one state of the sender makes of the receiver's.
    up, sent = own[:], [0.0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        odds = math.exp(max(-50.0, min(50.0, up[i])))
        sent[i] = math.log((leave + stay_in * odds) / (stay_out + enter * odds))
        up[elements[i].parent] += sent[i]
    belief = up[:]
    for i in range(1, len(elements)):
        odds = math.exp(max(-50.0, min(50.0, belief[elements[i].parent] - sent[i])))
        belief[i] += math.log((enter + stay_in * odds) / (stay_out + leave * odds))
    return [1 / (1 + math.exp(-max(-50.0, min(50.0, b)))) for b in belief]


def fit(pages: list[tuple[list[Element], list[bool]]], rounds: int = 600) -> Model:
    """Potentials from pages whose elements are labelled: a logistic curve for elements, and how states follow each other."""
    rows = [(_features(e, page[e.parent] if e.parent >= 0 else None), label, labels[e.parent] if e.parent >= 0 else False) for page, labels in pages for e, label in zip(page, labels)]
    names = sorted({f for features, _, _ in rows for f in features})
    column = {f: i for i, f in enumerate(names)}
    index = np.concatenate([[column[f] for f in features] for features, _, _ in rows])
    row = np.repeat(np.arange(len(rows)), [len(features) for features, _, _ in rows])
    label = np.array([y for _, y, _ in rows], float)
    pairs = np.ones((2, 2))
    for _, y, above in rows:
        pairs[int(above), int(y)] += 1
    share = pairs.sum(axis=0) / pairs.sum()
    pair = np.log(pairs / pairs.sum(axis=1, keepdims=True)) - np.log(share)
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.bincount(row, weights[index], len(rows))))
        slope = np.bincount(index, (chance - label)[row], len(names)) / len(rows) + 1e-4 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
    return Model(dict(zip(names, weights.tolist())), tuple(map(tuple, pair.tolist())))


def _layout_pages() -> list[tuple[list[Element], list[bool]]]:
    out = []
    for layout in LAYOUTS:
        for words in (8, 60):
            page, _ = parse(layout.replace("{s}", "some words").replace("{l}", "words " * words))
            out.append((page, [e.keep for e in page]))
    return out


def _marked_page(html: str) -> tuple[list[Element], list[bool]] | None:
    """A page that has one article, labelled by it; parts of the article that are known not to be text are left out."""
    page, _ = parse(html)
    if sum(e.tag == "article" for e in page) != 1:
        return None
    labels: list[bool] = []
    for e in page:
        inside = e.tag == "article" or (e.parent >= 0 and labels[e.parent])
        labels.append(inside and e.tag not in ("nav", "aside", "footer", "form"))
    return (page, labels) if not any(e.names and y for e, y in zip(page, labels)) else None


def train(pages: DataFrame, html: str = "html") -> Model:
    """A model from the library's layouts and a bounded sample of pages that mark their article.

    The sample has the pages with the smallest hashes. Only hashes are sorted; the
    pages themselves are fetched for the chosen ones alone.
    """
    key = F.xxhash64(html)
    usable = pages.where(F.col(html).contains("<article") & (F.length(html) <= LONGEST))
    chosen = [r[0] for r in usable.select(key.alias("key")).distinct().orderBy("key").limit(SAMPLE).collect()]
    marked = usable.where(key.isin(chosen)).select(html).distinct().orderBy(key, html).limit(SAMPLE).collect() if chosen else []
    return balanced([page for r in marked if (page := _marked_page(r[0]))])


def balanced(marked: list[tuple[list[Element], list[bool]]]) -> Model:
    """A model that gives the library's layouts as much weight as the table's pages, which may all look the same."""
    layouts = _layout_pages()
    return fit(layouts * (1 + len(marked) // len(layouts)) + marked)


def main_text(html: str, model: Model) -> str:
    elements, blocks = parse(html)
    chance = marginals(elements, model)
    return " ".join(text for at, text in blocks if chance[at] >= 0.5)


def extract(pages: DataFrame, model: Model, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and ``n_chars`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(page_id).cast("long"), F.col(url).cast("string"), F.col(html).cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def pages_extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = read_table(spark, base_dir, "pages")
    return extract(pages, train(pages))
