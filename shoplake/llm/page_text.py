"""The main text of web pages, by boosted trees over the features of DOM nodes.

Each block element gets log-odds of being on the way to main text, from its own marks,
those of the elements around it, its subtree's density of text and links, its depth and
its siblings. Decoding then picks the likeliest set of elements in which no element is
main text inside one that is not: an advert within an article can go alone, but nothing
inside a dropped element comes back.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from shoplake.llm.boosting import BoostedTrees
from shoplake.llm.markup import HIDDEN, tags
from shoplake.llm.page_layouts import made_up_page
from shoplake.llm.rows import with_text_column

#: Elements that flow within a block's text; all others make a block of their own.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMES = ["article", "main", "section", "div", "p", "ul", "li", "nav", "header", "footer", "aside", "form", "table", "body", "html", "head"]
#: Parts of class, id and role values, and element names, that tell parts of a page apart.
MARKS = ["article", "main", "content", "post", "entry", "story", "body", "text", "nav", "menu", "header", "masthead", "breadcrumb",
         "foot", "side", "widget", "related", "ad", "ads", "advert", "sponsor", "promo", "banner", "cookie", "consent", "notice", "alert",
         "comment", "share", "newsletter", "signup", "form", "login", "search", "aside"]
_SHORT = {"ad", "ads", "nav"}
#: Pages are handled together up to this many bytes; a longer one alone.
_SLICE_BYTES = 4_000_000


@dataclass
class Element:
    name: str
    parent: int
    depth: int
    marks: np.ndarray
    above: np.ndarray
    place: int = 0
    children: int = 0
    answer: bool | None = None
    runs: list[int] = field(default_factory=list)


def _marks(name: str, attributes: str) -> np.ndarray:
    values = re.findall(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", attributes, re.I)
    words = {name, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(values)).lower())}
    return np.array([m in words if m in _SHORT else any(w.startswith(m) for w in words) for m in MARKS], np.float32)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """Block elements in page order, and runs of text: element, raw text and how many
    characters of it are in links. A run ends where a block starts or ends, and so does
    the label of a button without an end tag, which is no text."""
    none = np.zeros(len(MARKS), np.float32)
    elements, runs = [Element("", -1, 0, none, none)], []
    at, last, link, label, linked, parts = 0, 0, False, False, 0, []

    def close() -> None:
        nonlocal linked, parts
        if any(not p.isspace() for p in parts):
            elements[at].runs.append(len(runs))
            runs.append((at, "".join(parts), linked))
        linked, parts = 0, []

    for start, end, name, ends, attributes in tags(page):
        text = page[last:start]
        last = end
        if text and not label:
            parts.append(text)
            linked += len(text) * link
        if not name or name in HIDDEN:
            continue
        if name == "a":
            link = not ends
        if name == "br":
            parts.append("\n")
        if name in INLINE or name == "br":
            continue
        close()
        link = False
        label = name == "button" and not ends
        if name == "button":
            continue
        if ends:
            up = at
            while up > 0 and elements[up].name != name:
                up = elements[up].parent
            at = elements[up].parent if up > 0 else at
            continue
        if elements[at].name == "p" or elements[at].name == name in ("li", "td", "tr", "option", "dt", "dd"):
            at = elements[at].parent
        if name in VOID:
            continue
        above = elements[at]
        answer = re.search(r'data-main="([01])"', attributes)
        elements.append(Element(name, at, above.depth + 1, _marks(name, attributes), np.maximum(above.above, above.marks),
                                above.children, answer=answer[1] == "1" if answer else above.answer))
        above.children += 1
        at = len(elements) - 1
    if page[last:] and not label:
        parts.append(page[last:])
        linked += len(page[last:]) * link
    close()
    return elements, runs


def features(elements: list[Element], runs: list[tuple[int, str, int]]) -> np.ndarray:
    """A row per element. Sums over subtrees run from the last element to the first."""
    sums = np.zeros((len(elements), 5), np.float32)
    for at, text, linked in runs:
        sums[at] += (len(text), linked, text.count(" ") + 1, text.count(",") + text.count("."), 1)
    below = np.concatenate([sums, np.ones((len(elements), 1), np.float32)], axis=1)
    for i in range(len(elements) - 1, 0, -1):
        below[elements[i].parent] += below[i]
    whole = below[0]
    rows = []
    for i, e in enumerate(elements):
        chars, links, words, stops, _, tags = below[i]
        brothers = elements[e.parent].children if i else 1
        rows.append([np.log1p(chars), links / max(1, chars), words / tags, stops / max(1, words), chars / max(1, whole[0]), np.log1p(tags),
                     e.depth, e.place / max(1, brothers), brothers, np.log1p(sums[i][0]), below[max(0, e.parent)][0] / max(1, whole[0]),
                     *[e.name == n for n in NAMES]])
    return np.concatenate([np.array(rows, np.float32), np.array([e.marks for e in elements]), np.array([e.above for e in elements])], axis=1)


def train_extractor(pages: int = 400) -> BoostedTrees:
    """Trees fitted on ``pages`` made-up pages. An element counts as main text if it holds
    any or lies within it."""
    rows, truth = [], []
    for seed in range(pages):
        elements, runs = parse(made_up_page(seed))
        main = np.array([bool(e.answer) for e in elements])
        for i in range(len(elements) - 1, 0, -1):
            main[elements[i].parent] |= main[i] and elements[elements[i].parent].answer is None
        rows.append(features(elements, runs))
        truth.append(main)
    return BoostedTrees(rounds=100).fit(np.concatenate(rows), np.concatenate(truth).astype(float))


def decode(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which every chosen one's parent is chosen."""
    gain = log_odds.astype(float).copy()
    for i in range(len(parents) - 1, 0, -1):
        gain[parents[i]] += max(0.0, gain[i])
    chosen = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        chosen[i] = chosen[parents[i]] and gain[i] > 0
    return chosen


def extract_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in ``name``, replacing an older column of that name.

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by one space in page order. A NULL, empty or text-free page gives
    an empty text; an empty table gives an empty result. Pages count whole, in time proportional to
    their length, also where their markup is broken. Repeated rows are each returned.
    """
    def texts_of(sources: list[bytes | None]) -> list[str]:
        parsed = [parse((s or b"").decode("utf-8", "replace")) for s in sources]
        odds = model.log_odds(np.concatenate([features(*p) for p in parsed])) if parsed else np.empty(0)
        texts, first = [], 0
        for elements, runs in parsed:
            chosen = decode([e.parent for e in elements], odds[first:first + len(elements)])
            first += len(elements)
            blocks = (" ".join(html.unescape(text).split()) for at, text, _ in runs if chosen[at])
            texts.append(" ".join(b for b in blocks if b))
        return texts

    def compute(sources: list[bytes | None]) -> pa.Array:
        texts, todo, size = [], [], 0
        for source in sources:  # the elements of a few pages at a time are held in memory
            todo.append(source)
            size += len(source or b"")
            if size > _SLICE_BYTES:
                texts += texts_of(todo)
                todo, size = [], 0
        return pa.array(texts + texts_of(todo), pa.string())

    return with_text_column(pages, html_col, name, StringType(), compute)
