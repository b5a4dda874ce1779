"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive where
their surroundings speak for main text and negative where they speak against
it; tags score negative, the more the less they occur in main text.  One linear
scan finds the contiguous stretch with the greatest sum, which is the article.
All weights are learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts
from clipstats.llm.labelled_pages import PAGES

# Elements whose content is never text.
SILENT = "script|style|noscript|template|textarea|select|svg|iframe|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a following one of the same kind ends.
SELF_CLOSING = frozenset(("p", "li", "tr", "td", "th", "dt", "dd", "option"))
# Elements that a paragraph can't hold, so that they end it.
SECTIONS = frozenset("article aside body div footer form header main nav section table ul ol".split())

# Elements without a meaning of their own; only their class, id and role tell something.
PLAIN = INLINE - {"a", "label"} | {"div", "p", "html", "body"}
# How much the evidence of an element counts for one a telling level further in.
FADING = 0.6
# A block whose words score less is left out, also in the middle of main text.
REJECTED = -0.5
# An element with this evidence, or with main text right in it, holds the article: what is rejected there doesn't end it.
HOLDS = 1.0
# How strongly weights are pulled towards zero when they are learned.
PULL = 0.1
SENTENCE_END = re.compile(r"[.!?…。！？:][\"'»”’)\]]*$")


@dataclass(eq=False)
class Element:
    """An open element, linked to the one around it."""

    name: str
    features: tuple[str, ...]
    around: Element | None
    marks: frozenset = frozenset()
    # The section, or page, that it is or lies in.
    section: Element | None = None
    # What it and the elements around it say for or against main text, once weights are known,
    # and the most that any of them says for it.
    evidence: float = 0.0
    most: float = 0.0


@dataclass
class Block:
    """Text between two block-level tags, the element it stands in and the tags opened since the block before."""

    element: Element | None
    tags: list[str]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def features_of(name: str, attributes: str) -> tuple[str, ...]:
    """An element's name, if it has a meaning, and its classes, id and role.

    Those of the whole page say nothing about a part of it.
    """
    own = () if name in PLAIN else (name,)
    if name in ("html", "body") or not attributes:
        return own
    values = " ".join(next(filter(None, found), "") for found in NAMES.findall(attributes))
    return *own, *(f".{value}" for value in values.lower().split())


class Open:
    """The elements open at one place of a page; each is opened and closed once, however deep they lie."""

    def __init__(self):
        self.stack: list[Element] = []
        self.places = defaultdict(list)

    def last(self, name: str) -> int:
        """The place of the last open element of this name, or of any section; -1 without one."""
        return self.places[name][-1] if self.places[name] else -1

    def close(self, place: int) -> None:
        while len(self.stack) > place:
            name = self.stack.pop().name
            self.places[name].pop()
            if name in SECTIONS:
                self.places["section of any kind"].pop()

    def open(self, element: Element) -> None:
        if element.name in SECTIONS:
            while self.stack and (self.stack[-1].name == "p" or self.stack[-1].name in INLINE):
                self.close(len(self.stack) - 1)
            self.places["section of any kind"].append(len(self.stack))
        elif element.name in SELF_CLOSING and self.last(element.name) > self.last("section of any kind"):
            self.close(self.last(element.name))
        element.around = self.stack[-1] if self.stack else None
        whole = element.name in SECTIONS or element.name == "body"
        element.section = element if whole else element.around and element.around.section
        self.places[element.name].append(len(self.stack))
        self.stack.append(element)


def blocks(page: str | None, weights: Weights | None = None) -> Iterator[Block]:
    """The texts of a page in order.

    A tag cut off by the end of the page counts as a tag; elements left open
    end with the element around them.
    """
    page, opened, at = page or "", Open(), 0
    block, tags = None, []
    for match in [*TOKEN.finditer(page), None]:
        end = match.start() if match else len(page)
        if end > at:
            text = html.unescape(page[at:end])
            if block:
                block.parts.append(text)
            elif not text.isspace():
                block, tags = Block(opened.stack[-1] if opened.stack else None, tags, [text]), []
            if block and opened.places["a"]:
                block.linked += len(text.split())
        if match is None:
            break
        at = match.end()
        name = (match.group(3) or "").lower()
        if not name:
            continue
        if name == "br" and block:
            block.parts.append(" ")
        if name not in INLINE and block:
            yield block
            block = None
        if match.group(2):
            if opened.last(name) >= 0:
                opened.close(opened.last(name))
            continue
        tags.append(name)
        if name not in EMPTY and not match.group(4).endswith("/"):
            marks = frozenset(m for m in ("data-main", "data-not") if m in match.group(4))
            element = Element(name, features_of(name, match.group(4)), None, marks)
            opened.open(element)
            if weights:
                weights.weigh(element)
    if block:
        yield block


def shape(block: Block) -> dict[str, float]:
    """What a block's own text says: whether it ends like a sentence, how long it is and how much of it is links."""
    text = block.text
    words = text.count(" ") + 1
    return {"": 1.0, "sentence": float(bool(SENTENCE_END.search(text))), "length": min(words, 40) / 40, "links": min(block.linked / words, 1.0)}


@dataclass
class Weights:
    features: dict[str, float]
    tags: dict[str, float]

    def weigh(self, element: Element) -> None:
        """Set an element's evidence from its own features and the element around it."""
        known = [self.features[name] for name in element.features if name in self.features]
        around, most = (element.around.evidence, element.around.most) if element.around else (0.0, 0.0)
        element.evidence = sum(known) + FADING * around if known else around
        element.most = max(most, element.evidence)

    def word(self, block: Block) -> float:
        """The score of each of a block's words, from -1 to 1."""
        own = sum(self.features[name] * value for name, value in shape(block).items())
        return max(-1.0, min(1.0, own + (block.element.evidence if block.element else 0.0)))


def labelled(block: Block) -> tuple[dict[str, float], bool]:
    """The features of a labelled block, those of further elements faded, and whether it is main text."""
    found, marks, element, share = Counter(shape(block)), set(), block.element, 1.0
    while element:
        marks |= element.marks
        found.update({name: share for name in element.features})
        share *= FADING if element.features else 1.0
        element = element.around
    return found, "data-main" in marks and "data-not" not in marks


def learn(pages: list[str]) -> Weights:
    """Weights from pages whose main text is marked as in :mod:`labelled_pages`.

    Features are weighed by logistic regression, so that each counts for what
    the others don't explain.  A tag costs a tenth of its odds to stand outside
    main text, and a word at most.
    """
    rows, tags = [], (Counter(), Counter())
    for page in pages:
        for block in blocks(page):
            rows.append(labelled(block))
            tags[rows[-1][1]].update(block.tags)
    names = sorted({name for found, _ in rows for name in found})
    x = np.array([[found.get(name, 0.0) for name in names] for found, _ in rows])
    y = np.array([main for _, main in rows], float)
    weights = np.zeros(len(names))
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + PULL * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + PULL * np.eye(len(names)), slope)
    costs = {name: -min(1.0, 0.1 * (tags[False][name] + 0.5) / (tags[True][name] + 0.5)) for name in {*tags[False], *tags[True]}}
    return Weights(dict(zip(names, weights.tolist())), costs)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the greatest sum; the first of equals, empty if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: Weights) -> str:
    """A page's article: its blocks in order, one a line, with single spaces within."""
    scores, texts = [], []
    for block in blocks(page, weights):
        text, word = block.text, weights.word(block)
        kept = word > REJECTED
        if not kept and block.element and block.element.most >= HOLDS:
            continue
        if word > 0 and block.element and block.element.section:
            # What follows in this section, or page, follows main text.
            block.element.section.most = max(block.element.section.most, HOLDS)
        scores += [sum(weights.tags.get(name, -0.1) for name in block.tags), (text.count(" ") + 1) * word]
        texts += [None, text if kept else None]
    start, end = best_stretch(scores)
    return "\n".join(text for text in texts[start:end] if text)


def extract(pages: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """``page_id, url, text``: the main text of each row's whole ``html``.

    Other columns are ignored.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and readers' comments are left out, also
    within the article, as far as the labelled pages tell them from it.
    Character references are decoded; ``<br>`` and other white space within a
    block become one space.  A null or empty page, or one without main text,
    gives an empty text; every input row gives one row.
    """
    weights = learn(PAGES if examples is None else examples)

    def prepare():
        def apply(rows: dict) -> dict:
            return {"page_id": rows["page_id"], "url": rows["url"], "text": [main_text(page, weights) for page in rows["html"]]}
        return apply

    return map_texts(pages.select("page_id", "url", "html"), prepare, "page_id long, url string, text string", text="html")
