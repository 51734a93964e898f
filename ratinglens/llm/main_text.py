"""The main text of web pages.

A page is cut into flat blocks of text at its block elements. Each block has a
few figures: its words, the share of them in links, the same of the blocks
before and after it, and whether the page's markup puts it into the article or
beside it. A decision tree, grown from a small labelled table of blocks, tells
which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column

from ratinglens.llm.word_arrays import for_each_text

#: Elements within a line of text. All others start a new block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose content is no text of the page.
NO_TEXT = "iframe|noscript|script|style|svg|template|textarea|title"

#: Elements, roles, and words of a class or id that name the article.
MAIN_NAMES = set("article content entry main post story".split())

#: The same for what stands beside an article.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs button comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search select share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())

#: The same for what may also hold the whole page or article, so that an article within counts.
AROUND_NAMES = set("form header masthead".split())

#: Words that tell the look of a page, not the role of an element, if they stand before one of the names.
LOOKS = set("has no with without".split())

#: Where the markup puts a block: beside the article, nowhere in particular, or into it.
BESIDE, AROUND, ANYWHERE, INSIDE = range(4)

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({NO_TEXT})(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ["place", "words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after"]


class Block(NamedTuple):
    """A stretch of text between block elements: its words, how many of them are links, and its place."""

    text: str
    words: int
    linked: int
    place: int


@lru_cache(4096)
def _place(name: str, attributes: str, outer: int) -> int:
    """Where an element's text belongs, by its own names and the place of what surrounds it."""
    if outer == BESIDE or name in ("html", "body"):
        return outer
    names = [name]
    if attributes:
        if _HIDDEN.search(attributes):
            return BESIDE
        for value in _NAMES.findall(attributes):
            words = [word.lower() for word in _WORD.findall("".join(value))]
            names += [word for before, word in zip(["", *words], words) if before not in LOOKS]
    if not ASIDE_NAMES.isdisjoint(names):
        return BESIDE
    if not MAIN_NAMES.isdisjoint(names):
        return INSIDE
    if "form" in names or outer != INSIDE and not AROUND_NAMES.isdisjoint(names):
        return AROUND
    return outer


def text_blocks(page: str) -> Iterator[Block]:
    """The blocks of a page with a word in them, in order. References are decoded, runs of white space are one space."""
    pieces: list[str] = []
    linked: list[str] = []
    opened: list[tuple[str, int]] = []
    place, in_link, at = ANYWHERE, False, 0

    def block() -> Iterator[Block]:
        words = "".join(pieces).split()
        if words:
            yield Block(" ".join(words), len(words), min(len(words), len("".join(linked).split())), place)
        pieces.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text = html.unescape(page[at : token.start()])
            pieces.append(text)
            if in_link:
                linked.append(text)
        at = token.end()
        if token[3] is None:
            continue
        name, ends = token[3].lower(), token[2] == "/"
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not ends
            linked.append(" ")
        if name in INLINE:
            continue
        yield from block()
        if ends:
            if any(name == other for other, _ in opened):
                while opened.pop()[0] != name:
                    pass
        elif name not in VOID and not token[4].endswith("/"):
            if opened and (opened[-1][0] == "p" or opened[-1][0] == name and name in ("li", "dt", "dd")):
                opened.pop()  # these end where the next one begins
            opened.append((name, _place(name, token[4], opened[-1][1] if opened else ANYWHERE)))
        place = opened[-1][1] if opened else ANYWHERE
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    yield from block()


def features(page: np.ndarray, place: np.ndarray, words: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One row of `FEATURES` per block, given the blocks of several pages in order.

    On a page whose markup names an article, all text outside it stands beside it.
    """
    named = np.zeros(page.max(initial=-1) + 1, bool)
    named[page[place == INSIDE]] = True
    place = np.where(named[page] & (place != INSIDE), BESIDE, place)
    share = linked / np.maximum(words, 1)
    edge = np.concatenate([[True], page[1:] != page[:-1], [True]])
    before = lambda values: np.where(edge[:-1], 0, np.roll(values, 1))
    after = lambda values: np.where(edge[1:], 0, np.roll(values, -1))
    return np.column_stack([place, words, share, before(words), before(share), after(words), after(share)]).astype(float)


class Tree(NamedTuple):
    """A decision tree: rows up to `limit` in `feature` go to `low`, others to `high`. Leaves have an answer."""

    answer: bool
    feature: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def answers(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        found = np.empty(len(rows), bool)
        found[low], found[~low] = self.low.answers(rows[low]), self.high.answers(rows[~low])
        return found


def grow(rows: np.ndarray, wanted: np.ndarray, depth: int = 6) -> Tree:
    """The tree whose every split leaves the least Gini impurity; the first such feature and limit count."""
    share = wanted.mean()
    best = (share * (1 - share) * len(rows) - 1e-9, None)
    for feature in range(rows.shape[1] if depth else 0):
        order = np.argsort(rows[:, feature], kind="stable")
        values, hits = rows[order, feature], np.cumsum(wanted[order])
        cut = np.flatnonzero(values[1:] > values[:-1])
        low, high = cut + 1, len(rows) - cut - 1
        impurity = hits[cut] * (1 - hits[cut] / low) + (hits[-1] - hits[cut]) * (1 - (hits[-1] - hits[cut]) / high)
        if len(cut) and impurity.min() < best[0]:
            at = cut[impurity.argmin()]
            best = (impurity.min(), (feature, (values[at] + values[at + 1]) / 2))
    if best[1] is None:
        return Tree(bool(share > 0.5))
    feature, limit = best[1]
    low = rows[:, feature] <= limit
    return Tree(bool(share > 0.5), feature, limit, grow(rows[low], wanted[low], depth - 1), grow(rows[~low], wanted[~low], depth - 1))


@cache
def article_tree() -> Tree:
    """The tree grown from the labelled blocks beside this module."""
    with resources.files("ratinglens.llm").joinpath("labelled_blocks.csv").open("rb") as file:
        table = pa.csv.read_csv(file)
    columns = {name: table[name].to_numpy() for name in table.column_names}
    place = np.array([["beside", "around", "anywhere", "inside"].index(name) for name in columns["place"]])
    return grow(features(columns["page"], place, columns["words"], columns["linked"]), columns["article"] == 1)


def main_text(pages: Column | str) -> Column:
    """The text of the article of each page, blocks joined by one space.

    Character references are decoded and white space is one space. A page that
    is null, empty or without an article has an empty text. Broken markup is
    read to the end: unclosed elements go on, a tag without its end is left out.
    """
    tree = article_tree()

    def extract(pages: pa.Array) -> pa.Array:
        blocks = [(number, block) for number, page in enumerate(pages.to_pylist()) for block in text_blocks(page or "")]
        texts: list[list[str]] = [[] for _ in range(len(pages))]
        if blocks:
            number = np.array([number for number, _ in blocks])
            place, words, linked = np.array([(b.place, b.words, b.linked) for _, b in blocks]).T
            for at in np.flatnonzero(tree.answers(features(number, place, words, linked))):
                texts[blocks[at][0]].append(blocks[at][1].text)
        return pa.array([" ".join(text) for text in texts], pa.string())

    return for_each_text(extract, "string")(pages)
