"""Main text of web pages by boosted trees over the nodes of the document tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.boosting import BoostedTrees, fit_trees
from fundlake.llm.layouts import MAIN, pages

HIDDEN = frozenset("head title script style noscript template svg iframe object textarea select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav header footer aside form menu dialog".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre td th figcaption".split())
LIST_TAGS = frozenset("ul ol dl li dt dd".split())
# An opening tag ends these elements if they are still open in the same part of the page.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class, id and role that speak for main text, and for other parts of a page.
MAIN_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset("ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie "
                        "disqus footer form header login masthead menu nav navbar navigation newsletter notice popup promo rail "
                        "related replies search share sidebar social sponsored subscribe tags widget".split())
ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
SECTION = re.compile(r"<!(?:--|\[)")  # comments and marked sections
# Marked sections of other kinds, which end at the next ">" like any unknown declaration.
UNKNOWN_SECTION = re.compile(r"<!\[(?!(?:temp|cdata|ignore|include|rcdata|if|else|endif)(?![-_.a-z0-9]))", re.IGNORECASE)
SECTION_END = re.compile(r"--\s*>|\]\s*\]?\s*>")


class PageTree(HTMLParser):
    """Block elements of a page and the text between their borders, in page order.

    Lists hold a value per node; a parent stands before its children.  Inline elements
    belong to the block around them.  Text beside child blocks forms a node of its own.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.words, self.marked = [-1], ["html"], [(0, 0)], [False]
        self.texts: list[tuple[int, str, int]] = []  # node, text, characters in links
        self.open, self.run, self.linked, self.links, self.hidden = [0], [], 0, 0, []
        self.opened = Counter()  # open elements by tag
        html = UNKNOWN_SECTION.sub("<!x", html)
        closed = max((match.end() for match in SECTION_END.finditer(html)), default=0)
        html = html[:closed] + SECTION.sub("", html[closed:])  # what never ends hides nothing
        tags = html.rfind(">") + 1
        self.feed(html[:tags])
        self.close()
        self.handle_data(unescape(html[tags:]))  # no tag can end here
        self._end_run()
        self._part_mixed()

    def _add(self, parent: int, tag: str, words: tuple[int, int], marked: bool) -> int:
        for values, value in zip((self.parent, self.tags, self.words, self.marked), (parent, tag, words, marked), strict=True):
            values.append(value)
        return len(self.tags) - 1

    def _leave(self) -> str:
        """Close the innermost open element; returns its tag."""
        tag = self.tags[self.open.pop()]
        self.opened[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            self.texts.append((self.open[-1], text, self.linked))
        self.run, self.linked = [], 0

    def _part_mixed(self) -> None:
        parents = set(self.parent)
        for i, (node, text, linked) in enumerate(self.texts):
            if node in parents:
                self.texts[i] = (self._add(node, "#text", (0, 0), self.marked[node]), text, linked)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden == ["head"] and tag not in HIDDEN and tag not in VOID:
            self.hidden.clear()  # the head ends where the first element of the body begins
        if tag in HIDDEN and tag not in self.hidden:
            self.hidden.append(tag)
        if self.hidden:
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in VOID:
            self.run.append(" ")
            return
        self._end_run()
        ends = ENDS.get(tag, ())
        while len(self.open) > 1 and ((last := self.tags[self.open[-1]]) == "p" or last in ends):
            self._leave()
        found = [w.lower() for name, value in attrs if value and name in ("class", "id", "role") for w in ATTRIBUTE_WORD.findall(value)]
        words = (sum(w in MAIN_WORDS for w in found), sum(w in OTHER_WORDS for w in found))
        marked = self.marked[self.open[-1]] or any(name == MAIN for name, _ in attrs)
        self.open.append(self._add(self.open[-1], tag, words, marked))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif self.opened[tag]:
            self._end_run()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            self.linked += len(data) if self.links else 0

    def features(self) -> np.ndarray:
        """A row per node: kind of tag, attribute words, context, text and link density, depth and siblings."""
        size = len(self.tags)
        length, linked, below, depth, signal = np.zeros(size), np.zeros(size), np.ones(size), np.zeros(size), np.zeros(size)
        children, place = np.zeros(size), np.zeros(size)
        for node, text, links in self.texts:
            length[node] += len(text)
            linked[node] += links
        for node in range(1, size):
            parent = self.parent[node]
            depth[node] = depth[parent] + 1
            place[node] = children[parent]
            children[parent] += 1
            tag, (main, other) = self.tags[node], self.words[node]
            signal[node] = -1 if other or tag in OTHER_TAGS else 1 if main or tag in MAIN_TAGS else signal[parent]
        for node in range(size - 1, 0, -1):
            parent = self.parent[node]
            length[parent] += length[node]
            linked[parent] += linked[node]
            below[parent] += below[node]
        parents = np.maximum(self.parent, 0)
        kinds = [[tag in kind for kind in (MAIN_TAGS, OTHER_TAGS, TEXT_TAGS, LIST_TAGS)] for tag in self.tags]
        return np.column_stack([np.array(kinds, float), np.array(self.words, float), signal, signal[parents], np.log1p(length),
                                linked / np.maximum(length, 1), np.log1p(length / below), depth, np.log1p(children),
                                np.log1p(children[parents]), place / np.maximum(children[parents], 1),
                                length / np.maximum(length[parents], 1)])

    def main_text(self, log_odds: np.ndarray) -> str:
        """Blocks of the best consistent choice of nodes, joined by blank lines.

        A node may only be chosen with all its ancestors.  From the leaves up, each subtree is
        worth its own log odds and those of the children worth choosing; from the root down,
        nodes of positive worth under chosen parents are taken.
        """
        worth = log_odds.tolist()
        for node in range(len(worth) - 1, 0, -1):
            if worth[node] > 0:
                worth[self.parent[node]] += worth[node]
        chosen = [worth[0] > 0]
        for node in range(1, len(worth)):
            chosen.append(worth[node] > 0 and chosen[self.parent[node]])
        return "\n\n".join(text for node, text, _ in self.texts if chosen[node])


def fit(training_pages: int = 400, seed: int = 3) -> BoostedTrees:
    """Fit the trees on labelled pages; a node's class is whether it holds any main text."""
    rows, classes = [], []
    for html in pages(training_pages, seed):
        tree = PageTree(html)
        holds = np.zeros(len(tree.tags))
        for node, *_ in tree.texts:
            holds[node] = tree.marked[node]
        for node in range(len(holds) - 1, 0, -1):
            holds[tree.parent[node]] = max(holds[tree.parent[node]], holds[node])
        rows.append(tree.features())
        classes.append(holds)
    return fit_trees(np.concatenate(rows), np.concatenate(classes))


@cache
def default_trees() -> BoostedTrees:
    return fit()


def extract(html: str | None, trees: BoostedTrees) -> str:
    """Main text of one page."""
    tree = PageTree(html or "")
    return tree.main_text(trees.log_odds(tree.features())) if tree.texts else ""


def _extractor(trees: BoostedTrees) -> Callable:
    def extract_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # one pass of the trees for many pages
                part = batch.slice(at, 64)
                found = [PageTree(html.as_py() or "") for html in part.column(2)]
                features = [tree.features() for tree in found]
                odds = np.split(trees.log_odds(np.concatenate(features)), np.cumsum(list(map(len, features)))[:-1])
                texts = [tree.main_text(own) for tree, own in zip(found, odds, strict=True)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])
    return extract_all


def extract_main_text(web_pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """Main text of every whole page, without menus, headers, sidebars, notices, adverts, forms and comments.

    Returns one row per row of ``web_pages`` (page_id, url, html): page_id, url, text (blocks
    in page order with a blank line between, white space inside a block as one space) and
    n_chars.  Null and empty pages, and pages without main text, give an empty text; broken
    markup is read as far as it goes.  Other columns are not read.
    """
    found = web_pages.select("page_id", "url", "html").mapInArrow(
        _extractor(trees or default_trees()), "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
