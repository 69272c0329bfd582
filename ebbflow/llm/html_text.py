"""Extract the main text of web pages.

A page becomes a flat list of text blocks. A decision tree keeps or drops each
block by its words and link density, those of the blocks before and after it,
and what its enclosing elements are called. The tree is trained on a small
labelled table of blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.trees import Tree, fit_tree, score

#: Elements that begin and end a block.
BLOCKS = set("address article aside blockquote body caption dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav "
             "ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text nobody reads on the page.
UNSEEN = set("script style title template noscript svg math object iframe textarea select "
             "button datalist canvas audio video".split())
#: Elements, and words in an element's class, id or role, around what isn't the article.
ASIDE = set("nav header footer aside menu dialog".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                  "cookie cookies consent disclaimer footer header menu modal nav navbar navigation "
                  "newsletter notice pagination popup promo promotion related reply share sharing "
                  "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements, and such words, around the article.
ARTICLE = {"article", "main"}
ARTICLE_NAMES = set("article content entry main post story".split())
#: Words of a block that is a paragraph, not a heading or a caption.
PARAGRAPH = 20

#: Labelled blocks of made-up pages, a page on each line: where the block
#: stands (a in an article, b beside it, n neither), its words, how many of them are links, and + if it
#: belongs to the main text.
LABELLED = """
b6/6 b11/0 a9/0+ a120/0+ a80/4+ a1/0+ b12/2
b1/1 b1/1 b1/1 b30/0 a12/0+ a3/0+ a200/10+ a2/0+ a40/0+ b60/0 b9/3
b8/8 a5/0+ b15/3 a60/2+ b120/0 a33/0+ a4/4+ b45/5 b10/1
b40/2 b3/3 a1/0+ b7/0 b25/0
b5/5 a14/0+ a900/30+ b300/0 b200/10 b15/9
b2/2 b2/2 a20/20+ a6/6+ a50/0+ b80/0 b1/0
n1/1 n1/1 n1/1 n8/0+ n90/2+ n45/0+ n110/6+ n12/0+ n70/1+ n4/4 n5/5 n6/1
n12/12 n3/0 n7/0+ n60/0+ n150/3+ n2/2 n2/2 n9/0
n2/2 n3/3 n2/2 n10/0+ n35/1+ n30/0+ n28/2+ n5/5 n14/12 n8/0
n20/18 n6/0+ n300/12+ n15/0+ n220/0+ n16/15 n7/2
n1/1 n4/3 n11/0+ n75/0+ n6/0+ n95/4+ n3/3 n3/3 n3/3
a2/0+ a40/0+ a50/0+
a60/0+
a1/0+
b5/5 b9/0 a7/0+ a35/2+ a12/0+ a4/0+
b3/3 a9/0+ a110/0+ a6/6+
b4/4 b2/0
b50/0
n9/0+ n45/0+ n60/2+
n80/0+
n6/0+ n30/0+ n120/5+ n11/0+
n2/2 n3/3 n7/0+ n70/0+ n25/0+
n3/3 n4/4
n1/1 n90/0+ n1/1
n80/0+ n2/2
b60/0 n1/0
b9/2 n3/0
n2/2 n6/0+ n55/1+ n40/0+ n3/3
"""
_LABEL = re.compile(r"([abn])(\d+)/(\d+)(\+?)")


class _Place(NamedTuple):
    """Where an element stands. Forms and the names of elements are only marks of
    what isn't the article: some wrap the whole page, as in ``has-sidebar``."""

    beside: bool = False
    #: Marks since the nearest article or main element, and up to it.
    marks: int = 0
    outer: int = 0
    inside: bool = False


#: A comment, a tag with its attributes, or another declaration. Each reaches the end
#: of the page if nothing closes it, so no part of a page is read twice.
_MARKUP = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
      (?P<attrs>(?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""", re.VERBOSE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+)))?""")
#: Elements whose content is not markup, with what ends them.
_RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE)
        for tag in ("script", "style", "title", "textarea", "iframe")}


class _Page:
    """Collects ``text, words, link words, place`` of each block."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[str, int, int, _Place]] = []
        self.open: list[tuple[str, _Place]] = []
        self.counts: Counter[str] = Counter()
        self.unseen: str | None = None
        self.parts: list[str] = []
        self.linked, self.link = 0, False
        at = 0
        while found := _MARKUP.search(html, at):
            self.add_text(html[at:found.start()])
            at = found.end()
            if not (tag := (found["tag"] or "").lower()):
                continue
            if found["end"]:
                self.end_tag(tag)
            elif tag not in UNSEEN or not found["attrs"].endswith("/"):
                self.start_tag(tag, found["attrs"])
                if tag in _RAW:
                    close = _RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
        self.add_text(html[at:])
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)),
                                self.open[-1][1] if self.open else _Place()))
        self.parts, self.linked, self.link = [], 0, False

    def start_tag(self, tag: str, written: str) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag in BLOCKS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
                self.counts["p"] -= 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in ("td", "th"):
            self.parts.append(" ")
        self.link = self.link or tag == "a"
        if tag in BLOCKS and tag not in EMPTY:
            attrs = [(k.lower(), unescape(a or b or c)) for k, a, b, c in _ATTRIBUTE.findall(written)]
            names = {w for k, v in attrs if k in ("class", "id", "role")
                     for w in re.split(r"[^a-z]+", v.lower())}
            around = self.open[-1][1] if self.open else _Place()
            hidden = any(k == "hidden" for k, _ in attrs)
            if tag in ("html", "body"):  # their classes describe the whole page
                names = set()
            marks = around.marks + (tag == "form" or bool(names & ASIDE_NAMES))
            article = tag in ARTICLE
            self.counts[tag] += 1
            self.open.append((tag, _Place(
                around.beside or tag in ASIDE or hidden, 0 if article else marks,
                around.outer + marks if article else around.outer,
                around.inside or article or bool(names & ARTICLE_NAMES))))

    def end_tag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.end_block()
            while self.counts[tag]:
                last, _ = self.open.pop()
                self.counts[last] -= 1
                if last == tag:
                    break

    def add_text(self, text: str) -> None:
        if text and not self.unseen:
            self.parts.append(text := unescape(text))
            if self.link:
                self.linked += len(text.split())


def placed(blocks: list[tuple[str, int, int, _Place]]) -> tuple[list[bool], list[bool]]:
    """Whether each block of a page stands beside, and inside, the article.

    The article is in the article or main elements with the fewest marks around
    them that hold a paragraph; those with more are comments or teasers.
    """
    found = [(words < PARAGRAPH, at.outer) for _, words, _, at in blocks
             if at.inside and not at.beside and not at.marks]
    outer = min(found, default=(True, 0))[1]
    return ([at.beside or at.marks > 0 or at.outer > outer for *_, at in blocks],
            [at.inside for *_, at in blocks])


def features(words: np.ndarray, linked: np.ndarray, beside: np.ndarray,
             inside: np.ndarray) -> np.ndarray:
    """Words and link density of each block of a page and of its neighbours,
    and whether it stands beside or inside the article."""
    density = linked / np.maximum(words, 1)
    own = np.stack([words, density], axis=1).astype(float)
    edged = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([own, edged[:-2], edged[2:], beside, inside & ~beside])


@lru_cache(1)
def train(labelled: str = LABELLED) -> Tree:
    """Fit the tree on pages of labelled blocks."""
    rows, labels = [], []
    for line in labelled.split("\n"):
        if found := _LABEL.findall(line):
            place, words, linked, kept = map(np.array, zip(*found))
            rows.append(features(words.astype(int), linked.astype(int), place == "b", place == "a"))
            labels.append(kept == "+")
    return fit_tree(np.concatenate(rows), np.concatenate(labels).astype(float), depth=8, least=1)


def main_text(html: str | None, tree: Tree) -> str:
    """The kept blocks of a page, one on each line."""
    page = _Page(html or "")
    if not page.blocks:
        return ""
    texts, words, linked, _ = zip(*page.blocks)
    kept = score([tree], features(*map(np.array, (words, linked, *placed(page.blocks))))) >= 0.5
    return "\n".join(t for t, k in zip(texts, kept) if k)


def extract(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """``page_id, url, text`` with the main text of every whole page.

    Null and empty pages, and pages without main text, give an empty text. Broken
    markup is read as far as it goes. Rows may repeat or lack an id; other
    columns are ignored.
    """
    tree = tree or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
