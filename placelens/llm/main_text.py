"""The main text of web pages: what a reader came for, without what surrounds it.

Elements that by name, role or class hold something else (menus, adverts, comments, forms) are left out. What
remains is rated block by block in two passes. The first decides by links, length and the share of stop
words; blocks that are too short to tell are left open. The second gives those the label of the nearest decided
block. Inside an article only links count against a block, and its edges count as decided text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements without an end tag.
SINGLE = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the main text.
OTHER = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object option script select style svg template "
    "textarea title".split()
)
#: Words in a class, an id or a role that say the same of any element.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies copyright disclaimer footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: The same for what readers wrote; an article inside such an element is a comment.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or she that the their they this to was were "
    "which who will with you "
    "aber als auch auf aus bei das dem den der des die durch ein eine einer er es für hat ich im ist mit nach nicht noch "
    "oder sich sie sind über um und von war wird wie zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il la le les mais ne nous ou par pas pour plus qui sa se ses son "
    "sont sur un une vous "
    "al como con del el ella era esta fue ha las lo los más muy no para pero por que su sus también una y ya".split()
)
LETTERS = re.compile(r"[^\W\d_]+")
#: Characters below which a block is too short to tell, and from which it is text if it has stop words.
SHORT, LONG = 70, 200
#: Share of stop words in running text, and of linked characters in lists of links.
STOPS, LINKS = 0.3, 0.5


@dataclass
class Block:
    text: str
    #: Share of its characters that are links.
    linked: float
    kind: str
    in_article: bool
    in_main: bool


@dataclass
class _Element:
    name: str
    #: Whether it and what it holds are left out: not at all, by its name, by its class, or as a comment.
    out: str = ""
    in_article: bool = False
    in_main: bool = False


class _Reader(HTMLParser):
    """Collects a page's blocks, without elements that hold something else."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Element] = [_Element("")]
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.kind = ""

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            self.blocks.append(Block(text, min(self.linked / len(text), 1.0), self.kind, here.in_article, here.in_main))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self.kind = tag
        if tag == "br":
            self.parts.append(" ")
        if tag in SINGLE:
            return
        above = self.open[-1]
        if tag == "body":
            above = self.open[0]
        element = _Element(tag, above.out, above.in_article, above.in_main)
        if tag in ("article", "main") and element.out == "class":
            element.out = ""  # a layout's name, such as "with-sidebar", says nothing of the article in it
        if not element.out:
            element.out = self._left_out(tag, attrs, above.in_article)
        if tag == "article":
            element.in_article = True
        elif tag == "main":
            element.in_main = True
        elif tag == "a":
            self.links += 1
        self.open.append(element)

    @staticmethod
    def _left_out(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> str:
        if tag in OTHER or (tag == "header" and not in_article):
            return "name"
        if not attrs or tag in ("html", "body", "main"):
            return ""
        named = set()
        for key, value in attrs:
            if key == "hidden":
                return "name"
            if key in ("class", "id", "role"):
                named.update(LETTERS.findall((value or "").lower()))
        if named & COMMENT_NAMES and not (tag == "article" and not in_article):
            return "comment"
        return "class" if tag != "article" and named & OTHER_NAMES else ""

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self.kind = ""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name == tag:
                self.links -= sum(element.name == "a" for element in self.open[k:])
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def first_pass(block: Block, in_article: bool) -> bool | None:
    """Whether a block is text, as far as it can tell by itself."""
    if block.linked > LINKS:
        return None if in_article and block.kind != "li" else False
    if in_article or len(block.text) < SHORT:
        return None
    found = LETTERS.findall(block.text.lower())
    if sum(word in STOP_WORDS for word in found) < STOPS * len(found) or not found:
        return False
    return True if len(block.text) >= LONG else None


def second_pass(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Labels with those that are open taken from the nearest decided one. Of two equally near ones, a heading
    has that of the following, any other block that of the one before. If nothing is decided, all is text."""
    before, after = ([None] * len(labels) for _ in range(2))
    for found, places in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        last = None
        for k in places:
            last = k if labels[k] is not None else last
            found[k] = last
    kept = []
    for k, heading in enumerate(headings):
        near = [(abs(k - place), (place < k) == heading, labels[place]) for place in (before[k], after[k]) if place is not None]
        kept.append(min(near)[2] if near else True)
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty if it has none."""
    if not html:
        return ""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    area = next((name for name in ("in_article", "in_main") if any(getattr(block, name) for block in reader.blocks)), None)
    labels: list[bool | None] = []
    headings: list[bool] = []
    places = []
    inside = False
    for block in reader.blocks:
        article = area is not None and getattr(block, area)
        if article != inside:
            labels.append(True)  # the edge of the article
            headings.append(False)
            inside = article
        places.append(len(labels))
        labels.append(first_pass(block, article) if article or area is None else False)
        headings.append(block.kind in HEADINGS)
    if inside:
        labels.append(True)
        headings.append(False)
    kept = second_pass(labels, headings)
    return "\n".join(block.text for block, place in zip(reader.blocks, places) if kept[place])


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of the column ``html`` in the new column ``text``.

    Character references are decoded, and white space inside a block is one space. NULL and empty pages have
    an empty text. On a page with articles, or else with a main part, nothing outside them is text.
    """

    @F.pandas_udf("string")
    def read(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(main_text, na_action=None)

    return pages.withColumn(text, read(F.col(html)))
