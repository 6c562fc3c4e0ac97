"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a row of text blocks. A small linear classifier scores each block by the
elements around it, its links, length and punctuation. The scores become capacities: towards
the source for content, towards the sink for boilerplate. Edges between neighbouring blocks and
between blocks of one parent make it dear to label them differently. The maximum flow then gives
the cheapest labelling of the whole page, in which clear blocks decide about doubtful ones near them.
"""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.sources.tables import read_table

# Elements whose text is never shown as text.
UNSEEN = {
    "script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "audio", "video", "annotation",
    "annotation-xml", "mphantom",
}
# Elements that can stand in head; any other one ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "label", "datalist"}
CONTENT = {"article", "main"}
FORMULA = {
    "annotation", "annotation-xml", "maction", "math", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom",
    "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder",
    "munderover", "semantics",
}
INLINE = FORMULA | {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply", "respond"}
BOILERPLATE_NAMES = COMMENT_NAMES | {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story", "text"}
# Words that a compound name has before the word for what the element is, as in site-header, and after it, as in search-form.
PLACES = {
    "article", "blog", "bottom", "entry", "global", "google", "left", "main", "mobile", "page", "post", "primary", "right", "secondary",
    "site", "story", "text", "top", "user",
}
PARTS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "inner", "item", "items", "left",
    "links", "list", "posts", "right", "section", "slot", "stories", "top", "unit", "wrap", "wrapper",
}

NEIGHBOURS = 0.5
SIBLINGS = 0.5

# Evidence of elements that are boilerplate or content, and of names that say content. Comments can
# hold articles of their own, so they weigh more than any article in them.
NOT_CONTENT, IS_CONTENT, NAMED_CONTENT, COMMENTS = -8.0, 8.0, 4.0, -60.0
# What unmarked text gains on a page where nothing is marked as content.
PLAIN = 1.0

_NAME = re.compile(r"[A-Za-z]+")
_ENDS = (".", "!", "?", "…", ":", ";", '"', "”", "»")


def main_text(html: Column) -> Column:
    """The main text of each page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in page order. A null or empty page, or one without content, gives an empty text.
    """
    return F.arrow_udf(lambda pages: pa.array([extract(page) for page in pages.to_pylist()], pa.string()), "string")(html)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page, with its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extract(page: str | None) -> str:
    if not page:
        return ""
    reader = _Blocks()
    reader.feed(page)
    reader.close()
    reader.end_block()
    gain = 0.0 if reader.marked else PLAIN
    kept = content_blocks([b[1] + gain for b in reader.blocks], [b[2] for b in reader.blocks])
    return " ".join(block[0] for block, keep in zip(reader.blocks, kept) if keep)


def content_blocks(scores: list[float], parents: list[int]) -> list[bool]:
    """Which blocks the minimum cut leaves on the side of the content."""
    near: list[dict[int, float]] = [{} for _ in scores]
    last: dict[int, int] = {}
    for k, parent in enumerate(parents):
        for other, weight in ((k - 1, NEIGHBOURS), (last.get(parent, -1), SIBLINGS)):
            if other >= 0:
                near[k][other] = near[other][k] = near[k].get(other, 0.0) + weight
        last[parent] = k
    # A block whose score outweighs all its edges keeps its side in every minimum cut.
    sure = [abs(score) > sum(edges.values()) for score, edges in zip(scores, near)]
    if all(sure):
        return [score > 0 for score in scores]
    supply = [score if not fixed else 0.0 for score, fixed in zip(scores, sure)]
    for k, fixed in enumerate(sure):
        if fixed:
            for other, weight in near[k].items():
                supply[other] += weight if scores[k] > 0 else -weight
                near[other].pop(k)
            near[k] = {}
    _push_flow(supply, near)
    side, reached = [score > 0 and fixed for score, fixed in zip(scores, sure)], deque()
    for k, left in enumerate(supply):
        if not sure[k] and left > 1e-9:
            side[k] = True
            reached.append(k)
    while reached:
        k = reached.popleft()
        for other, room in near[k].items():
            if room > 1e-9 and not side[other] and not sure[other]:
                side[other] = True
                reached.append(other)
    return side


def _push_flow(supply: list[float], room: list[dict[int, float]]) -> None:
    """Send as much as possible from blocks with supply to blocks with demand, by shortest paths first."""
    while True:
        came = {k: k for k, left in enumerate(supply) if left > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            k = queue.popleft()
            for other, free in room[k].items():
                if free > 1e-9 and other not in came:
                    came[other] = k
                    if supply[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            return
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        amount = min(supply[path[-1]], -supply[end], *(room[b][a] for a, b in zip(path, path[1:])))
        supply[path[-1]] -= amount
        supply[end] += amount
        for a, b in zip(path, path[1:]):
            room[b][a] -= amount
            room[a][b] = room[a].get(b, 0.0) + amount


class _Blocks(HTMLParser):
    """Collects text blocks as (text, score, parent)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int]] = []
        self.stack: list[tuple[str, float, bool, int]] = [("", 0.0, False, 0)]  # tag, evidence, unseen, number
        self.texts: list[str] = []
        self.linked = 0
        self.links = 0
        self.number = 0
        self.marked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "body" or self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in VOID:
            return
        if tag == "p" and self.stack[-1][0] == "p":
            self.stack.pop()
        _, evidence, unseen, parent = self.stack[-1]
        own = _evidence(tag, attrs, evidence > 0)
        if own and not (own == NAMED_CONTENT and evidence < 0):
            evidence = own + evidence / 4
        self.marked |= evidence > 0
        if tag not in INLINE:
            self.number += 1
            parent = self.number if tag not in HEADINGS | {"p", "li", "tr", "td"} else parent
        self.links += tag == "a"
        self.stack.append((tag, evidence, unseen or tag in UNSEEN, parent))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = len(self.stack) - 1
        while at and self.stack[at][0] != tag:
            at -= 1
        if at:
            self.links -= sum(entry[0] == "a" for entry in self.stack[at:])
            del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and not data.isspace():
            self.handle_endtag("head")
        if not self.stack[-1][2]:
            self.texts.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self) -> None:
        """Close the block that is open, if it has text."""
        if not self.texts:
            return
        text = " ".join("".join(self.texts).split())
        if text:
            _, evidence, _, parent = self.stack[-1]
            score = evidence + min(len(text) / 150, 2.0) + (0.5 if text.endswith(_ENDS) else -0.5) - 4 * min(self.linked / len(text), 1.0)
            self.blocks.append((text, score, parent))
        self.texts, self.linked = [], 0


def _evidence(tag: str, attrs: list[tuple[str, str | None]], in_content: bool) -> float:
    """What an element says about the text in it: above 0 for content, below 0 for boilerplate.

    A class, id or role known for boilerplate decides, however long the text is and whatever stands
    around it. Ids of headings, and of sections within content, are made from titles and say nothing, unless
    they are just the word for comments.
    """
    if tag in BOILERPLATE:
        return NOT_CONTENT
    if tag in ("html", "body"):
        return 0.0
    names: list[str] = []
    titled = tag in HEADINGS or in_content and tag == "section"
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return NOT_CONTENT
        if value and (name in ("class", "role") or name == "id" and (not titled or value.lower() in COMMENT_NAMES)):
            names += value.split()
    found = [_meaning(name) for name in names]
    least = min(found, default=0.0)
    if tag in CONTENT:
        return COMMENTS if least == COMMENTS else IS_CONTENT
    return least or max(found, default=0.0)


@lru_cache(maxsize=10_000)
def _meaning(name: str) -> float:
    """The evidence of one class, id or role, which is a word or a compound such as site-header."""
    words = [word.lower() for word in _NAME.findall(name)]
    at = next((k for k, word in enumerate(words) if word in BOILERPLATE_NAMES), None)
    if at is not None:
        known = PLACES.issuperset(words[:at]) and (BOILERPLATE_NAMES | CONTENT_NAMES | PARTS).issuperset(words[at:])
        return 0.0 if not known else COMMENTS if COMMENT_NAMES.intersection(words) else NOT_CONTENT
    while words and words[-1] in PARTS:
        words.pop()
    return NAMED_CONTENT if words and words[-1] in CONTENT_NAMES else 0.0
