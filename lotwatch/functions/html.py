"""Field extraction from stored HTML pages.

Markup on these pages is irregular: fields hold nested links, character references,
line breaks, commented-out copies of themselves and scripts. Spark's regular expression
functions cannot decode every entity or follow nesting, so the text of an element is
read by a small scanner in Python functions that get a few pages at a time.
Only the extracted text, not the page, comes back to the JVM.

The scanner makes one regular-expression pass over the tags of a page, keeps a stack
of open elements, parses the attributes only of tags that can match a selector, and
gathers text only while an element of interest is open. It reads pages several times
faster than a general HTML parser and stops as soon as every wanted field is found.

Element text follows the usual HTML reading: all nested text, character references
decoded, comments and the contents of ``script`` and ``style`` ignored, and leading and
trailing Unicode whitespace removed. The first matching element in document order wins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
)
# Elements whose contents are not page text.
NON_TEXT_TAGS = frozenset(("script", "style"))


@dataclass(frozen=True)
class Selector:
    """An element by tag and one attribute.

    With ``exact=False`` the attribute must contain ``value`` as one of its
    whitespace-separated tokens (how CSS matches a class); with ``exact=True`` the whole
    attribute must equal ``value``.
    """

    tag: str
    attr: str
    value: str
    exact: bool = False

    def matches(self, tag: str, attrs: Mapping[str, str | None]) -> bool:
        if tag != self.tag:
            return False
        got = attrs.get(self.attr)
        if got is None:
            return False
        return got == self.value if self.exact else self.value in got.split()

    def could_match(self, tag: str, raw_attrs: str) -> bool:
        """Cheap test on the unparsed attribute text; False means it cannot match.

        Attribute text with a character reference is always parsed, since the value may
        only appear once decoded.
        """
        return tag == self.tag and (self.value in raw_attrs or "&" in raw_attrs)


# One pass over the page finds comments, script and style elements (skipped whole, so
# their contents never count as text), declarations, and start or end tags.
_TOKENS = re.compile(
    r"<!--.*?-->"
    r"|<(script|style)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<![^>]*>|<\?[^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_ATTRS = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")


def parse_attrs(raw: str) -> dict[str, str | None]:
    """Attributes of a tag as a dict: names lower-cased, values with references decoded;
    an attribute without a value maps to None, and a repeated one keeps its last value."""
    out: dict[str, str | None] = {}
    for m in _ATTRS.finditer(raw):
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out[m.group(1).lower()] = unescape(value) if value is not None else None
    return out


class _Finished(Exception):
    """Raised by a scanner that has everything it needs, to stop reading the page."""


class _Scanner:
    """Tracks open elements and collects the text of the elements being captured.

    Elements close the way browsers' lenient parsers close them: an end tag closes the
    innermost open element of its name and everything opened inside it; a stray end tag
    is ignored; void elements never open.
    """

    def __init__(self) -> None:
        self._open: list[str] = []
        self._captures: list[tuple[int, list[str] | None, object]] = []

    def on_start(self, tag: str, raw_attrs: str, depth: int) -> None:
        raise NotImplementedError

    def after_close(self) -> None:
        """Hook run after captures finish."""

    def capture(self, depth: int, done, collect: bool = True) -> None:
        """Collect text until the element opened at ``depth`` closes, then call ``done(text)``."""
        self._captures.append((depth, [] if collect else None, done))

    def _close_from(self, depth: int) -> None:
        finished = [c for c in self._captures if c[0] >= depth]
        if not finished:
            return
        self._captures = [c for c in self._captures if c[0] < depth]
        for _, parts, done in finished:
            done(unescape("".join(parts)).strip() if parts is not None else None)
        self.after_close()

    def _start(self, tag: str, raw: str) -> None:
        depth = len(self._open)
        self.on_start(tag, raw, depth)
        if tag in VOID_TAGS:
            self._close_from(depth)
            return
        self._open.append(tag)
        if raw.endswith("/"):
            self._end(tag)

    def _end(self, tag: str) -> None:
        if tag not in self._open:
            return
        while self._open.pop() != tag:
            pass
        self._close_from(len(self._open))

    def read(self, page: str) -> None:
        pos = 0
        try:
            for m in _TOKENS.finditer(page):
                if self._captures and m.start() > pos:
                    for _, parts, _ in self._captures:
                        if parts is not None:
                            parts.append(page[pos : m.start()])
                pos = m.end()
                name = m.group(3)
                if name is None:
                    continue
                if m.group(2):
                    self._end(name.lower())
                else:
                    self._start(name.lower(), m.group(4).strip())
            if self._captures and pos < len(page):
                for _, parts, _ in self._captures:
                    if parts is not None:
                        parts.append(page[pos:])
            self._close_from(0)
        except _Finished:
            pass


class _FirstTexts(_Scanner):
    def __init__(self, selectors: Mapping[str, Selector]) -> None:
        super().__init__()
        self.pending = dict(selectors)
        self.found: dict[str, str] = {}

    def on_start(self, tag: str, raw_attrs: str, depth: int) -> None:
        hits = [n for n, s in self.pending.items() if s.could_match(tag, raw_attrs)]
        if not hits:
            return
        attrs = parse_attrs(raw_attrs)
        for name in hits:
            if self.pending[name].matches(tag, attrs):
                del self.pending[name]
                self.capture(depth, lambda text, name=name: self.found.__setitem__(name, text))

    def after_close(self) -> None:
        if not self.pending and not self._captures:
            raise _Finished


def first_texts(page: str, selectors: Mapping[str, Selector]) -> dict[str, str]:
    """Text of the first element matching each selector; absent names matched nothing.

    Reading stops as soon as every selector has matched and its element has closed.
    """
    scanner = _FirstTexts(selectors)
    scanner.read(page)
    return scanner.found


class _Cards(_Scanner):
    def __init__(self, card: Selector, price: Selector) -> None:
        super().__init__()
        self.card, self.price = card, price
        self.cards: list[list] = []
        self._inside: list[int] = []
        self._priced: set[int] = set()

    def on_start(self, tag: str, raw_attrs: str, depth: int) -> None:
        if self.card.could_match(tag, raw_attrs):
            attrs = parse_attrs(raw_attrs)
            if self.card.matches(tag, attrs):
                idx = len(self.cards)
                self.cards.append([attrs.get("href"), None])
                self._inside.append(idx)
                self.capture(depth, lambda _text, idx=idx: self._inside.remove(idx), collect=False)
                return
        if self._inside and self.price.could_match(tag, raw_attrs) and self.price.matches(tag, parse_attrs(raw_attrs)):
            owners = [i for i in self._inside if i not in self._priced]
            if owners:
                self._priced.update(owners)
                self.capture(depth, lambda text, owners=owners: [self.cards[i].__setitem__(1, text) for i in owners])


def page_cards(page: str, card: Selector, price: Selector) -> list[tuple[str | None, str | None]]:
    """``(href, price_text)`` of every card element of a page, in document order.

    The price is the text of the first price element inside the card, None if none.
    """
    scanner = _Cards(card, price)
    scanner.read(page)
    return [(href, text) for href, text in scanner.cards]


class _TextPerSelector(_Scanner):
    def __init__(self) -> None:
        super().__init__()
        self.texts: dict[tuple[str, str, str], str] = {}

    def on_start(self, tag: str, raw_attrs: str, depth: int) -> None:
        if "class" not in raw_attrs.lower() and "itemprop" not in raw_attrs.lower():
            return
        attrs = parse_attrs(raw_attrs)
        names = [(tag, "class", token) for token in (attrs.get("class") or "").split()]
        if attrs.get("itemprop"):
            names.append((tag, "itemprop", attrs["itemprop"]))
        fresh = [n for n in dict.fromkeys(names) if n not in self.texts]
        if fresh:
            self.texts.update(dict.fromkeys(fresh, ""))
            self.capture(depth, lambda text: self.texts.update(dict.fromkeys(fresh, text)))


def text_per_selector(page: str) -> dict[tuple[str, str, str], str]:
    """The text that each selector of a page would give: (tag, 'class' or 'itemprop', value) to its first element's text."""
    scanner = _TextPerSelector()
    scanner.read(page)
    return scanner.texts


def _few_at_a_time(read: Callable, schema: str | DataType) -> Callable[[Column | str], Column]:
    """``read`` as a function of a page column whose tasks hold about a hundred pages at once.

    Arrow would hand each task thousands of pages together, and hold all that they give. Marked non-deterministic
    only so that the optimizer never copies the parse into a pushed-down filter: that would parse every page
    twice, once before any repartition.
    """
    return F.udf(read, schema, useArrow=False).asNondeterministic()


def scan_selectors(pages: DataFrame, carry: Iterable[str], html: str = "html") -> DataFrame:
    """One row per selector of every page row: tag, attribute, value and text_hash, with the ``carry`` columns.

    text_hash is the SHA-256 of the text, so that long texts don't travel.
    """

    def _scan(page: str | None) -> list[tuple]:
        texts = text_per_selector(page) if page is not None else {}
        return [(*selector, sha256(text.encode("utf-8", "replace")).hexdigest()) for selector, text in texts.items() if text]

    found = _few_at_a_time(_scan, "array<struct<tag:string,attribute:string,value:string,text_hash:string>>")
    return pages.select(*carry, found(html).alias("_found")).select(*carry, F.inline("_found"))


def extract_fields(html: Column | str, selectors: Mapping[str, Selector]) -> Column:
    """A struct column with the text of the first element matching each selector.

    NULL fields for a NULL page or when nothing matches.
    """
    names = list(selectors)
    chosen = dict(selectors)

    def _fields(page: str | None) -> tuple:
        found = first_texts(page, chosen) if page is not None else {}
        return tuple(found.get(n) for n in names)

    return _few_at_a_time(_fields, StructType([StructField(n, StringType()) for n in names]))(html)


def scan_cards(
    pages: DataFrame, card: Selector, price: Selector, carry: Iterable[str], html: str = "html"
) -> DataFrame:
    """One row per card of every page row, with the ``carry`` columns of its page.

    Adds ``pos`` (1-based place among the page's cards), ``href`` and ``price_text``. A
    page row without cards (or without HTML) gives one row with NULL ``pos``, so that
    pages stay visible downstream.
    """
    carry = list(carry)

    def _scan(page: str | None) -> list[tuple]:
        found = page_cards(page, card, price) if page is not None else []
        return [(pos, *shown) for pos, shown in enumerate(found, 1)]

    found = _few_at_a_time(_scan, "array<struct<pos:int,href:string,price_text:string>>")
    return pages.select(*carry, found(html).alias("_found")).select(*carry, F.inline_outer("_found"))


# The functions above run in Spark's Python workers. Shipping this module's code by value
# with each task means workers need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
