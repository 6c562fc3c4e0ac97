"""Reference HTML field readers built on the standard library's html.parser.

They read pages the slow, thorough way and serve as the yardstick for the fast scanner
in ``lotwatch.functions.html``.
"""

from __future__ import annotations

from collections.abc import Mapping
from html.parser import HTMLParser

from lotwatch.functions.html import NON_TEXT_TAGS, VOID_TAGS, Selector


class _Finished(Exception):
    """Raised by a scanner that has everything it needs, to stop reading the page."""


class _Scanner(HTMLParser):
    """Tracks open elements and collects the text of the elements being captured."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[str] = []
        self._non_text = 0
        self._captures: list[tuple[int, list[str] | None, object]] = []

    # Subclasses react to start tags and to finished captures.
    def on_start(self, tag: str, attrs: dict, depth: int) -> None:
        raise NotImplementedError

    def capture(self, depth: int, done, collect: bool = True) -> None:
        """Collect text until the element opened at ``depth`` closes, then call ``done(text)``."""
        self._captures.append((depth, [] if collect else None, done))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        depth = len(self._open)
        self.on_start(tag, dict(attrs), depth)
        if tag in VOID_TAGS:
            self._close_from(depth)
            return
        self._open.append(tag)
        if tag in NON_TEXT_TAGS:
            self._non_text += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in self._open:
            return
        while self._open:
            closed = self._open.pop()
            if closed in NON_TEXT_TAGS:
                self._non_text -= 1
            if closed == tag:
                break
        self._close_from(len(self._open))

    def handle_data(self, data: str) -> None:
        if self._non_text:
            return
        for _, parts, _ in self._captures:
            if parts is not None:
                parts.append(data)

    def _close_from(self, depth: int) -> None:
        still = []
        finished = []
        for cap in self._captures:
            (finished if cap[0] >= depth else still).append(cap)
        self._captures = still
        for _, parts, done in finished:
            done("".join(parts).strip() if parts is not None else None)
        if finished:
            self.after_close()

    def after_close(self) -> None:
        """Hook run after captures finish."""

    def finish(self) -> None:
        """Close every element still open at the end of the page."""
        self._close_from(0)

    def read(self, page: str) -> None:
        try:
            self.feed(page)
            self.close()
            self.finish()
        except _Finished:
            pass


class _FirstTexts(_Scanner):
    def __init__(self, selectors: Mapping[str, Selector]) -> None:
        super().__init__()
        self.pending = dict(selectors)
        self.found: dict[str, str] = {}

    def on_start(self, tag: str, attrs: dict, depth: int) -> None:
        for name in [n for n, s in self.pending.items() if s.matches(tag, attrs)]:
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

    def on_start(self, tag: str, attrs: dict, depth: int) -> None:
        if self.card.matches(tag, attrs):
            idx = len(self.cards)
            self.cards.append([attrs.get("href"), None])
            self._inside.append(idx)
            self.capture(depth, lambda _text, idx=idx: self._inside.remove(idx), collect=False)
        elif self._inside and self.price.matches(tag, attrs):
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


