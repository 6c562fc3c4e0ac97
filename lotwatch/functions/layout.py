"""Where the crawled site puts its data: the origin and the element of every field.

Class names of such sites change with each front-end release, so they are data, not
code: jobs take a ``SiteLayout`` and default to the one below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from lotwatch.functions.html import Selector


def _detail_fields() -> dict[str, Selector]:
    # Raw field name -> element holding it on an ad page, in page order.
    return {
        "title": Selector("span", "class", "bcLastItem_x2"),
        "price_text": Selector("b", "class", "pv7dd"),
        "address": Selector("span", "class", "adr5q flex-1", exact=True),
        "mileage_text": Selector("span", "itemprop", "mileage", exact=True),
        "origin": Selector("span", "itemprop", "origin", exact=True),
        "car_condition": Selector("span", "itemprop", "condition", exact=True),
        "brand": Selector("span", "itemprop", "brand", exact=True),
        "model": Selector("span", "itemprop", "model", exact=True),
        "mfg_year_text": Selector("span", "itemprop", "mfg_year", exact=True),
        "gearbox": Selector("span", "itemprop", "gearbox", exact=True),
        "fuel": Selector("span", "itemprop", "fuel", exact=True),
        "body_type": Selector("span", "itemprop", "body_type", exact=True),
        "seats_text": Selector("span", "itemprop", "seats", exact=True),
    }


@dataclass(frozen=True)
class SiteLayout:
    """Origin for relative ad links, the card and card-price elements of a listing page,
    and the element of each raw field on an ad page."""

    origin: str = "https://oto.raovat.example"
    card: Selector = Selector("a", "class", "cl9xa")
    card_price: Selector = Selector("span", "class", "pc3vb")
    detail_fields: dict[str, Selector] = field(default_factory=_detail_fields)

    @property
    def detail_price(self) -> Selector:
        return self.detail_fields["price_text"]


DEFAULT_LAYOUT = SiteLayout()
