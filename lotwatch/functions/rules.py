"""The listing rules: which typed rows may enter the listings table.

Each rule is a boolean ``Column`` that is TRUE when the row passes; NULL inputs fail.
``first_broken_rule`` names the first rule a row breaks, for quarantine reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRICE = 50_000_000
MAX_PRICE = 5_000_000_000
REQUIRED = ("brand", "model", "year", "transmission", "fuel_type")


def has_location(location: Column | str = "location") -> Column:
    """Not NULL and not blank after trimming spaces (an address ending in a comma fails)."""
    c = _col(location)
    return F.coalesce(F.length(F.trim(c)) > 0, F.lit(False))


def is_http_url(link: Column | str = "link") -> Column:
    """Starts with ``http://`` or ``https://``; case matters."""
    return F.coalesce(_col(link).rlike(r"^https?://"), F.lit(False))


def price_in_range(price: Column | str = "price", lo: int = MIN_PRICE, hi: int = MAX_PRICE) -> Column:
    """Not NULL and within ``[lo, hi]``."""
    return F.coalesce(_col(price).between(lo, hi), F.lit(False))


def has_mileage(km: Column | str = "km_driven") -> Column:
    """Strictly positive mileage."""
    return F.coalesce(_col(km) > 0, F.lit(False))


def has_required(cols: tuple[str, ...] = REQUIRED) -> Column:
    """Every required column is present."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def is_valid_listing() -> Column:
    """All listing rules at once, on the typed columns of a cleaned row."""
    return has_location() & is_http_url() & price_in_range() & has_mileage() & has_required()


# Rule names in the order a quarantine report checks them.
RULE_ORDER = ("location", "link", "price", "mileage", "missing")


def first_broken_rule() -> Column:
    """Name of the first rule the typed row breaks, NULL if it passes them all."""
    return (
        F.when(~has_location(), F.lit("location"))
        .when(~is_http_url(), F.lit("link"))
        .when(~price_in_range(), F.lit("price"))
        .when(~has_mileage(), F.lit("mileage"))
        .when(~has_required(), F.lit("missing"))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
