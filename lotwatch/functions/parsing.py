"""Typing of the raw text fields of an ad into listing columns.

Every function takes and returns a ``Column`` and is built only from Spark's
built-in expressions, so it runs inside whole-stage codegen and never raises on
dirty text, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, digits, and an optional fraction that is dropped.
# This is how a lenient (non-ANSI) text-to-integer cast reads numbers.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def read_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Read text as an integer: ``' 2019.0 '`` gives 2019, ``'.5'`` or ``'x'`` give NULL.

    ``regexp_extract`` returns ``''`` when nothing matches, and ``try_cast`` turns
    that, and any overflow, into NULL.
    """
    digits = F.regexp_extract(_col(text), _INTEGER_TEXT, 1)
    return digits.try_cast(type_name)


def parse_price(text: Column | str) -> Column:
    """Price in whole VND: delete every ``.``, then every ``' đ'``, read as an integer.

    ``'450.000.000 đ'`` gives 450000000; ``'450.000.000đ'``, ``'450,000,000 đ'`` and
    ``'Thỏa thuận'`` give NULL.
    """
    no_dots = F.regexp_replace(_col(text), r"\.", "")
    return read_integer(F.regexp_replace(no_dots, " đ", ""), "bigint")


def parse_mileage(text: Column | str) -> Column:
    """Mileage as an integer, 0 when missing or unreadable; dots are kept, so ``'45.000'`` is 45."""
    return F.coalesce(read_integer(text, "bigint"), F.lit(0).cast("bigint"))


def _plain(text: Column | str) -> Column:
    """Lower case, every Unicode white space as a space, ends trimmed."""
    return F.trim(F.lower(F.regexp_replace(_col(text), r"(?U)\s", " ")))


def respell_price(text: Column | str) -> Column:
    """A price text as ``parse_price`` reads it, with prices in words and a ``đ`` next to the digits made readable.

    ``'650 triệu'`` gives 650000000, ``'1 tỷ 200 triệu'`` 1200000000 and ``'650.000.000đ'`` 650000000. Any other text
    reads as before.
    """
    plain = _plain(text)
    words = r"^(?:([0-9]{1,9}) tỷ)?(?:(?:^| )([0-9]{1,9}) triệu)?$"
    count = lambda group: F.coalesce(F.regexp_extract(plain, words, group).try_cast("bigint"), F.lit(0))
    amount = count(1) * 1_000_000_000 + count(2) * 1_000_000
    return F.when(plain.rlike(words) & (plain != ""), amount.cast("string")).otherwise(F.regexp_replace(plain, "([0-9])đ", "$1 đ"))


def respell_mileage(text: Column | str) -> Column:
    """A mileage text as ``parse_mileage`` reads it, without a final ``km`` and without dots between thousands.

    ``'45.000'``, ``'45000 km'`` and ``'45.000 km'`` all read as 45000.
    """
    number = F.regexp_replace(_plain(text), r" *km$", "")
    return F.when(number.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+$"), F.replace(number, F.lit("."))).otherwise(number)


def parse_year(text: Column | str) -> Column:
    """Year of manufacture as an int; NULL when unreadable (``'trước năm 1980'``)."""
    return read_integer(text, "int")


def last_address_part(address: Column | str) -> Column:
    """Province: the text after the last comma, spaces trimmed; the whole address if it has none."""
    return F.trim(F.substring_index(_col(address), ",", -1))


def clean_title(title: Column | str) -> Column:
    """Title reduced to Unicode letters, digits and single spaces.

    Line breaks become a space; every other character that is not a letter, a digit or
    ASCII whitespace is deleted (no-break spaces and combining accents included); runs of
    whitespace collapse to one space; the ends are trimmed. ``'CX-5 2.0'`` gives ``'CX5 20'``.
    NULL stays NULL.
    """
    one_line = F.regexp_replace(_col(title), r"[\r\n]+", " ")
    kept = F.regexp_replace(one_line, r"[^\p{L}\p{N}\s]", "")
    return F.trim(F.regexp_replace(kept, r"\s+", " "))


def normalized_name(name: Column | str) -> Column:
    """Brand or model compared loosely: lower case, whitespace runs collapsed, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(name)), r"\s+", " "))


def digits_as_number(text: Column | str) -> Column:
    """All digits of a text read as one integer (``'.../xe/420012.htm'`` gives 420012)."""
    return F.regexp_replace(_col(text), r"[^0-9]", "").try_cast("decimal(38,0)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
