"""Keys under which different spellings of one name are equal."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(text: Column) -> Column:
    """``text`` with runs of Unicode whitespace as one space and none at its ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """Letters that are a plain letter with marks, and those plain letters, in the same order."""
    pairs = {"đ": "d", "Đ": "D"}
    for code in range(0xC0, sys.maxunicode + 1):
        letter = chr(code)
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and all(unicodedata.combining(mark) for mark in parts[1:]):
            pairs[letter] = parts[0]
    return "".join(pairs), "".join(pairs.values())


def without_accents(text: Column) -> Column:
    """``text`` without diacritics, whether composed or as marks of their own; đ becomes d."""
    marked, plain = _accents()
    return F.regexp_replace(F.translate(text, marked, plain), r"\p{M}+", "")


def province_key(location: Column) -> Column:
    """One key for all spellings of a province.

    Case, accents and punctuation do not count, nor does a leading word for city or province:
    ``'TP.HCM'``, ``'Hồ Chí Minh'`` and ``'Tp Hồ Chí Minh'`` are all ``'ho chi minh'``.
    """
    words = F.trim(F.regexp_replace(without_accents(F.lower(location)), r"[^\p{L}\p{Nd}]+", " "))
    name = F.regexp_replace(words, r"^(tp|thanh pho|tinh) (?=.)", "")
    return F.when(name == "hcm", F.lit("ho chi minh")).otherwise(name)
