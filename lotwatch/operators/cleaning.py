"""From raw extracted ad rows to typed, validated listing rows.

A raw row holds the fourteen page fields as text. ``conform`` types them, the listing
rules decide which rows may enter the table, and ``latest_per_key`` keeps one row per
link. Validation comes before deduplication: an invalid newer row never hides a valid
older one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import parsing, rules
from lotwatch.operators.partitions import spread_for_cpu

# The fourteen text fields extracted from an ad page, in page order.
RAW_FIELDS = (
    "link",
    "title",
    "price_text",
    "address",
    "mileage_text",
    "origin",
    "car_condition",
    "brand",
    "model",
    "mfg_year_text",
    "gearbox",
    "fuel",
    "body_type",
    "seats_text",
)

# Columns of the listings table, in table order.
LISTING_COLUMNS = (
    "link",
    "title",
    "price",
    "km_driven",
    "brand",
    "model",
    "year",
    "location",
    "transmission",
    "fuel_type",
)

LISTING_DDL = (
    "link string, title string, price bigint, km_driven bigint, brand string, model string, "
    "year int, location string, transmission string, fuel_type string"
)


def typed_listing_columns() -> list[Column]:
    """The ten listing columns computed from the raw text fields of the same row."""
    return [
        F.col("link").alias("link"),
        parsing.clean_title("title").alias("title"),
        parsing.parse_price("price_text").alias("price"),
        parsing.parse_mileage("mileage_text").alias("km_driven"),
        F.col("brand").alias("brand"),
        F.col("model").alias("model"),
        parsing.parse_year("mfg_year_text").alias("year"),
        parsing.last_address_part("address").alias("location"),
        F.col("gearbox").alias("transmission"),
        F.col("fuel").alias("fuel_type"),
    ]


def conform(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type every raw row into listing columns, keeping the ``keep`` columns in front.

    No row is validated or dropped. Typing is regular-expression work per row, so a raw
    table that arrives in fewer splits than cores is spread first.
    """
    return spread_for_cpu(raw).select(*[F.col(c) for c in keep], *typed_listing_columns())


def row_order_key(df: DataFrame, time_col: str | None = "fetched_at", newest: bool = True) -> Column:
    """A sortable struct that puts the preferred row of a group first (smallest).

    The newest (or, with ``newest=False``, the oldest) ``time_col`` first; then every
    column of ``df`` ascending, a missing value after any present one. Used with
    ``min_by`` so that the choice is the same on every run and never needs a whole
    group in one task.
    """
    parts: list[Column] = []
    if time_col is not None:
        micros = F.unix_micros(F.col(time_col))
        parts.append((-micros if newest else micros).alias("_time"))
    for i, name in enumerate(df.columns):
        parts.append(F.col(name).isNull().alias(f"_n{i}"))
        parts.append(F.col(name).alias(f"_v{i}"))
    return F.struct(*parts)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_key: Column, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row whose ``order_key`` is smallest.

    An aggregation, not a window: each task reduces its rows of a key to one before the
    shuffle, so a key repeated millions of times costs no more than one repeated twice.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_row")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def typed_with_order(raw: DataFrame, keep: Sequence[str] = (), newest: bool = True) -> DataFrame:
    """Typed listing columns plus ``_order``, the row preference computed on the raw row."""
    return spread_for_cpu(raw).select(
        *[F.col(c) for c in keep], *typed_listing_columns(), row_order_key(raw, newest=newest).alias("_order")
    )


def valid_rows(raw: DataFrame, keep: Sequence[str] = (), newest: bool = True) -> DataFrame:
    """Typed rows that pass every listing rule, with ``_order`` for deduplication."""
    return typed_with_order(raw, keep, newest).where(rules.is_valid_listing())


def valid_row_per_key(raw: DataFrame, per: Sequence[str] = ("link",), newest: bool = True) -> DataFrame:
    """The valid row of each ``per`` with the latest ``fetched_at``, or the earliest with ``newest=False``.

    Among rows fetched at the same instant, the first in ascending order of the listing columns, a
    missing value after any present one. Columns: ``per``, fetched_at and the listing columns.

    The preference key is the typed row itself (fetch time first, then every column), so
    one ``min`` over a single struct picks the survivor and carries it: the shuffle moves
    each surviving row once, combined map-side.
    """
    keep = [c for c in per if c != "link"]
    valid = conform(raw, keep=dict.fromkeys([*keep, "fetched_at"])).where(rules.is_valid_listing())
    rest = [c for c in LISTING_COLUMNS if c not in per]
    parts = [part for c in rest for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    sign = -1 if newest else 1
    best = F.min(F.struct((F.unix_micros("fetched_at") * sign).alias("_time"), *parts)).alias("_best")
    fetched = [] if "fetched_at" in per else [F.timestamp_micros(F.col("_best._time") * sign).alias("fetched_at")]
    return valid.groupBy(*per).agg(best).select(*per, *fetched, *[f"_best.{c}" for c in rest])


def clean_listings(raw: DataFrame, per: Sequence[str] = ("link",)) -> DataFrame:
    """Raw rows to valid listing rows, one per ``per`` (by default one per link), as ``valid_row_per_key`` picks them."""
    return valid_row_per_key(raw, per).select(*[c for c in per if c != "link"], *LISTING_COLUMNS)


def rejected_rows(raw: DataFrame, keep: Sequence[str] = ("batch_id", "fetched_at")) -> DataFrame:
    """Every raw row that breaks a listing rule, with the first rule it breaks."""
    typed = conform(raw, keep=keep)
    return typed.select(*keep, "link", rules.first_broken_rule().alias("reason")).where(F.col("reason").isNotNull())
