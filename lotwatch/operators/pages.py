"""Stored listing pages to ad cards, and the pages a crawl run could use.

Pages are read where they are stored: the HTML is scanned in the task that reads it and
only card rows (a link and a price text each) travel further. Choosing one stored row
per page, deduplicating and finding the usable pages all work on those small rows, so
no shuffle ever moves page HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.html import scan_cards
from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.operators.cleaning import latest_per_key
from lotwatch.operators.joins import hold
from lotwatch.operators.partitions import spread_for_cpu

PAGE_KEY = ["scan_id", "page_no"]
_VERSION_KEY = ["scan_id", "page_no", "_fetched_us", "_page_hash"]


def is_ok_status(status: Column | str = "status_code") -> Column:
    """HTTP status in 200..299; NULL counts as not OK."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def stored_cards(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every card of every stored page row, plus a NULL-``pos`` row for a row without cards.

    Columns: scan_id, page_no, _fetched_us, _page_hash (identifies one stored row's
    content), status_code, has_html, pos, href, price_text. Identical repeated rows give
    identical card rows.
    """
    prepared = pages.select(
        "scan_id",
        "page_no",
        F.unix_micros("fetched_at").alias("_fetched_us"),
        F.xxhash64("html").alias("_page_hash"),
        "status_code",
        F.col("html").isNotNull().alias("has_html"),
        "html",
    )
    carry = ["scan_id", "page_no", "_fetched_us", "_page_hash", "status_code", "has_html"]
    return scan_cards(spread_for_cpu(prepared), layout.card, layout.card_price, carry)


def _version_order() -> Column:
    """Preference among stored rows of one page: latest fetch, then a status, then content."""
    return F.struct(
        (-F.col("_fetched_us")).alias("t"),
        F.col("status_code").isNull().alias("n"),
        F.col("status_code").alias("s"),
        F.col("_page_hash").alias("h"),
    )


class PageScan:
    """The cards of a set of stored listing pages, scanned once and reused.

    ``pages`` holds one row per (scan_id, page_no): the stored row with the latest
    ``fetched_at`` (identical repeats count once). ``cards`` holds the cards of those
    rows; ``all_cards`` the cards of every stored row, for reports over all fetches.
    """

    def __init__(self, index_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> None:
        self.layout = layout
        self.scanned = hold(stored_cards(index_pages, layout))

    def release(self) -> None:
        """Drop the cached card rows once every result built from this scan has been used."""
        self.scanned.unpersist()

    @property
    def versions(self) -> DataFrame:
        """One row per distinct stored page row with its card count (identical repeats merge)."""
        cards = F.coalesce(F.max("pos"), F.lit(0))
        return self.scanned.groupBy(*_VERSION_KEY, "status_code", "has_html").agg(cards.alias("cards"))

    @property
    def pages(self) -> DataFrame:
        """One row per page: its latest stored row, with fetched_at, status, has_html and card count."""
        chosen = latest_per_key(
            self.versions, PAGE_KEY, _version_order(), ["_fetched_us", "_page_hash", "status_code", "has_html", "cards"]
        )
        return chosen.select(
            *PAGE_KEY,
            F.timestamp_micros("_fetched_us").alias("fetched_at"),
            "_fetched_us",
            "_page_hash",
            "status_code",
            "has_html",
            F.col("cards").cast("int").alias("cards"),
        )

    @property
    def cards(self) -> DataFrame:
        """Cards of the chosen row of each page, one row per (scan_id, page_no, pos).

        One window per page marks the rows of its chosen stored row (the same preference
        as ``pages``); the deduplication that follows reuses that partitioning, so card
        rows are shuffled once.
        """
        w = Window.partitionBy(*PAGE_KEY)
        ranked = self.scanned.withColumn("_order", _version_order()).withColumn("_best", F.min("_order").over(w))
        rows = ranked.where((F.col("_order") == F.col("_best")) & F.col("pos").isNotNull())
        return rows.dropDuplicates(["scan_id", "page_no", "pos"]).select(
            "scan_id",
            "page_no",
            F.timestamp_micros("_fetched_us").alias("fetched_at"),
            "pos",
            "href",
            self.resolve("href").alias("link"),
            "price_text",
        )

    @property
    def all_cards(self) -> DataFrame:
        """Cards of every stored row that has HTML, repeats included, with a resolved link."""
        return self.scanned.where(F.col("pos").isNotNull()).select(
            "scan_id",
            "page_no",
            F.timestamp_micros("_fetched_us").alias("fetched_at"),
            "pos",
            "href",
            self.resolve("href").alias("link"),
            "price_text",
        )

    def resolve(self, href: str) -> Column:
        """Origin + href by plain concatenation; NULL for a missing or empty href."""
        h = F.col(href)
        return F.when(F.length(h) > 0, F.concat(F.lit(self.layout.origin), h))

    def usable_pages(self, max_pages: int = 999) -> DataFrame:
        """Per scan, pages 1..k-1 where k is the first page that is absent or bad.

        A page is bad when its HTML is missing, its status is not 2xx, or it has no card.
        Among good pages sorted by number, page p is usable exactly when it is the p-th,
        which one window over each scan's pages tells; pages beyond ``max_pages`` are
        dropped first, so the window never holds more than ``max_pages`` rows.
        """
        in_range = F.col("page_no").between(1, max_pages)
        good = self.pages.where(F.col("has_html") & is_ok_status() & (F.col("cards") > 0) & in_range)
        w = Window.partitionBy("scan_id").orderBy("page_no")
        numbered = good.select("*", F.row_number().over(w).alias("_rank"))
        return numbered.where(F.col("page_no") == F.col("_rank")).drop("_rank")

    def usable_cards(self, max_pages: int = 999) -> DataFrame:
        """Cards on usable pages whose link resolves (missing or empty hrefs dropped)."""
        usable = self.usable_pages(max_pages).select(*PAGE_KEY)
        return self.cards.join(usable, PAGE_KEY, "left_semi").where(F.col("link").isNotNull())
