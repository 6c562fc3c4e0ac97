"""Crawl jobs and reports over stored listing pages, ad pages and the price state.

Listing pages:
* extract_cards, usable_pages: the cards of every page and the pages a run could use;
* classify_changes, cut_at_unchanged_run, detect_changes, changed_links_full_scan:
  new and re-priced ads against the state, with and without the early stop;
* scan_summary: a crawl report per run;
* listing_lifespan, unseen_listings, approx_unique_ads_per_day: how ads come and go;
* stale_state_links: state entries no recent run has shown;
* time_on_market_by_model: how long ads of each model stay on listing pages.

Ad pages:
* extract_details: the fourteen raw fields of every fetched ad page;
* detail_fetch_errors: fetches that failed or carry no ad;
* advance_price_state: the state after taking in the fetched pages;
* card_detail_price_mismatch: cards whose price text differs from their ad page's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.html import extract_fields
from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.functions.parsing import utc_date
from lotwatch.operators import changes
from lotwatch.operators.joins import broadcast_if_small
from lotwatch.operators.medians import group_median
from lotwatch.operators.pages import PageScan, is_ok_status
from lotwatch.operators.partitions import spread_for_cpu
from lotwatch.sources.tables import read_table

DETAIL_KEY = ["scan_id", "link", "fetched_at"]


# ---- listing pages -------------------------------------------------------------------


def extract_cards(scan: PageScan) -> DataFrame:
    """Every card of the latest stored row of every page, usable or not."""
    return scan.cards.select("scan_id", "page_no", "pos", "link", "price_text")


def usable_pages(scan: PageScan, max_pages: int = 999) -> DataFrame:
    """Per scan, the pages 1..k-1 before the first absent, failed or empty page, with their card count."""
    return scan.usable_pages(max_pages).select("scan_id", "page_no", "cards")


def classify_changes(scan: PageScan, state: DataFrame, max_pages: int = 999) -> DataFrame:
    """Every kept card of the usable pages marked new, changed or unchanged against the state."""
    return changes.classify_changes(scan.usable_cards(max_pages), state).select(
        "scan_id", "page_no", "pos", "link", "change"
    )


def cut_at_unchanged_run(scan: PageScan, state: DataFrame, run: int = 40, max_pages: int = 999) -> DataFrame:
    """Per scan with a usable page: where the early stop falls, and the cards up to it."""
    scans = scan.usable_pages(max_pages).select("scan_id").distinct()
    cut = changes.unchanged_run_cut(classify_changes(scan, state, max_pages), run)
    return scans.join(cut, "scan_id", "left").select(
        "scan_id",
        F.col("cut_page").cast("int").alias("cut_page"),
        F.col("cut_pos").cast("int").alias("cut_pos"),
        F.coalesce(F.col("cards_before_cut"), F.lit(0)).cast("long").alias("cards_before_cut"),
    )


def detect_changes(scan: PageScan, state: DataFrame, run: int | None = 40, max_pages: int = 999) -> DataFrame:
    """Per scan, the distinct new or re-priced links to refresh, in first-seen order.

    ``run=None`` switches the early stop off: every card of the usable pages counts.
    """
    return changes.links_to_refresh(classify_changes(scan, state, max_pages), run)


def scan_summary(scan: PageScan, state: DataFrame, max_pages: int = 999) -> DataFrame:
    """Per scan: pages stored, failed and usable; cards on usable pages by change.

    A page number counts as failed when any stored row of it lacks HTML or a 2xx status.
    """
    status = F.col("status_code")
    failed = ~F.col("has_html") | ~F.coalesce(status.between(200, 299), F.lit(False))
    pages = scan.versions.groupBy("scan_id").agg(
        F.count_distinct("page_no").cast("int").alias("pages_stored"),
        F.count_distinct(F.when(failed, F.col("page_no"))).cast("int").alias("failed_pages"),
    )
    usable = scan.usable_pages(max_pages).groupBy("scan_id").agg(F.count(F.lit(1)).cast("int").alias("usable_pages"))
    counts = classify_changes(scan, state, max_pages).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("change") == changes.NEW, 1)).alias("new_cards"),
        F.count(F.when(F.col("change") == changes.CHANGED, 1)).alias("changed_cards"),
        F.count(F.when(F.col("change") == changes.UNCHANGED, 1)).alias("unchanged_cards"),
    )
    joined = pages.join(usable, "scan_id", "left").join(counts, "scan_id", "left")
    zero = F.lit(0)
    return joined.select(
        "scan_id",
        "pages_stored",
        "failed_pages",
        F.coalesce("usable_pages", zero.cast("int")).alias("usable_pages"),
        *[F.coalesce(c, zero.cast("long")).alias(c) for c in ("cards", "new_cards", "changed_cards", "unchanged_cards")],
    )


def listing_lifespan(scan: PageScan) -> DataFrame:
    """Per link shown on any stored page: first and last time seen, scans and distinct prices."""
    shown = scan.all_cards.where(F.col("link").isNotNull())
    return shown.groupBy("link").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("scan_id").alias("scans"),
        F.count_distinct("price_text").alias("prices"),
    )


def time_on_market_by_model(scan: PageScan, listings: DataFrame, min_links: int = 1) -> DataFrame:
    """Per brand and model of the listings table: how long its ads stayed on listing pages.

    An ad's days on market run from its first to its last sighting on any stored page,
    in days with two decimals. Per (brand, model): ``links`` seen, ``median_days`` (the
    lower median) and ``max_days``; ads missing from listings are not attributed.
    """
    seen = listing_lifespan(scan)
    micros_per_day = 86_400_000_000
    days = F.round((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / micros_per_day, 2)
    owned = seen.join(listings.select("link", "brand", "model"), "link").select("brand", "model", days.alias("days"))
    medians = group_median(owned, ["brand", "model"], "days", min_count=min_links, count_name="links", median_name="median_days")
    longest = owned.groupBy("brand", "model").agg(F.max("days").alias("max_days"))
    return medians.join(longest, ["brand", "model"]).select("brand", "model", "links", "median_days", "max_days")


def unseen_listings(scan: PageScan, listings: DataFrame) -> DataFrame:
    """Listings whose link no stored listing page shows, candidates for sold or expired ads."""
    shown = scan.all_cards.where(F.col("link").isNotNull()).select("link").distinct()
    return listings.join(broadcast_if_small(shown), "link", "left_anti").select("link", "brand", "model", "location", "price")


def approx_unique_ads_per_day(scan: PageScan, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct links shown per UTC day, from a mergeable HyperLogLog sketch."""
    shown = scan.all_cards.where(F.col("link").isNotNull())
    return shown.groupBy(utc_date("fetched_at").alias("day")).agg(F.approx_count_distinct("link", rsd).alias("unique_links"))


def stale_state_links(scan: PageScan, state: DataFrame, recent_runs: int = 7) -> DataFrame:
    """Price-state links that no stored listing page of the last ``recent_runs`` runs shows.

    The state keeps every ad ever fetched; these links are the ones a crawler could stop
    comparing against. ``last_seen_scan`` is the newest run that showed the link, NULL
    if none did. The cut-off run is found as a top-k over the distinct run ids.
    """
    runs = scan.versions.select("scan_id").distinct()
    recent = runs.orderBy(F.col("scan_id").desc()).limit(recent_runs).agg(F.min("scan_id").alias("_since"))
    seen = scan.all_cards.where(F.col("link").isNotNull()).groupBy("link").agg(F.max("scan_id").alias("last_seen_scan"))
    since = recent.first()["_since"]
    stale = state.select("link", "price_text").join(seen, "link", "left")
    if since is not None:
        stale = stale.where(F.col("last_seen_scan").isNull() | (F.col("last_seen_scan") < since))
    return stale.select("link", "price_text", "last_seen_scan")


# ---- ad pages -------------------------------------------------------------------------


def extract_details(
    detail_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, distinct: bool = True, spread: bool = True
) -> DataFrame:
    """The fourteen raw fields of every stored ad page with HTML, identical repeats once.

    The status is not checked, so an error page gives a row of NULL fields. Pages are
    parsed where they are read; only the extracted rows are deduplicated, so no page
    HTML is shuffled. ``spread`` deals the rows of a table with few splits to all cores;
    turn it off for pages that are the result of a join.
    """
    fields = extract_fields("html", layout.detail_fields).alias("f")
    pages = detail_pages.where(F.col("html").isNotNull())
    rows = (spread_for_cpu(pages) if spread else pages).select(*DETAIL_KEY, fields)
    out = rows.select(*DETAIL_KEY, *[F.col(f"f.{n}").alias(n) for n in layout.detail_fields])
    return out.distinct() if distinct else out


def detail_prices(detail_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Price text of every stored ad page with HTML (reading stops at the price element)."""
    price = extract_fields("html", {"price_text": layout.detail_price}).alias("f")
    rows = spread_for_cpu(detail_pages.where(F.col("html").isNotNull())).select(*DETAIL_KEY, price)
    return rows.select(*DETAIL_KEY, F.col("f.price_text").alias("price_text"))


def detail_fetch_errors(detail_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Stored ad pages that failed or carry no ad, with the first reason that applies."""
    fields = extract_fields("html", layout.detail_fields)
    rows = spread_for_cpu(detail_pages).select(
        *DETAIL_KEY, "status_code", F.col("html").isNull().alias("_no_html"), fields.alias("f")
    )
    nothing = F.lit(True)
    for n in layout.detail_fields:
        nothing = nothing & F.col(f"f.{n}").isNull()
    reason = (
        F.when(F.col("_no_html"), F.lit("no_html"))
        .when(~is_ok_status(), F.lit("status"))
        .when(nothing, F.lit("empty"))
    )
    return rows.select(*DETAIL_KEY, "status_code", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def advance_price_state(state: DataFrame, detail_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every stored link kept; each link with a fetched ad page set to its latest page's price text."""
    return changes.advance_price_state(state, detail_prices(detail_pages, layout))


def card_detail_price_mismatch(scan: PageScan, detail_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per scan and link: the first card's price text where it differs from the ad page's."""
    cards = scan.cards.where(F.col("link").isNotNull())
    first_card = cards.groupBy("scan_id", "link").agg(
        F.min_by("price_text", F.struct("page_no", "pos")).alias("card_price_text")
    )
    prices = detail_prices(detail_pages, layout)
    latest = prices.groupBy("scan_id", "link").agg(
        F.max_by("price_text", F.struct("fetched_at", F.col("price_text").isNotNull(), "price_text")).alias(
            "detail_price_text"
        )
    )
    joined = first_card.join(latest, ["scan_id", "link"])
    return joined.where(~F.col("card_price_text").eqNullSafe(F.col("detail_price_text"))).select(
        "scan_id", "link", "card_price_text", "detail_price_text"
    )


# ---- entry points over a folder of stored tables ---------------------------------------


def _scan(spark: SparkSession, tables_dir: str) -> PageScan:
    return PageScan(read_table(spark, tables_dir, "index_pages"))


def run_extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_cards(_scan(spark, tables_dir))


def run_usable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_pages(_scan(spark, tables_dir))


def run_classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_changes(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"))


def run_cut_at_unchanged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_at_unchanged_run(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"))


def run_detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_changes(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"))


def run_changed_links_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scan, every distinct new or re-priced link on the usable pages, without the early stop."""
    return detect_changes(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"), run=None)


def run_scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_summary(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"))


def run_listing_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_lifespan(_scan(spark, tables_dir))


def run_time_on_market_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_on_market_by_model(_scan(spark, tables_dir), read_table(spark, tables_dir, "listings"))


def run_unseen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_listings(_scan(spark, tables_dir), read_table(spark, tables_dir, "listings"))


def run_approx_unique_ads_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_ads_per_day(_scan(spark, tables_dir))


def run_extract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_details(read_table(spark, tables_dir, "detail_pages"))


def run_detail_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail_fetch_errors(read_table(spark, tables_dir, "detail_pages"))


def run_advance_price_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advance_price_state(read_table(spark, tables_dir, "price_state"), read_table(spark, tables_dir, "detail_pages"))


def run_stale_state_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_state_links(_scan(spark, tables_dir), read_table(spark, tables_dir, "price_state"))


def run_card_detail_price_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_detail_price_mismatch(_scan(spark, tables_dir), read_table(spark, tables_dir, "detail_pages"))
