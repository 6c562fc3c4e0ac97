"""What became of each ad: its dated versions, whether it is still listed, reposts, and ads the crawler lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import parsing, rules
from lotwatch.operators.cleaning import LISTING_COLUMNS, clean_listings, valid_row_per_key
from lotwatch.operators.joins import broadcast_if_small, hold
from lotwatch.operators.pages import PageScan
from lotwatch.plans.marts import PEER_KEYS
from lotwatch.sources import csv_io, versions
from lotwatch.sources.tables import read_table

VERSION_COLUMNS = [c for c in LISTING_COLUMNS if c != "link"]


def listing_history(raw: DataFrame) -> DataFrame:
    """Every ad as dated versions, from all valid raw rows in the order they were fetched.

    A version holds while none of the listing columns changes; valid_to is the start of the next one,
    NULL for the newest, so the versions of a link leave no gap and never overlap. Rows that
    were loaded late fall into place. Invalid rows are ignored and end no version.
    """
    rows = clean_listings(raw, per=("link", "fetched_at"))
    order = Window.partitionBy("link").orderBy("fetched_at")
    values = F.struct(*VERSION_COLUMNS)
    starts = rows.withColumn("_before", F.lag(values).over(order)).where(~F.col("_before").eqNullSafe(values))
    return starts.select(
        "link",
        F.row_number().over(order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        *VERSION_COLUMNS,
    )


def listings_at(history: DataFrame, moment: str) -> DataFrame:
    """The listings as they stood at a moment, such as ``'2026-04-01 00:00:00'``: one row per ad known by then."""
    at = F.lit(moment).cast("timestamp")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*LISTING_COLUMNS)


def track_availability(scan: PageScan, detail_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Per ad: the last run that showed it, and the run that found it removed.

    An ad counts as removed in a run that fetched its page with status 404 and never with success. Only
    a removal in or after the last run that showed the ad counts, so one shown again is listed again.
    status is 'removed', 'listed' or, for an ad that no stored page shows, 'unseen'.
    """
    seen = scan.all_cards.where("link is not null").groupBy("link").agg(F.max("scan_id").alias("last_seen_scan"))
    removals = (
        detail_pages.groupBy("link", "scan_id")
        .agg(F.max(F.coalesce(F.col("status_code") == 404, F.lit(False))).alias("gone"), F.max(F.coalesce(F.col("status_code").between(200, 299), F.lit(False))).alias("there"))
        .select("link", F.when(F.col("gone") & ~F.col("there"), F.col("scan_id")).alias("removal"))
    )
    # A row per link of any source; those without a removal keep the link in the result.
    known = removals.unionByName(listings.select("link", F.lit(None).cast("long").alias("removal")))
    removed = F.min(F.when(F.col("last_seen_scan").isNull() | (F.col("removal") >= F.col("last_seen_scan")), F.col("removal")))
    status = F.when(F.col("removed_scan").isNotNull(), "removed").when(F.col("last_seen_scan").isNotNull(), "listed").otherwise("unseen")
    return (
        known.distinct()
        .join(seen, "link", "full_outer")
        .groupBy("link")
        .agg(F.max("last_seen_scan").alias("last_seen_scan"), removed.alias("removed_scan"))
        .withColumn("status", status)
    )


def _any_scheme(link: str) -> F.Column:
    return F.regexp_replace(link, "^https?:", "")


def lost_ads(state: DataFrame, raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Ads that the price state marks as fetched but that reached neither a raw batch nor the listings.

    Only ads that the listing rules could have let in count, as far as the state tells: a web link and a
    price in range. Links are compared without ``http:`` or ``https:``.
    """
    wanted = state.select("link", parsing.parse_price("price_text").alias("price")).where(rules.is_http_url("link") & rules.price_in_range("price"))
    arrived = raw.select("link").unionByName(listings.select("link")).select(_any_scheme("link").alias("_name")).distinct()
    return wanted.withColumn("_name", _any_scheme("link")).join(arrived, "_name", "left_anti").select("link", "price")


def recover_lost_ads(spark: SparkSession, state: DataFrame, raw: DataFrame, listings: DataFrame, state_root: str) -> DataFrame:
    """Take the lost ads out of the price state, so that the crawler fetches them again; returns them.

    The new state is written as the next version under ``state_root``, and the one before stays as it is.
    """
    lost = lost_ads(state, raw, listings)
    found = spark.read.parquet(versions.publish(lost, f"{state_root.rstrip('/')}_lost", _next_number(spark, state_root)))
    csv_io.write_price_state(state.join(found, "link", "left_anti"), versions.attempt_path(state_root, _next_number(spark, state_root)))
    return found


def _next_number(spark: SparkSession, root: str) -> int:
    latest = versions.latest_version(spark, root)
    return 0 if latest is None else latest.last_batch + 1


def trace_reposts(raw: DataFrame, min_percent: int = 60, max_km: int = 1_000) -> DataFrame:
    """Ads for a car that was advertised before under another link, with the most similar earlier ad.

    Both ads name the same car and province, the later one has up to ``max_km`` more on the clock, and their titles
    share at least ``min_percent`` of their distinct words, whatever the case. Of equally similar ads the latest
    counts, then the smallest link. An ad without a title matches nothing, nor does the same ad under http and https.

    Two titles this similar share one of their rarest words, however the rest is worded. Ads therefore meet only by
    car, mileage step and one of those words, never all ads of a common model.
    """
    car = [*PEER_KEYS, "location"]
    words = F.array_distinct(F.split(F.lower("title"), " "))
    ads = hold(
        valid_row_per_key(raw, newest=False).where(F.length("title") > 0).select("link", "fetched_at", "price", "km_driven", *car, words.alias("_words"))
    )
    # Words are ranked with nothing but their link: with all of the ad beside each word, the sort would hold it once per word.
    spelled = ads.select("link", F.size("_words").alias("_size"), F.explode("_words").alias("_word"))
    counts = spelled.groupBy("_word").agg(F.count("*").alias("_count"))
    rarest = F.row_number().over(Window.partitionBy("link").orderBy("_count", "_word"))
    must_share = F.floor((F.col("_size") * min_percent + 99) / 100)
    ranked = spelled.join(broadcast_if_small(counts), "_word").withColumn("_rank", rarest)
    keyed = ads.join(ranked.where(F.col("_rank") <= F.col("_size") - must_share + 1).select("link", "_word"), "link")

    step = F.floor(F.col("km_driven") / (max_km + 1))
    later = keyed.withColumn("_step", step)
    earlier = keyed.select(
        *car, "_word", F.explode(F.array(step, step + 1)).alias("_step"), F.col("link").alias("previous_link"),
        F.col("fetched_at").alias("previous_posted_at"), F.col("price").alias("previous_price"),
        F.col("km_driven").alias("_km"), F.col("_words").alias("_others"),
    )
    shared = F.size(F.array_intersect("_words", "_others"))
    pairs = later.join(earlier, [*car, "_word", "_step"]).where(
        (F.col("previous_posted_at") < F.col("fetched_at"))
        & (F.col("km_driven") - F.col("_km")).between(0, max_km)
        & (_any_scheme("link") != _any_scheme("previous_link"))
    )
    alike = pairs.withColumn("_shared", shared).withColumn("_union", F.size("_words") + F.size("_others") - F.col("_shared"))
    alike = alike.where(F.col("_shared") * 100 >= F.col("_union") * min_percent)
    order = F.struct(
        (-F.col("_shared") / F.col("_union")).alias("less"), (-F.unix_micros("previous_posted_at")).alias("age"),
        "previous_link", "previous_posted_at", "previous_price",
    )
    best = alike.groupBy("link", "fetched_at", "price").agg(F.min(order).alias("_best"))
    return best.select(
        "link", "_best.previous_link", (-F.col("_best.less")).alias("similarity"), F.col("fetched_at").alias("posted_at"),
        "_best.previous_posted_at", "price", "_best.previous_price",
    )


def run_trace_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_reposts(read_table(spark, tables_dir, "raw_ads"))


def run_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_history(read_table(spark, tables_dir, "raw_ads"))


def run_track_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_pages, detail_pages, listings = (read_table(spark, tables_dir, t) for t in ("index_pages", "detail_pages", "listings"))
    return track_availability(PageScan(index_pages), detail_pages, listings)


def run_recover_lost_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost ads of the stored price state, with a new state written to a fresh folder."""
    state, raw, listings = (read_table(spark, tables_dir, t) for t in ("price_state", "raw_ads", "listings"))
    return recover_lost_ads(spark, state, raw, listings, f"{versions.scratch_folder(spark, 'recovered')}/state")
