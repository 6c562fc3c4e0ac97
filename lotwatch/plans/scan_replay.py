"""Replaying stored crawl runs in order against an evolving price state.

Run s sees the state left by runs 1..s-1: a link takes the price of its latest refresh
in an earlier run, else its stored price. Which links run s refreshes depends on that
state (and, through the early stop, on every card of the run). So the refresh sets R
satisfy R = F(R), where F recomputes every run's refresh set from the states that R
implies; since run s's set depends only on earlier runs, this fixed point is unique and
equals the run-by-run result.

The job iterates F over all runs at once, in parallel, until nothing changes. After k
passes the first k runs are final, and in practice a few passes suffice, because a
link's state only changes through its own (rare) refreshes. Each pass recomputes only
the runs after the earliest run that changed in the pass before, and the refresh sets
are checkpointed each pass so the plan stays short.

Within a pass, the state a card sees is found without pairing cards with refreshes:
cards and refresh events of a link are put on one timeline ordered by run, and each
card takes the last event before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.operators import changes
from lotwatch.operators.joins import hold
from lotwatch.operators.pages import PageScan
from lotwatch.plans import crawl
from lotwatch.sources import versions
from lotwatch.sources.tables import read_table

REFRESH_DDL = "scan_id bigint, link string"
CARD_COLUMNS = ["scan_id", "page_no", "pos", "link", "price_text"]


def _latest_fetch_per_scan(prices: DataFrame) -> DataFrame:
    key = F.struct("fetched_at", F.col("price_text").isNotNull(), "price_text")
    return prices.groupBy("scan_id", "link").agg(F.max_by("price_text", key).alias("price_text"))


def _classify_against_events(cards: DataFrame, base: DataFrame, events: DataFrame) -> DataFrame:
    """Cards with their change against the stored state overridden by earlier refreshes."""
    timeline = cards.select(
        "scan_id", "link", F.lit(0).alias("_kind"), "page_no", "pos", "price_text", F.lit(None).cast("struct<p:string>").alias("_event")
    ).unionByName(
        events.select(
            "scan_id", "link", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("page_no"),
            F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("price_text"),
            F.struct(F.col("price_text").alias("p")).alias("_event"),
        )
    )
    w = Window.partitionBy("link").orderBy("scan_id", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = timeline.select("*", F.last("_event", ignorenulls=True).over(w).alias("_before")).where(F.col("_kind") == 0)
    joined = seen.join(base.select("link", F.col("price_text").alias("_stored"), F.lit(True).alias("_in_state")), "link", "left")
    known = F.col("_before").isNotNull() | F.col("_in_state").isNotNull()
    state_price = F.when(F.col("_before").isNotNull(), F.col("_before.p")).otherwise(F.col("_stored"))
    change = (
        F.when(~known, F.lit(changes.NEW))
        .when(F.coalesce(state_price == F.col("price_text"), F.lit(False)), F.lit(changes.UNCHANGED))
        .otherwise(F.lit(changes.CHANGED))
    )
    return joined.select("scan_id", "page_no", "pos", "link", "price_text", change.alias("change"))


def refreshes(
    spark: SparkSession,
    index_pages: DataFrame,
    prices: DataFrame,
    state: DataFrame,
    run: int | None = 40,
    max_pages: int = 999,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Every link that a run refreshes and has an ad page for: scan_id, link and price_text.

    The runs of ``index_pages`` follow each other in the order of scan_id. For each, the links
    to refresh are detected against the state that the runs before it left, and each of them
    with an ad page fetched in that run takes the page's price text. ``prices`` has the price text of the
    ad pages: scan_id, link, fetched_at and price_text.
    """
    cards = hold(PageScan(index_pages, layout).usable_cards(max_pages).select(*CARD_COLUMNS))
    base = hold(changes.relevant_state(state, cards).select("link", "price_text"))
    fetched = hold(_latest_fetch_per_scan(prices))
    return settle(spark, cards, base, fetched, run).join(fetched, ["scan_id", "link"])


def settle(spark: SparkSession, cards: DataFrame, base: DataFrame, fetched: DataFrame, run: int | None) -> DataFrame:
    """The links that each run would refresh: scan_id and link, with or without an ad page.

    ``cards`` are the cards on usable pages, ``base`` the stored state and ``fetched`` the price text per run and ad page.
    """
    versions.shared_checkpoint_dir(spark)
    runs = cards.select("scan_id").distinct().count()
    refresh = spark.createDataFrame([], REFRESH_DDL)
    frontier = None  # runs up to and including the frontier are final
    for _ in range(runs + 1):
        events = refresh.join(fetched, ["scan_id", "link"])
        todo = cards if frontier is None else cards.where(F.col("scan_id") > frontier)
        classified = _classify_against_events(todo, base, events)
        fresh = changes.links_to_refresh(classified, run).select("scan_id", "link")
        if frontier is not None:
            fresh = refresh.where(F.col("scan_id") <= frontier).unionByName(fresh)
        fresh = fresh.checkpoint(eager=True)
        diff = fresh.withColumn("_new", F.lit(True)).join(
            refresh.withColumn("_old", F.lit(True)), ["scan_id", "link"], "full_outer"
        ).where(F.col("_new").isNull() | F.col("_old").isNull())
        first_changed = diff.agg(F.min("scan_id")).first()[0]
        refresh = fresh
        if first_changed is None:
            break
        frontier = first_changed
    return refresh


def advance_by_runs(state: DataFrame, events: DataFrame) -> DataFrame:
    """The state after the runs of ``events`` (see ``refreshes``), with each link's refresh count."""
    last = events.groupBy("link").agg(
        F.max_by("price_text", "scan_id").alias("_new_price"), F.count(F.lit(1)).cast("int").alias("refreshed")
    )
    final = state.select("link", F.col("price_text").alias("_stored")).join(last, "link", "full_outer")
    return final.select(
        "link",
        F.when(F.col("refreshed").isNotNull(), F.col("_new_price")).otherwise(F.col("_stored")).alias("price_text"),
        F.coalesce(F.col("refreshed"), F.lit(0)).cast("int").alias("refreshed"),
    )


def replay_scans(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    state: DataFrame,
    run: int | None = 40,
    max_pages: int = 999,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The state after every stored run in scan order, with each link's refresh count."""
    prices = crawl.detail_prices(detail_pages, layout)
    return advance_by_runs(state, refreshes(spark, index_pages, prices, state, run, max_pages, layout))


def tune_early_stop(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    state: DataFrame,
    lengths: tuple[int, ...] = (10, 20, 40, 80, 160),
    max_pages: int = 999,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """What the crawl would have read and found with other early stops: a row per run length, 0 for no stop.

    Every length replays all runs from the same stored state and lives with what it missed: a link that one run stops
    short of is still new to the next. missed_links are pairs of run and link that only the replay without a stop finds.
    """
    scan = PageScan(index_pages, layout)
    pages = hold(scan.usable_pages(max_pages).select("scan_id", "page_no"))
    cards = hold(scan.usable_cards(max_pages).select(*CARD_COLUMNS))
    base = hold(changes.relevant_state(state, cards).select("link", "price_text"))
    fetched = hold(_latest_fetch_per_scan(crawl.detail_prices(detail_pages, layout)))
    everything = settle(spark, cards, base, fetched, None)
    report = _stop_report(0, pages, pages.select("scan_id", F.lit(None).cast("int").alias("cut_page")).distinct(), everything, everything)
    for length in lengths:
        found = settle(spark, cards, base, fetched, length)
        classified = _classify_against_events(cards, base, found.join(fetched, ["scan_id", "link"]))
        report = report.unionByName(_stop_report(length, pages, changes.unchanged_run_cut(classified, length), found, everything))
    return report


def _stop_report(length: int, pages: DataFrame, cuts: DataFrame, found: DataFrame, everything: DataFrame) -> DataFrame:
    read = pages.join(cuts, "scan_id", "left").where("cut_page is null or page_no <= cut_page").agg(F.count("*").alias("pages_read"))
    stopped = cuts.agg(F.count("cut_page").alias("stopped_scans"))
    changed = found.agg(F.count("*").alias("changed_links"))
    missed = everything.join(found, ["scan_id", "link"], "left_anti").agg(F.count("*").alias("missed_links"))
    # Each side is one row of totals.
    row = read.join(stopped).join(changed).join(missed)
    return row.select(F.lit(length).alias("stop_after"), "*")


def run_tune_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_early_stop(spark, *(read_table(spark, tables_dir, t) for t in ("index_pages", "detail_pages", "price_state")))


def run_replay_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_scans(
        spark,
        read_table(spark, tables_dir, "index_pages"),
        read_table(spark, tables_dir, "detail_pages"),
        read_table(spark, tables_dir, "price_state"),
    )
