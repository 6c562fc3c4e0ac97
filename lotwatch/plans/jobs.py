"""The three daily jobs and the chain that runs them.

* ``ingest_batch`` (bronze): find the new and re-priced ads of one crawl run, extract
  their ad pages into a raw batch, write the batch, then advance the price state;
* ``load_batch`` (silver, in ``loads``): clean the batch and upsert it into listings;
* ``publish_marts`` (gold): recompute the four marts from the whole listings table and
  replace their published tables;
* ``catch_up``: the chain for every run that was missed, all of them solved together;
* ``daily_run``: the chain for one run. Every step writes to a path named after the
  batch and skips work whose output is already complete, so after a stop the chain is
  simply started again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.operators import changes
from lotwatch.operators.joins import broadcast_if_small, hold, releasing
from lotwatch.operators.pages import PageScan
from lotwatch.operators.partitions import spread_for_cpu
from lotwatch.plans import crawl, loads, marts, scan_replay
from lotwatch.plans.analysis import ListingRulesBroken, check_listings
from lotwatch.sources import csv_io, versions
from lotwatch.sources.jdbc import TableWriter, export_tables, parquet_writer
from lotwatch.sources.tables import read_table

# Published table of each mart.
MART_TABLES = {
    "gold_deals": marts.market_deals,
    "gold_regional": marts.regional_trends,
    "gold_depreciation": marts.depreciation,
    "gold_recommendations": marts.budget_recommendations,
}


@dataclass(frozen=True)
class DailyPaths:
    """Where a site's daily chain keeps its data; each run adds folders named after its batch."""

    root: str

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw"

    @property
    def state_root(self) -> str:
        return f"{self.root}/state"

    @property
    def listings_root(self) -> str:
        return f"{self.root}/listings"

    @property
    def marts_root(self) -> str:
        return f"{self.root}/marts"

    @property
    def catch_ups_root(self) -> str:
        """Raw batches of catch-ups: per catch-up, a folder with one batch folder per run."""
        return f"{self.root}/catch-ups"

    @property
    def planned_root(self) -> str:
        """Which runs each catch-up covers."""
        return f"{self.root}/planned"

    @property
    def finished_root(self) -> str:
        """Which catch-ups have ended."""
        return f"{self.root}/finished"


def refresh_batch(
    index_pages: DataFrame,
    detail_pages: DataFrame,
    state: DataFrame,
    scan_id: int,
    run: int | None = 40,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Raw rows of one crawl run: the fetched ad pages of its links to refresh.

    Columns: fetched_at and the fourteen raw fields (``link`` first among them).
    """
    scan = PageScan(index_pages.where(F.col("scan_id") == scan_id), layout)
    links = broadcast_if_small(crawl.detect_changes(scan, state, run).select("link"))
    pages = spread_for_cpu(detail_pages.where(F.col("scan_id") == scan_id)).join(links, "link", "left_semi")
    details = crawl.extract_details(pages, layout, spread=False)
    return details.select("fetched_at", "link", *[c for c in layout.detail_fields])


def ingest_batch(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    state: DataFrame,
    scan_id: int,
    batch_id: int,
    paths: DailyPaths,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame | None:
    """Write the raw batch of one crawl run, then the advanced price state.

    The batch is written before the state, so a stop between the two leaves the state
    unchanged and the next run re-detects the same ads. Each write goes to a folder of
    its own attempt and only a complete one (with Spark's ``_SUCCESS`` marker) counts,
    so a stop in the middle of a write never blocks or corrupts the rerun. Nothing is
    written when no ad changed. Returns the batch as written, or None.
    """
    done_state = versions.complete_version(spark, paths.state_root, batch_id)
    done_batch = versions.complete_version(spark, paths.raw_root, batch_id)
    if done_state is not None:
        return csv_io.read_raw_csv(spark, done_batch.path) if done_batch is not None else None
    with releasing():
        rows = hold(refresh_batch(index_pages, detail_pages, state, scan_id, layout=layout))
        if rows.isEmpty():
            return None
        if done_batch is None:
            csv_io.write_raw_batch(rows, versions.attempt_path(paths.raw_root, batch_id))
            done_batch = versions.complete_version(spark, paths.raw_root, batch_id)
        written = csv_io.read_raw_csv(spark, done_batch.path)
        fetched = written.select("link", "fetched_at", "price_text")
        advanced = changes.advance_price_state(state, fetched)
        csv_io.write_price_state(advanced, versions.attempt_path(paths.state_root, batch_id))
    return written


def publish_marts(spark: SparkSession, listings: DataFrame, writer: TableWriter) -> DataFrame:
    """Replace every mart's table with ``writer``; one summary row (mart, row_count) per mart.

    The listings table is read once and cached for the four marts, and row counts are
    observed while each table is written, so no mart is computed twice. Every mart is
    attempted; if any fails, ``ExportFailed`` names all the failed ones.
    """
    with releasing():
        cached = hold(listings)
        observed = {name: Observation(name) for name in MART_TABLES}

        def counted(name: str) -> DataFrame:
            return MART_TABLES[name](cached).observe(observed[name], F.count(F.lit(1)).alias("rows"))

        export_tables({name: partial(counted, name) for name in MART_TABLES}, writer)
    counts = [(name, int(obs.get["rows"])) for name, obs in observed.items()]
    return spark.createDataFrame(counts, "mart string, row_count long")


def daily_run(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    paths: DailyPaths,
    scan_id: int,
    batch_id: int,
    start_state: DataFrame,
    start_listings: DataFrame,
    writer: TableWriter | None = None,
) -> DataFrame:
    """Ingest one crawl run, load its batch, publish the marts; safe to start again after a stop.

    The marts are only replaced when the listings keep every rule; else ``ListingRulesBroken`` names the
    broken ones and the old marts stay. The state comes from the newest complete state folder, else ``start_state``; the
    listings from the newest complete version, else ``start_listings``.
    """
    latest_state = versions.latest_version(spark, paths.state_root)
    state = csv_io.read_price_state(spark, latest_state.path) if latest_state else start_state
    ingest_batch(spark, index_pages, detail_pages, state, scan_id, batch_id, paths)
    batch = versions.complete_version(spark, paths.raw_root, batch_id)
    batch_path = batch.path if batch is not None else versions.attempt_path(paths.raw_root, batch_id)
    outcome = loads.load_batch(spark, batch_path, paths.listings_root, batch_id, start=start_listings)
    table, _ = loads.current_table(spark, paths.listings_root, start_listings)
    if outcome.table is not None:
        table = outcome.table
    check_listings(table)
    return publish_marts(spark, table, writer or parquet_writer(paths.marts_root))


def catch_up(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    paths: DailyPaths,
    start_state: DataFrame,
    start_listings: DataFrame,
    writer: TableWriter | None = None,
) -> DataFrame:
    """Ingest and load every stored crawl run that is not finished yet, then refresh the marts.

    The result is that of running them one after the other, oldest first, each against the state that
    the one before it left; but all are solved together, and every table is written once. A catch-up
    first records which runs it covers. Then it writes one raw batch per run with changed links, the price state,
    the rejected rows and the listings, and last that it has ended. A step whose output is complete is skipped, so a
    restart goes on where the last attempt stopped and repeats no run. Returns the listings. The
    marts are only replaced when the listings keep every rule; broken rules are logged.
    """
    with releasing():
        ran = False
        while (number := _next_catch_up(spark, index_pages, paths)) is not None:
            _run_catch_up(spark, index_pages, detail_pages, paths, start_state, start_listings, number)
            versions.write_attempt(spark.range(1), paths.finished_root, number)
            ran = True
        table, _ = loads.current_table(spark, paths.listings_root, start_listings)
        if ran:
            publish_checked(spark, table, writer or parquet_writer(paths.marts_root))
    return table


def finished_scans(spark: SparkSession, paths: DailyPaths) -> DataFrame:
    """The ``scan_id`` of every run that a finished catch-up covered."""
    ended = {v.last_batch for v in versions.list_versions(spark, paths.finished_root)}
    done = [v.path for v in versions.list_versions(spark, paths.planned_root) if v.last_batch in ended]
    return spark.read.schema("scan_id long").parquet(*done) if done else spark.createDataFrame([], "scan_id long")


def publish_checked(spark: SparkSession, listings: DataFrame, writer: TableWriter) -> DataFrame | None:
    """Replace the marts if the listings keep every rule; else log every broken rule and return None."""
    try:
        check_listings(listings)
    except ListingRulesBroken as broken:
        logging.getLogger(__name__).warning("marts not replaced, the listings break rules: %s", broken)
        return None
    return publish_marts(spark, listings, writer)


def _next_catch_up(spark: SparkSession, index_pages: DataFrame, paths: DailyPaths) -> int | None:
    """The number of the catch-up to run: one that was stopped, or a new one for the runs not finished yet."""
    ended = {v.last_batch for v in versions.list_versions(spark, paths.finished_root)}
    planned = [v.last_batch for v in versions.list_versions(spark, paths.planned_root)]
    stopped = [number for number in planned if number not in ended]
    if stopped:
        return stopped[0]
    scans = index_pages.select("scan_id").where("scan_id is not null").distinct()
    pending = scans.join(F.broadcast(finished_scans(spark, paths)), "scan_id", "left_anti")
    newest = pending.agg(F.max("scan_id")).first()[0]
    if newest is None:
        return None
    latest = versions.latest_version(spark, paths.state_root)
    number = newest if latest is None else max(newest, latest.last_batch + 1)
    versions.write_attempt(pending.coalesce(1), paths.planned_root, number)
    return number


def _run_catch_up(
    spark: SparkSession,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    paths: DailyPaths,
    start_state: DataFrame,
    start_listings: DataFrame,
    number: int,
) -> None:
    """Write the raw batches, the price state and the listings of one catch-up, as far as they are missing."""
    if versions.complete_version(spark, paths.state_root, number) is None:
        scans = F.broadcast(spark.read.schema("scan_id long").parquet(versions.complete_version(spark, paths.planned_root, number).path))
        latest = versions.latest_version(spark, paths.state_root)
        state = csv_io.read_price_state(spark, latest.path) if latest else start_state
        # Every ad page is parsed once; only its fields are kept.
        details = hold(crawl.extract_details(detail_pages.join(scans, "scan_id", "left_semi")))
        events = hold(scan_replay.refreshes(spark, index_pages.join(scans, "scan_id", "left_semi"), details, state))
        if versions.complete_version(spark, paths.catch_ups_root, number) is None:
            rows = details.join(events.select("scan_id", "link"), ["scan_id", "link"], "left_semi").withColumnRenamed("scan_id", "batch_id")
            csv_io.write_raw_batches(rows, versions.attempt_path(paths.catch_ups_root, number))
        advanced = scan_replay.advance_by_runs(state, events)
        csv_io.write_price_state(advanced, versions.attempt_path(paths.state_root, number))
    raw = csv_io.read_raw_batches(spark, versions.complete_version(spark, paths.catch_ups_root, number).path)
    loads.write_rejected_batches(raw, paths.listings_root, number)
    loads.replay_batches(spark, raw, paths.listings_root, start_listings)


def newest_scan(index_pages: DataFrame) -> int:
    """The most recent crawl run among the stored pages."""
    return index_pages.agg(F.max("scan_id")).first()[0]


def run_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze job for the newest stored crawl run, against the stored price state."""
    index_pages = read_table(spark, tables_dir, "index_pages")
    scan_id = newest_scan(index_pages)
    paths = DailyPaths(versions.scratch_folder(spark, "daily"))
    batch = ingest_batch(
        spark, index_pages, read_table(spark, tables_dir, "detail_pages"), read_table(spark, tables_dir, "price_state"),
        scan_id, scan_id, paths,
    )
    return batch if batch is not None else spark.createDataFrame([], csv_io.raw_batch_schema())


def run_publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold job over the stored listings, publishing to Parquet tables in a fresh folder."""
    root = versions.scratch_folder(spark, "marts")
    return publish_marts(spark, read_table(spark, tables_dir, "listings"), parquet_writer(root))


def run_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain for the newest stored crawl run, from the stored state and listings."""
    index_pages = read_table(spark, tables_dir, "index_pages")
    scan_id = newest_scan(index_pages)
    return daily_run(
        spark,
        index_pages,
        read_table(spark, tables_dir, "detail_pages"),
        DailyPaths(versions.scratch_folder(spark, "daily")),
        scan_id,
        scan_id,
        read_table(spark, tables_dir, "price_state"),
        read_table(spark, tables_dir, "listings"),
    )


def run_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored crawl run, from the stored state and listings; returns the final listings."""
    return catch_up(
        spark,
        read_table(spark, tables_dir, "index_pages"),
        read_table(spark, tables_dir, "detail_pages"),
        DailyPaths(versions.scratch_folder(spark, "catch-up")),
        read_table(spark, tables_dir, "price_state"),
        read_table(spark, tables_dir, "listings"),
    )
