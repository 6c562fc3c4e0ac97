"""Structured Streaming versions of the crawl and load jobs.

Stored tables arrive as Parquet files, or folders of them, in a landing folder (``<table>*.parquet``). Each
job reads them as a file stream, keeps its progress and operator state in a checkpoint
folder, and publishes results so that a stop and restart at any point neither loses
nor repeats an input row:

* ``stream_extract_details``: fields of arriving ad pages, appended to a Parquet sink;
* ``stream_fetch_counts``: hourly fetch counts per HTTP status;
* ``stream_price_state``: the crawler's link-to-price state, kept current;
* ``stream_upsert_listings``: raw batches applied to listings as they arrive;
* ``stream_deal_alerts``: new ads priced well below identical cars.

Results that change as data arrives (counts, states, tables) are written by
``foreachBatch`` as complete versions named after the micro-batch; readers take the
newest complete version (see ``lotwatch.sources.versions``). No watermark drops late
rows: every row counts, however late it arrives, so state is kept per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotwatch.functions import scoring
from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.operators import cleaning
from lotwatch.operators.joins import broadcast_if_small
from lotwatch.plans import crawl, loads, marts
from lotwatch.sources import versions
from lotwatch.sources.tables import read_table


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def read_stream(spark: SparkSession, landing: str, table: str, max_files: int | None = None) -> DataFrame:
    """The files ``<table>*.parquet`` of ``landing``, and those in folders of such a name, as a stream in arrival order."""
    arriving = f"{landing.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(arriving).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(arriving)


def process_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_or(spark: SparkSession, root: str, start: DataFrame | None) -> DataFrame | None:
    latest = versions.latest_version(spark, root)
    return spark.read.parquet(latest.path) if latest else start


def _merge_by_key(current: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    if current is None:
        return updates
    return current.join(updates.select(*key), key, "left_anti").unionByName(updates)


# ---- ad page fields --------------------------------------------------------------------


def stream_extract_details(
    spark: SparkSession, landing: str, paths: StreamPaths, layout: SiteLayout = DEFAULT_LAYOUT, max_files: int | None = None
) -> DataFrame:
    """Extract every arriving ad page into the output folder; returns the rows extracted so far.

    Identical repeated pages are emitted once: the stream keeps the (scan, link, fetch
    time) keys it has seen in its state, late pages included.
    """
    pages = read_stream(spark, landing, "detail_pages", max_files)
    fields = crawl.extract_details(pages, layout, distinct=False).dropDuplicates(crawl.DETAIL_KEY)
    process_available(fields.writeStream.format("parquet").option("path", paths.output), paths.checkpoint)
    return spark.read.parquet(paths.output)


# ---- hourly fetch counts -----------------------------------------------------------------


def stream_fetch_counts(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Fetched ad pages per UTC hour and HTTP status, late pages counted in their own hour."""
    pages = read_stream(spark, landing, "detail_pages", max_files)
    counts = pages.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status_code").agg(F.count(F.lit(1)).alias("pages"))
    table = counts.select(F.col("w.start").alias("window_start"), "status_code", "pages")

    def publish(batch: DataFrame, epoch: int) -> None:
        versions.write_attempt(batch, paths.output, epoch)

    process_available(table.writeStream.outputMode("complete").foreachBatch(publish), paths.checkpoint)
    return latest_or(spark, paths.output, spark.createDataFrame([], "window_start timestamp, status_code int, pages long"))


# ---- price state -----------------------------------------------------------------------


def stream_price_state(
    spark: SparkSession,
    landing: str,
    start_state: DataFrame,
    paths: StreamPaths,
    layout: SiteLayout = DEFAULT_LAYOUT,
    max_files: int | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """The price state kept current from arriving ad pages.

    Per link the stream's state holds the price of its latest fetch, so a late page with
    an older fetch time never overwrites a newer one. Each micro-batch writes only the
    links it changed, as a delta; every ``compact_every`` micro-batches the deltas are
    folded into a full snapshot. The state never stops growing, so a micro-batch costs
    what it changed, not the size of the state.
    """
    pages = read_stream(spark, landing, "detail_pages", max_files)
    prices = crawl.detail_prices(pages, layout)
    key = F.struct("fetched_at", F.col("price_text").isNotNull(), "price_text")
    latest = prices.groupBy("link").agg(F.max_by("price_text", key).alias("price_text"))
    base = start_state.select("link", "price_text")

    def publish(updates: DataFrame, epoch: int) -> None:
        versions.write_attempt(updates, f"{paths.output}/deltas", epoch)
        if (epoch + 1) % compact_every == 0:
            versions.write_attempt(current_price_state(spark, paths.output, base), f"{paths.output}/snapshots", epoch)

    process_available(latest.writeStream.outputMode("update").foreachBatch(publish), paths.checkpoint)
    return current_price_state(spark, paths.output, base)


def current_price_state(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The newest snapshot (else ``base``) with every later delta applied, newest delta winning."""
    snapshot = versions.latest_version(spark, f"{root}/snapshots")
    start = spark.read.parquet(snapshot.path) if snapshot else base
    since = snapshot.last_batch if snapshot else -1
    deltas = [v for v in versions.list_versions(spark, f"{root}/deltas") if v.last_batch > since]
    if not deltas:
        return start
    stacked = None
    for v in deltas:
        rows = spark.read.parquet(v.path).withColumn("_epoch", F.lit(v.last_batch))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    newest = stacked.groupBy("link").agg(F.max_by("price_text", "_epoch").alias("price_text"))
    return _merge_by_key(start, newest, ["link"])


# ---- listings upserts --------------------------------------------------------------------


def stream_upsert_listings(
    spark: SparkSession, landing: str, start: DataFrame, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Apply arriving raw batches to listings, in batch order, each exactly once.

    A micro-batch may hold several whole batches; they are applied together as they
    would be one by one. The table records the batches it includes, so a restarted stream
    skips those, and a batch that arrives late is applied.
    """
    raw = read_stream(spark, landing, "raw_ads", max_files)

    def apply(batch: DataFrame, epoch: int) -> None:
        loads.replay_batches(spark, batch, paths.output, start)

    process_available(raw.writeStream.foreachBatch(apply), paths.checkpoint)
    return latest_or(spark, paths.output, start)


# ---- deal alerts -----------------------------------------------------------------------

ALERT_DDL = "batch_id bigint, link string, price bigint, median_price bigint, diff_percentage double"


def stream_deal_alerts(
    spark: SparkSession,
    landing: str,
    listings: DataFrame,
    paths: StreamPaths,
    great: int = 85,
    max_files: int | None = None,
) -> DataFrame:
    """Alerts for arriving ads priced at or below ``great`` percent of identical cars' median.

    The medians come from the listings table, computed once and broadcast when their
    measured size allows. Per (batch, link) the stream keeps the
    preferred valid row in its state; each micro-batch re-checks the keys it changed and
    merges them into a new alerts version.
    """
    baseline = broadcast_if_small(marts.market_baseline(listings).select(*marts.PEER_KEYS, "median_price"))
    raw = read_stream(spark, landing, "raw_ads", max_files)
    survivors = cleaning.clean_listings(raw, per=("batch_id", "link"))

    def publish(updates: DataFrame, epoch: int) -> None:
        priced = updates.join(baseline, list(marts.PEER_KEYS))
        alerts = priced.where(F.col("price") * 100 <= F.col("median_price") * great).select(
            "batch_id",
            "link",
            "price",
            "median_price",
            scoring.pct_from_median("price", "median_price").alias("diff_percentage"),
        )
        current = latest_or(spark, paths.output, spark.createDataFrame([], ALERT_DDL))
        kept = current.join(updates.select("batch_id", "link"), ["batch_id", "link"], "left_anti")
        versions.write_attempt(kept.unionByName(alerts), paths.output, epoch)

    process_available(survivors.writeStream.outputMode("update").foreachBatch(publish), paths.checkpoint)
    return latest_or(spark, paths.output, spark.createDataFrame([], ALERT_DDL))


# ---- entry points over a folder of stored tables ---------------------------------------


def _paths(spark: SparkSession, name: str) -> StreamPaths:
    return StreamPaths(versions.scratch_folder(spark, name))


def run_stream_extract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_extract_details(spark, tables_dir, _paths(spark, "stream-details"))


def run_stream_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_fetch_counts(spark, tables_dir, _paths(spark, "stream-fetch-counts"))


def run_stream_price_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_price_state(spark, tables_dir, read_table(spark, tables_dir, "price_state"), _paths(spark, "stream-state"))


def run_stream_upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_upsert_listings(spark, tables_dir, read_table(spark, tables_dir, "listings"), _paths(spark, "stream-upserts"))


def run_stream_deal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_deal_alerts(spark, tables_dir, read_table(spark, tables_dir, "listings"), _paths(spark, "stream-alerts"))
