"""Streaming jobs fed in chunks, with a restart between chunks, equal their batch versions."""

from __future__ import annotations

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotwatch.operators.cleaning import clean_listings
from lotwatch.plans import crawl, marts
from lotwatch.sources.tables import read_table
from lotwatch.streaming import jobs
from tests.conftest import data_dir


def _stage(table: str, scale: str, key: str, chunks: int = 3, late_first: bool = True):
    """Split a stored table into chunk files by ``key``; newest chunk first when ``late_first``,
    so later arrivals carry older values."""
    src = pq.read_table(f"{data_dir(scale)}/{table}.parquet")
    values = sorted(set(src.column(key).to_pylist()))
    bounds = [values[len(values) * i // chunks] for i in range(chunks)] + [None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = pc.greater_equal(src.column(key), lo)
        if hi is not None:
            mask = pc.and_(mask, pc.less(src.column(key), hi))
        parts.append(src.filter(mask))
    return parts[::-1] if late_first else parts


def _feed_with_restarts(parts, table, run):
    """Land one chunk, run the job, land the next, run again on the same checkpoint..."""
    landing = tempfile.mkdtemp(prefix="landing-")
    result = None
    for i, part in enumerate(parts):
        pq.write_table(part, f"{landing}/{table}-{i:03d}.parquet")
        result = run(landing)
    return result


def _paths():
    return jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-"))


def _same(a, b):
    from collections import Counter

    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def test_extract_details_stream_equals_batch(spark):
    paths = _paths()
    got = _feed_with_restarts(_stage("detail_pages", "odd", "fetched_at"), "detail_pages",
                              lambda landing: jobs.stream_extract_details(spark, landing, paths, max_files=1))
    _same(got, crawl.extract_details(read_table(spark, data_dir("odd"), "detail_pages")))


def test_tables_stored_as_folders_arrive_whole(spark, scratch):
    # Made-up pages: a table in two folders, the second of which gets one more file later.
    page = '<span class="bcLastItem_x2">Car {}</span>'
    rows = spark.range(40).selectExpr("concat('link', id) link", "1L scan_id", "timestamp_seconds(id) fetched_at", "200 status_code", "id")
    rows = rows.withColumn("html", F.format_string(page.format("%d"), "id")).drop("id")
    paths = _paths()
    rows.where("fetched_at < timestamp_seconds(10)").repartition(3).write.parquet(f"{scratch}/detail_pages.parquet")
    rows.where("fetched_at >= timestamp_seconds(30)").write.parquet(f"{scratch}/detail_pages-2.parquet")
    assert jobs.stream_extract_details(spark, scratch, paths).count() == 20
    rows.where("fetched_at between timestamp_seconds(10) and timestamp_seconds(29)").coalesce(1).write.mode("append").parquet(f"{scratch}/detail_pages-2.parquet")
    _same(jobs.stream_extract_details(spark, scratch, paths), crawl.extract_details(rows))
    assert jobs.stream_fetch_counts(spark, scratch, _paths()).agg(F.sum("pages")).first()[0] == 40


def test_fetch_counts_stream_equals_batch(spark):
    paths = _paths()
    got = _feed_with_restarts(_stage("detail_pages", "odd", "fetched_at"), "detail_pages",
                              lambda landing: jobs.stream_fetch_counts(spark, landing, paths))
    pages = read_table(spark, data_dir("odd"), "detail_pages")
    want = pages.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "status_code").agg(
        F.count(F.lit(1)).alias("pages"))
    _same(got, want)


def test_price_state_stream_never_lets_late_pages_win(spark):
    d = data_dir("odd")
    start = read_table(spark, d, "price_state")
    paths = _paths()
    got = _feed_with_restarts(_stage("detail_pages", "odd", "fetched_at", chunks=5), "detail_pages",
                              lambda landing: jobs.stream_price_state(spark, landing, start, paths, max_files=1,
                                                                      compact_every=2))
    _same(got, crawl.advance_price_state(start, read_table(spark, d, "detail_pages")))


def test_deal_alert_stream_equals_batch(spark):
    d = data_dir("odd")
    listings = read_table(spark, d, "listings")
    paths = _paths()
    got = _feed_with_restarts(_stage("raw_ads", "odd", "fetched_at"), "raw_ads",
                              lambda landing: jobs.stream_deal_alerts(spark, landing, listings, paths))
    survivors = clean_listings(read_table(spark, d, "raw_ads"), per=("batch_id", "link"))
    base = marts.market_baseline(listings)
    want = survivors.join(base, list(marts.PEER_KEYS)).where(F.col("price") * 100 <= F.col("median_price") * 85).select(
        "batch_id", "link", "price", "median_price",
        F.round((F.col("price") - F.col("median_price")) / F.col("median_price") * 100, 1).alias("diff_percentage"))
    assert want.count() > 0
    _same(got, want)
