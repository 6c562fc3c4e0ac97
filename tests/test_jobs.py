"""The daily jobs: ingest writes the batch before the state, loads skip what they must,
the chain resumes after a stop, and an export tries every table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwatch.plans import jobs
from lotwatch.plans.analysis import ListingRulesBroken
from lotwatch.sources import versions
from lotwatch.sources.jdbc import ExportFailed, export_tables
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture()
def tables(spark):
    d = data_dir("sf0.01")
    return {t: read_table(spark, d, t) for t in ("index_pages", "detail_pages", "price_state", "listings", "raw_ads")}


def test_daily_run_resumes_after_a_stop(spark, tables, scratch):
    scan_id = jobs.newest_scan(tables["index_pages"])
    paths = jobs.DailyPaths(scratch)
    # a stop after the ingest step: the batch and state exist, nothing was loaded
    jobs.ingest_batch(spark, tables["index_pages"], tables["detail_pages"], tables["price_state"], scan_id, scan_id, paths)
    summary = jobs.daily_run(spark, tables["index_pages"], tables["detail_pages"], paths, scan_id, scan_id,
                             tables["price_state"], tables["listings"])
    assert {r.mart for r in summary.collect()} == set(jobs.MART_TABLES)
    again = jobs.daily_run(spark, tables["index_pages"], tables["detail_pages"], paths, scan_id, scan_id,
                           tables["price_state"], tables["listings"])
    assert sorted(summary.collect()) == sorted(again.collect())
    assert len(versions.list_versions(spark, paths.listings_root)) == 1


def test_export_tries_every_table_and_names_failures(spark):
    written = []

    def writer(name, df):
        if name.startswith("bad"):
            raise RuntimeError("refused")
        written.append(name)

    df = spark.range(1)
    with pytest.raises(ExportFailed) as err:
        export_tables({"bad_a": df, "good": df, "bad_b": df}, writer)
    assert written == ["good"] and set(err.value.failures) == {"bad_a", "bad_b"}


def test_ingest_ignores_an_abandoned_half_written_batch(spark, tables, scratch):
    import os

    scan_id = jobs.newest_scan(tables["index_pages"])
    paths = jobs.DailyPaths(scratch)
    # made up for the test: what a stop in the middle of writing batch 9 leaves behind
    os.makedirs(f"{paths.raw_root}/batch=9-abandoned")
    with open(f"{paths.raw_root}/batch=9-abandoned/part-00000.csv", "w", encoding="utf-8") as f:
        f.write("fetched_at,link\nnot,a complete batch\n")
    batch = jobs.ingest_batch(spark, tables["index_pages"], tables["detail_pages"], tables["price_state"], scan_id, 9, paths)
    assert batch is not None and batch.where(F.col("link") == "a complete batch").count() == 0
    assert versions.complete_version(spark, paths.raw_root, 9).path.endswith("abandoned") is False


def test_every_mart_is_tried_when_one_cannot_be_built(spark, tables, monkeypatch):
    def broken(listings):
        raise ValueError("no such column")

    monkeypatch.setitem(jobs.MART_TABLES, "gold_deals", broken)
    written = []
    with pytest.raises(ExportFailed) as err:
        jobs.publish_marts(spark, tables["listings"], lambda name, df: written.append((name, df.count())))
    assert set(err.value.failures) == {"gold_deals"} and len(written) == 3


@pytest.fixture(scope="module")
def newest_runs(spark):
    """The tables with the pages of the three newest runs only."""
    d = data_dir("sf0.01")
    found = {t: read_table(spark, d, t) for t in ("index_pages", "detail_pages", "price_state", "listings")}
    oldest = sorted(r.scan_id for r in found["index_pages"].select("scan_id").distinct().collect())[-3]
    return found | {t: found[t].where(F.col("scan_id") >= oldest) for t in ("index_pages", "detail_pages")}


def test_broken_listings_keep_the_old_marts(spark, newest_runs, scratch):
    tables = newest_runs
    scan_id, paths = jobs.newest_scan(tables["index_pages"]), jobs.DailyPaths(scratch)
    broken = tables["listings"].withColumn("km_driven", F.lit(0).cast("long"))
    with pytest.raises(ListingRulesBroken, match="bad_mileage"):
        jobs.daily_run(spark, tables["index_pages"], tables["detail_pages"], paths, scan_id, scan_id, tables["price_state"], broken)
    jobs.catch_up(spark, tables["index_pages"], tables["detail_pages"], jobs.DailyPaths(f"{scratch}/c"), tables["price_state"], broken)
    assert not versions.exists(spark, paths.marts_root) and not versions.exists(spark, f"{scratch}/c/marts")


def test_jobs_leave_nothing_in_the_cache(spark, newest_runs, scratch):
    tables = newest_runs
    spark.catalog.clearCache()
    scan_id, paths = jobs.newest_scan(tables["index_pages"]), jobs.DailyPaths(scratch)
    args = (spark, tables["index_pages"], tables["detail_pages"], paths)
    jobs.daily_run(*args, scan_id, scan_id, tables["price_state"], tables["listings"])
    jobs.catch_up(*args, tables["price_state"], tables["listings"])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
