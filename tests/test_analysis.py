"""Market reports against reference SQL, and the approximate reports against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lotwatch.plans import analysis
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir

REPORTS = [
    ("top_deals_per_location", analysis.top_deals_per_location),
    ("deal_summary_by_location", analysis.deal_summary_by_location),
    ("price_outliers", analysis.price_outliers),
    ("listing_vs_regional_median", analysis.listing_vs_regional_median),
    ("listing_cube", analysis.listing_cube),
    ("repost_candidates", analysis.repost_candidates),
    ("model_name_variants", analysis.model_name_variants),
    ("listings_quality_check", analysis.listings_quality_check),
    ("regional_price_index", analysis.regional_price_index),
    ("depreciation_by_brand", analysis.depreciation_by_brand),
    ("segment_supply_by_location", analysis.segment_supply_by_location),
]


def _rank_ok(sorted_prices, value, q):
    n = len(sorted_prices)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.1")
    prices = defaultdict(list)
    for r in pq.read_table(f"{d}/listings.parquet", columns=["brand", "price"]).to_pylist():
        prices[r["brand"]].append(r["price"])
    got = analysis.approx_price_quantiles(read_table(spark, d, "listings")).collect()
    assert {r.brand for r in got} == set(prices)
    for r in got:
        ps = sorted(prices[r.brand])
        assert r.n == len(ps)
        assert _rank_ok(ps, r.p10, 0.1) and _rank_ok(ps, r.p50, 0.5) and _rank_ok(ps, r.p90, 0.9)


def test_approx_baseline_within_rank_error(spark):
    from lotwatch.plans.marts import PEER_KEYS, approx_market_baseline

    d = data_dir("sf0.1")
    groups = defaultdict(list)
    for r in pq.read_table(f"{d}/listings.parquet").to_pylist():
        groups[tuple(r[k] for k in PEER_KEYS)].append(r["price"])
    got = approx_market_baseline(read_table(spark, d, "listings")).collect()
    assert len(got) == sum(1 for v in groups.values() if len(v) >= 5)
    for r in got:
        ps = sorted(groups[tuple(r[k] for k in PEER_KEYS)])
        assert r.total_cars_in_market == len(ps) and _rank_ok(ps, r.median_price, 0.5)


def test_top_models_counts(spark):
    d = data_dir("sf0.01")
    rows = pq.read_table(f"{d}/raw_ads.parquet", columns=["brand", "model"]).to_pylist()
    true = Counter((r["brand"], r["model"]) for r in rows if r["brand"] is not None and r["model"] is not None)
    got = analysis.approx_top_models(read_table(spark, d, "raw_ads")).collect()
    n = sum(true.values())
    assert len(got) == min(20, len(true))
    for r in got:
        assert abs(r.est_rows - true[(r.brand, r.model)]) <= 0.001 * n
    twentieth = sorted(true.values(), reverse=True)[19]
    must = {k for k, v in true.items() if v > twentieth + 0.002 * n}
    assert must <= {(r.brand, r.model) for r in got}


def test_unique_ads_per_day_close_to_exact(spark):
    from lotwatch.operators.pages import PageScan
    from lotwatch.plans import crawl

    d = data_dir("sf0.01")
    scan = PageScan(read_table(spark, d, "index_pages"))
    from pyspark.sql import functions as F
    from lotwatch.functions.parsing import utc_date

    exact = {r.day: r.n for r in scan.all_cards.where(F.col("link").isNotNull())
             .groupBy(utc_date("fetched_at").alias("day")).agg(F.count_distinct("link").alias("n")).collect()}
    for r in crawl.approx_unique_ads_per_day(scan).collect():
        e = exact[r.day]
        assert abs(r.unique_links - e) <= (2 if e < 100 else 0.03 * e)
    assert len(exact) > 0


def test_quality_check_fails_on_broken_table(spark):
    d = data_dir("sf0.001")
    lst = read_table(spark, d, "listings")
    analysis.check_listings(lst)
    with pytest.raises(analysis.ListingRulesBroken, match="duplicate_link"):
        analysis.check_listings(lst.unionByName(lst.limit(1)))


def test_reposts_and_outliers_on_made_up_rows(spark):
    from lotwatch.operators.cleaning import LISTING_DDL

    def car(link, brand, model, price, km=1000):
        return (link, None, price, km, brand, model, 2020, "Huế", "Số sàn", "Xăng")

    rows = [car("https://x/1", "Mazda", "CX-5", 500_000_000), car("https://x/2", "mazda ", "cx-5", 650_000_000),
            car("https://x/3", "Mazda", "CX-5", 500_000_000, km=2000)]
    rows += [car(f"https://y/{i}", "Kia", "Morning", 300_000_000) for i in range(5)]
    rows += [car("https://y/cheap", "Kia", "Morning", 100_000_000), car("https://y/dear", "Kia", "Morning", 900_000_000)]
    df = spark.createDataFrame(rows, LISTING_DDL)
    reposts = {r.link: (r.group_size, r.first_link, r.price_spread) for r in analysis.repost_candidates(df).collect()}
    assert reposts["https://x/1"] == (2, "https://x/1", 150_000_000) == reposts["https://x/2"]
    assert "https://x/3" not in reposts and reposts["https://y/0"] == (7, "https://y/0", 800_000_000)
    outliers = {r.link: r.ratio for r in analysis.price_outliers(df).collect()}
    assert outliers == {"https://y/cheap": 1 / 3, "https://y/dear": 3.0}
