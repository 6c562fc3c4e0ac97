"""The listing marts against their reference SQL, and hand-made boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwatch.plans import marts
from lotwatch.sources.tables import read_table

from lotwatch.operators.cleaning import LISTING_DDL

MART_QUERIES = [
    ("market_baseline", marts.market_baseline),
    ("market_deals", marts.market_deals),
    ("regional_stats", marts.regional_stats),
    ("regional_trends", marts.regional_trends),
    ("yearly_medians", marts.yearly_medians),
    ("depreciation", marts.depreciation),
    ("segment_price_bounds", marts.segment_price_bounds),
    ("score_listings", marts.score_listings),
    ("budget_recommendations", marts.budget_recommendations),
]


def _listings(spark, rows):
    """Made-up listings given as (link, price_millions, year, km), all in one peer group."""
    full = [
        (link, None, m * 1_000_000, km, "Mazda", "CX-5", year, "Huế", "Tự động", "Xăng")
        for link, m, year, km in rows
    ]
    return spark.createDataFrame(full, LISTING_DDL)


def test_deal_bounds_are_inclusive(spark):
    prices = [850, 851, 950, 951, 1000, 1001, 1149, 1150, 1200]
    df = _listings(spark, [(f"https://x/{p}", p, 2020, 1) for p in prices])
    got = {r.price // 1_000_000: (r.median_price, r.diff_percentage, r.deal_label) for r in marts.market_deals(df).collect()}
    assert all(v[0] == 1_000_000_000 for v in got.values())
    assert [got[p][1] for p in prices] == [-15.0, -14.9, -5.0, -4.9, 0.0, 0.1, 14.9, 15.0, 20.0]
    labels = [got[p][2][:5] for p in prices]
    assert labels == ["Great", "Good ", "Good ", "Marke", "Marke", "Marke", "Marke", "Overp", "Overp"]


def test_lower_median_and_small_groups(spark):
    df = _listings(spark, [(f"https://x/{p}", p, 2020, 1) for p in (100, 200, 300, 400, 500, 600)])
    df = df.unionByName(_listings(spark, [(f"https://y/{p}", p, 2019, 1) for p in (1, 2, 3, 4)]))
    base = marts.market_baseline(df).collect()
    assert [(r.year, r.median_price, r.total_cars_in_market) for r in base] == [(2020, 300_000_000, 6)]


def test_regional_ranks_share_ties(spark):
    rows = []
    for model, count in zip("ABCDEF", (9, 7, 6, 6, 5, 4)):
        rows += [(f"https://x/{model}{i}", None, 100_000_000, 1, "B", model, 2020, "Huế", "Số sàn", "Xăng") for i in range(count)]
    got = marts.regional_trends(spark.createDataFrame(rows, LISTING_DDL)).orderBy("model").collect()
    assert [(r.model, r.rank_in_region) for r in got] == [("A", 1), ("B", 2), ("C", 3), ("D", 3)]


def test_depreciation_pairs_with_next_kept_year(spark):
    spec = {2024: [800, 800, 900], 2023: [1, 2], 2022: [600, 640, 700], 2021: [700, 700, 700]}
    rows = [(f"https://x/{y}-{i}", p, y, 1) for y, ps in spec.items() for i, p in enumerate(ps)]
    got = {r.year: r for r in marts.depreciation(_listings(spark, rows)).collect()}
    assert set(got) == {2024, 2022}
    assert (got[2024].older_year, got[2024].year_gap, got[2024].depreciation_per_year_pct) == (2022, 2, 10.0)
    assert (got[2022].older_year, got[2022].depreciation_per_year_pct) == (2021, -9.38)


def test_recommendation_scores(spark):
    rows = [("https://x/a", 100, 2026, 5000), ("https://x/b", 200, 2023, 50000), ("https://x/c", 300, 2017, 10000),
            ("https://x/d", 400, 2028, 90000), ("https://x/e", 50, 2025, 40000)]
    got = {r.link[-1]: r for r in marts.score_listings(_listings(spark, rows)).collect()}
    assert "e" not in got  # exactly 20,000 km a year is not lightly used
    assert (got["a"].score_year, got["a"].score_usage, got["a"].score_value, got["a"].total_score) == (36, 40.0, 20.0, 96.0)
    assert (got["b"].score_year, got["b"].score_usage, got["b"].score_value, got["b"].total_score) == (24, 20.0, 10.0, 54.0)
    assert (got["c"].score_year, got["c"].score_usage, got["c"].score_value, got["c"].total_score) == (0, 40.0, 0.0, 40.0)
    assert (got["d"].score_year, got["d"].score_usage, got["d"].score_value, got["d"].total_score) == (44, 40.0, 10.0, 94.0)


def test_deals_plan_broadcasts_baseline(spark, sf001):
    plan = marts.market_deals(read_table(spark, sf001, "listings"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_marts_limit_groups_before_the_shuffle(spark, sf001):
    listings = read_table(spark, sf001, "listings")
    for build in (marts.regional_trends, marts.budget_recommendations):
        assert "WindowGroupLimit" in _executed_plan(build(listings))


def test_marts_and_cleaning_run_no_python(spark, sf001):
    from lotwatch.operators.cleaning import clean_listings

    listings = read_table(spark, sf001, "listings")
    built = [b(listings) for b in (marts.market_deals, marts.regional_trends, marts.depreciation, marts.budget_recommendations)]
    built.append(clean_listings(read_table(spark, sf001, "raw_ads")))
    for df in built:
        plan = _executed_plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_baseline_join_falls_back_to_shuffle_above_the_limit(spark, sf01):
    listings = read_table(spark, sf01, "listings")
    base = marts.market_baseline(listings)
    hinted = marts.attach_baseline(listings, base)
    unhinted = marts.attach_baseline(listings, base, max_broadcast_rows=0)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString()
    assert sorted(unhinted.collect()) == sorted(hinted.collect())
