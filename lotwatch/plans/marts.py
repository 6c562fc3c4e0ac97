"""The analytical marts over the whole listings table.

* market deals: each listing against the median of identical cars;
* regional trends: the most-listed models of each location;
* depreciation: price lost per model year of each car line;
* budget recommendations: the best five lightly used cars in each price band;

plus the intermediate tables each of them is built from, which are useful on their
own (baselines, regional statistics, yearly medians, scores, band bounds).

Every function takes the listings DataFrame and returns a lazy DataFrame;
``run_*`` functions read the table from a folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import scoring
from lotwatch.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from lotwatch.operators.medians import group_median, group_median_approx
from lotwatch.operators.windows import pair_with_older, top_n, top_with_ties
from lotwatch.sources.tables import read_table

# Identical cars: the peer group of a listing.
PEER_KEYS = ("brand", "model", "year", "transmission", "fuel_type")
# A car line: identical cars of any model year.
LINE_KEYS = ("brand", "model", "transmission", "fuel_type")
REGION_KEYS = ("location", "brand", "model")


def market_baseline(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Lower median price and count of each peer group with at least ``min_count`` listings."""
    return group_median(
        listings, PEER_KEYS, min_count=min_count, count_name="total_cars_in_market", median_name="median_price"
    ).select(*PEER_KEYS, "median_price", "total_cars_in_market")


def approx_market_baseline(listings: DataFrame, min_count: int = 5, accuracy: int = 10_000) -> DataFrame:
    """``market_baseline`` with a sketch median: one aggregation, no per-value shuffle."""
    return group_median_approx(
        listings,
        PEER_KEYS,
        min_count=min_count,
        count_name="total_cars_in_market",
        median_name="median_price",
        accuracy=accuracy,
    ).select(*PEER_KEYS, "median_price", "total_cars_in_market")


def attach_baseline(
    listings: DataFrame, baseline: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Listings of kept peer groups with their group's median (inner join on the peer keys).

    The baseline has one row per kept group; it is broadcast when its measured size
    allows, so the listings are never shuffled by a possibly skewed peer key.
    """
    return listings.join(broadcast_if_small(baseline, max_broadcast_rows), list(PEER_KEYS), "inner")


def priced_against_peers(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Every listing of a kept peer group with ``median_price``, ``diff_percentage`` and ``deal_label``."""
    joined = attach_baseline(listings, market_baseline(listings, min_count))
    return joined.select(
        "*",
        scoring.pct_from_median("price", "median_price").alias("diff_percentage"),
        scoring.deal_label("price", "median_price").alias("deal_label"),
    )


def market_deals(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Deal label of every listing against the lower median of identical cars."""
    return priced_against_peers(listings, min_count).select(
        "link",
        "location",
        "brand",
        "model",
        "year",
        "transmission",
        "price",
        "median_price",
        "diff_percentage",
        "deal_label",
    )


def regional_stats(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Count and lower median price of each brand and model in each location."""
    return group_median(
        listings, REGION_KEYS, min_count=min_count, count_name="total_listings", median_name="regional_median_price"
    )


def regional_trends(listings: DataFrame, min_count: int = 5, k: int = 3) -> DataFrame:
    """The ``k`` most-listed brand and model pairs of each location, ties sharing a rank."""
    ranked = top_with_ties(regional_stats(listings, min_count), ["location"], "total_listings", k, "rank_in_region")
    return ranked.select(
        "location",
        F.col("rank_in_region").cast("int").alias("rank_in_region"),
        "brand",
        "model",
        "total_listings",
        "regional_median_price",
    )


def yearly_medians(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Lower median price and count per car line and model year."""
    return group_median(
        listings, (*LINE_KEYS, "year"), min_count=min_count, count_name="total_cars", median_name="median_price"
    ).select(*LINE_KEYS, "year", "median_price", "total_cars")


def depreciation(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Yearly price loss of each model year against the next older kept year of its line."""
    paired = pair_with_older(yearly_medians(listings, min_count), LINE_KEYS)
    gap = (F.col("year") - F.col("older_year")).cast("int")
    return paired.select(
        *LINE_KEYS,
        "year",
        "median_price",
        "older_year",
        "older_price",
        gap.alias("year_gap"),
        scoring.annual_depreciation("median_price", "older_price", gap).alias("depreciation_per_year_pct"),
    )


def lightly_used(listings: DataFrame, current_year: int = 2026, max_km_per_year: int = 20_000) -> DataFrame:
    """Listings driven less than ``max_km_per_year`` a year, with band, age and yearly mileage."""
    age = scoring.vehicle_age("year", current_year)
    return (
        listings.select(
            "*",
            scoring.budget_segment("price").alias("budget_segment"),
            age.alias("age"),
            scoring.km_per_year("km_driven", age).alias("km_per_year"),
        )
        .where(F.col("km_per_year") < max_km_per_year)
    )


def segment_price_bounds(listings: DataFrame, current_year: int = 2026) -> DataFrame:
    """Number, lowest and highest price of the lightly used listings of each budget band."""
    return lightly_used(listings, current_year).groupBy("budget_segment").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def scored_listings(listings: DataFrame, current_year: int = 2026) -> DataFrame:
    """Lightly used listings with their age, usage and value scores and the total.

    The band bounds are an aggregate of at most one row per band, so joining them back
    is a broadcast of a handful of rows rather than a window that would put each whole
    band in one task.
    """
    used = lightly_used(listings, current_year)
    bounds = used.groupBy("budget_segment").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    scored = used.join(F.broadcast(bounds), "budget_segment").select(
        "*",
        scoring.score_year("age").alias("score_year"),
        scoring.score_usage("km_driven", "age").alias("score_usage"),
        scoring.score_value("price", "_lo", "_hi").alias("score_value"),
    )
    return scored.withColumn("total_score", scoring.total_score("score_year", "score_usage", "score_value"))


def score_listings(listings: DataFrame, current_year: int = 2026) -> DataFrame:
    """Per lightly used listing: band, age, yearly mileage and the three scores with their total."""
    return scored_listings(listings, current_year).select(
        "link", "budget_segment", "age", "km_per_year", "score_year", "score_usage", "score_value", "total_score"
    )


def budget_recommendations(listings: DataFrame, current_year: int = 2026, n: int = 5) -> DataFrame:
    """The ``n`` best scored listings of each budget band, ties broken by link."""
    best = top_n(
        scored_listings(listings, current_year),
        ["budget_segment"],
        [F.col("total_score").desc(), F.col("link").asc()],
        n,
        "recommendation_rank",
    )
    return best.select(
        "budget_segment",
        F.col("recommendation_rank").cast("int").alias("recommendation_rank"),
        "link",
        "location",
        "brand",
        "model",
        "year",
        "price",
        "total_score",
        "score_year",
        "score_usage",
        "score_value",
    )


def run_market_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_baseline(read_table(spark, tables_dir, "listings"))


def run_approx_market_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_market_baseline(read_table(spark, tables_dir, "listings"))


def run_market_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_deals(read_table(spark, tables_dir, "listings"))


def run_regional_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_stats(read_table(spark, tables_dir, "listings"))


def run_regional_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_trends(read_table(spark, tables_dir, "listings"))


def run_yearly_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_medians(read_table(spark, tables_dir, "listings"))


def run_depreciation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depreciation(read_table(spark, tables_dir, "listings"))


def run_segment_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_price_bounds(read_table(spark, tables_dir, "listings"))


def run_score_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_listings(read_table(spark, tables_dir, "listings"))


def run_budget_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_recommendations(read_table(spark, tables_dir, "listings"))
