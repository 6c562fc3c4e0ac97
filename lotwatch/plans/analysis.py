"""Market reports over the listings table and the raw ad rows.

* top_deals_per_location, deal_summary_by_location, price_outliers: views of the deal
  labelling (each listing against the lower median of identical cars);
* listing_vs_regional_median: each listing against its location's brand and model;
* listing_cube: counts and medians for every combination of location, brand and fuel;
* repost_candidates: the same car listed under several links;
* model_name_variants: names that split one model into several groups;
* listings_quality_check: the listing rules checked on the stored table;
* approx_price_quantiles, approx_top_models: sketch-based summaries;
* regional_price_index, depreciation_by_brand: regional and brand-level price views;
* segment_supply_by_location: how the budget bands split each location's listings.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import rules, scoring
from lotwatch.functions.parsing import normalized_name
from lotwatch.operators.joins import broadcast_if_small
from lotwatch.operators.medians import group_median, median_from_counts
from lotwatch.operators.windows import top_n
from lotwatch.plans.marts import REGION_KEYS, depreciation, priced_against_peers, regional_stats
from lotwatch.sources.tables import read_table


def top_deals_per_location(listings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` listings priced furthest below their peer median in each location."""
    priced = priced_against_peers(listings).withColumn("_ratio", F.col("price") / F.col("median_price"))
    best = top_n(priced, ["location"], [F.col("_ratio").asc(), F.col("link").asc()], n, "rank")
    return best.select(
        "location", F.col("rank").cast("int").alias("rank"), "link", "price", "median_price", "diff_percentage"
    )


def deal_summary_by_location(listings: DataFrame) -> DataFrame:
    """Number of listings per deal label in each location."""
    return priced_against_peers(listings).groupBy("location", "deal_label").agg(F.count(F.lit(1)).alias("listings"))


def price_outliers(listings: DataFrame, factor: int = 3) -> DataFrame:
    """Listings at least ``factor`` times below or above their peer median, likely typos."""
    p, m = F.col("price"), F.col("median_price")
    return (
        priced_against_peers(listings)
        .where((p * factor <= m) | (p >= m * factor))
        .select("link", "price", "median_price", (p / m).alias("ratio"))
    )


def listing_vs_regional_median(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Each listing of a regional group of ``min_count`` or more against the group's median."""
    stats = regional_stats(listings, min_count).select(*REGION_KEYS, "regional_median_price")
    joined = listings.join(broadcast_if_small(stats), list(REGION_KEYS))
    return joined.select(
        "link",
        "location",
        "price",
        "regional_median_price",
        scoring.pct_from_median("price", "regional_median_price").alias("diff_percentage"),
    )


CUBE_DIMENSIONS = ("location", "brand", "fuel_type")


def listing_cube(listings: DataFrame, dims: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Count and lower median price for every subset of ``dims``; NULL marks 'all'.

    Prices are first counted per full combination, then every grouping set adds those
    counts up with the price kept as a grouping column, so the medians of all subsets
    come from one small table of distinct prices.
    """
    dims = tuple(dims)
    counts = listings.groupBy(*dims, "price").agg(F.count(F.lit(1)).alias("_rows"))
    subsets = [list(c) for k in range(len(dims), -1, -1) for c in combinations(dims, k)]
    rolled = counts.groupingSets([[*s, "price"] for s in subsets], *dims, "price").agg(
        F.sum("_rows").alias("_rows"), F.grouping_id().alias("_set")
    )
    medians = median_from_counts(rolled, [*dims, "_set"], "price", "_rows", count_name="listings")
    return medians.select(*dims, "listings", "median_price")


def repost_candidates(listings: DataFrame) -> DataFrame:
    """Listings sharing a car signature with another listing: the same car posted again.

    The signature is brand and model compared loosely, with the exact year, mileage,
    gearbox, fuel and location. Groups are summarised by one aggregation and joined back.
    """
    sig_cols = [
        normalized_name("brand").alias("_brand"),
        normalized_name("model").alias("_model"),
        "year",
        "km_driven",
        "transmission",
        "fuel_type",
        "location",
    ]
    signed = listings.select("link", "price", *sig_cols)
    sig = ["_brand", "_model", "year", "km_driven", "transmission", "fuel_type", "location"]
    groups = (
        signed.groupBy(*sig)
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min("link").alias("first_link"),
            (F.max("price") - F.min("price")).alias("price_spread"),
        )
        .where(F.col("group_size") >= 2)
    )
    return signed.join(broadcast_if_small(groups), sig, "inner").select("link", "group_size", "first_link", "price_spread")


def model_name_variants(listings: DataFrame) -> DataFrame:
    """Brand and model keys (case and spacing ignored) spelled in two or more ways."""
    spelled = listings.groupBy(
        normalized_name("brand").alias("brand_key"),
        normalized_name("model").alias("model_key"),
        F.concat_ws("|", "brand", "model").alias("_spelling"),
    ).agg(F.count(F.lit(1)).alias("_rows"))
    keyed = spelled.groupBy("brand_key", "model_key").agg(
        F.array_sort(F.collect_list("_spelling")).alias("variants"),
        F.sum("_rows").cast("long").alias("listings"),
    )
    return keyed.where(F.size("variants") >= 2)


QUALITY_RULES = ("duplicate_link", "bad_link", "bad_location", "bad_price", "bad_mileage", "missing_field")


def listings_quality_check(listings: DataFrame) -> DataFrame:
    """Rows of the listings table breaking each listing rule; every rule has a row.

    One aggregation per link counts its rows and rule breaks; a second adds them up, so
    duplicate links are found without a second pass over the table.
    """
    checks = {
        "bad_link": rules.is_http_url(),
        "bad_location": rules.has_location(),
        "bad_price": rules.price_in_range(),
        "bad_mileage": rules.has_mileage(),
        "missing_field": rules.has_required(),
    }
    per_link = listings.groupBy("link").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(~ok, 1)).alias(name) for name, ok in checks.items()]
    )
    repeated = F.when(F.col("link").isNotNull() & (F.col("_n") > 1), F.col("_n"))
    totals = per_link.agg(
        F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("duplicate_link"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in checks],
    )
    stacked = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return totals.select(F.expr(f"stack({len(QUALITY_RULES)}, {stacked}) AS (rule, violations)"))


class ListingRulesBroken(Exception):
    """Raised when the stored listings table breaks a listing rule."""


def check_listings(listings: DataFrame) -> DataFrame:
    """The quality report; raises ``ListingRulesBroken`` naming every rule with violations."""
    report = listings_quality_check(listings)
    broken = [(r.rule, r.violations) for r in report.where(F.col("violations") > 0).collect()]
    if broken:
        raise ListingRulesBroken(", ".join(f"{rule}: {n}" for rule, n in broken))
    return report


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Listing count and the 10th, 50th and 90th price percentiles of each brand, from a sketch."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    stats = listings.where(F.col("price").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select("brand", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def approx_top_models(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` brand and model pairs with the most raw rows, with their row counts.

    Brand and model pairs are few, so one partially aggregated count is exact and cheaper
    than a frequency sketch: each task sends one row per pair to the shuffle.
    """
    counts = raw.where(F.col("brand").isNotNull() & F.col("model").isNotNull()).groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.orderBy(F.col("est_rows").desc(), "brand", "model").limit(k)


def regional_price_index(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Each location's lower median price per model year against the national one, as an index.

    ``price_index`` is 100 times the regional median over the national median of the
    same model year, one decimal; regional groups need ``min_count`` listings. The
    national medians have one row per year, a bounded side that is broadcast.
    """
    regional = group_median(listings, ["location", "year"], min_count=min_count, count_name="listings")
    national = group_median(listings, ["year"], count_name="_n", median_name="national_median_price").drop("_n")
    joined = regional.join(F.broadcast(national), "year")
    index = scoring.round_ratio(F.col("median_price") * 100, F.col("national_median_price"), 1)
    return joined.select("location", "year", "listings", "median_price", "national_median_price", index.alias("price_index"))


def depreciation_by_brand(listings: DataFrame) -> DataFrame:
    """Per brand: model-year pairs in the depreciation mart and their mean yearly loss.

    ``mean_depreciation_pct`` is the plain mean of the pairs' rates, two decimals; the
    rates have two decimals, so the mean is taken exactly in decimal arithmetic and only
    then rounded, halves away from zero.
    """
    rates = depreciation(listings)
    return rates.groupBy("brand").agg(
        F.count(F.lit(1)).alias("year_pairs"),
        F.round(F.avg(F.col("depreciation_per_year_pct").cast("decimal(20,2)")), 2).cast("double").alias("mean_depreciation_pct"),
    )


def segment_supply_by_location(listings: DataFrame) -> DataFrame:
    """Listings per budget band in each location and their share of the location, in percent.

    Counted in one aggregation per (location, band); the location totals come from a
    window over those few rows per location, not from a second pass over listings.
    """
    counts = listings.groupBy("location", scoring.budget_segment("price").alias("budget_segment")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    total = F.sum("listings").over(Window.partitionBy("location"))
    # Exact decimal division, so a share of exactly x.x5 rounds up rather than by its
    # nearest double.
    exact = F.col("listings").cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)")
    share = F.round(exact, 1).cast("double")
    return counts.select("location", "budget_segment", "listings", share.alias("share_pct"))


def run_segment_supply_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_supply_by_location(read_table(spark, tables_dir, "listings"))


def run_regional_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_price_index(read_table(spark, tables_dir, "listings"))


def run_depreciation_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depreciation_by_brand(read_table(spark, tables_dir, "listings"))


def run_top_deals_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_deals_per_location(read_table(spark, tables_dir, "listings"))


def run_deal_summary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_summary_by_location(read_table(spark, tables_dir, "listings"))


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(read_table(spark, tables_dir, "listings"))


def run_listing_vs_regional_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_vs_regional_median(read_table(spark, tables_dir, "listings"))


def run_listing_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_cube(read_table(spark, tables_dir, "listings"))


def run_repost_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repost_candidates(read_table(spark, tables_dir, "listings"))


def run_model_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_name_variants(read_table(spark, tables_dir, "listings"))


def run_listings_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings_quality_check(read_table(spark, tables_dir, "listings"))


def run_approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles(read_table(spark, tables_dir, "listings"))


def run_approx_top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_models(read_table(spark, tables_dir, "raw_ads"))
