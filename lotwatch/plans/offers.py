"""What a buyer sees: names in one spelling, the offers that nothing beats, and similar cars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.spelling import province_key, tidy
from lotwatch.operators.joins import broadcast_if_small
from lotwatch.operators.nearest import nearest_rows
from lotwatch.operators.skyline import unbeaten
from lotwatch.plans.marts import LINE_KEYS
from lotwatch.sources.tables import read_table


def commonest_spelling(rows: DataFrame, column: str, keys: dict[str, Column]) -> DataFrame:
    """``rows`` with ``column`` in the commonest tidy spelling of its group, the smallest of equally common ones.

    ``keys`` name the group, the column's own key among them. Votes are counted per spelling, so only the few different
    spellings are ever grouped; a NULL stays NULL.
    """
    spelled = rows.withColumns({**keys, "_spelling": tidy(F.col(column))})
    votes = spelled.where("_spelling is not null").groupBy(*keys, "_spelling").agg(F.count("*").alias("_votes"))
    chosen = votes.groupBy(*keys).agg(F.min(F.struct(-F.col("_votes"), "_spelling")).getField("_spelling").alias("_chosen"))
    joined = spelled.join(broadcast_if_small(chosen), list(keys), "left")
    return joined.withColumn(column, F.coalesce("_chosen", "_spelling")).select(*rows.columns)


def standardize_listings(listings: DataFrame) -> DataFrame:
    """Listings with one spelling for every brand, model and province; other columns are as they were.

    Brands, and models within a brand, are grouped regardless of case and spacing, provinces also
    regardless of accents, punctuation and words for city or province. Doing it again changes nothing.
    """
    brand = F.lower(tidy(F.col("brand")))
    rows = commonest_spelling(listings, "brand", {"_brand": brand})
    rows = commonest_spelling(rows, "model", {"_brand": brand, "_model": F.lower(tidy(F.col("model")))})
    return commonest_spelling(rows, "location", {"_province": province_key(F.col("location"))})


def best_offers(listings: DataFrame, newest_year: int = 2026) -> DataFrame:
    """Per car line, the listings that no other beats on price, mileage and year together.

    Listings with a year after ``newest_year`` are mistakes and take no part.
    """
    rows = listings.where(F.col("year") <= newest_year)
    return unbeaten(rows, LINE_KEYS, ("price", "km_driven"), "year").select(
        "link", *LINE_KEYS, "year", "km_driven", "price", "location"
    )


def similar_cars(listings: DataFrame, n: int = 5, km_per_year: int = 20_000) -> DataFrame:
    """For every listing, the ``n`` most similar others of its car line, nearest first, with their prices.

    Two listings are as far apart as their mileages, plus ``km_per_year`` for each year between their model years; ties go
    by link. A listing alone in its line has no row.
    """
    near = nearest_rows(listings, LINE_KEYS, "link", "km_driven", "year", km_per_year, n, carry="price")
    return near.select(
        "link",
        F.col("rank").alias("similarity_rank"),
        F.col("near_link").alias("similar_link"),
        "distance",
        F.col("near_price").alias("similar_price"),
        (F.col("near_price") - F.col("price")).alias("price_difference"),
    )


def run_similar_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_cars(read_table(spark, tables_dir, "listings"))


def run_standardize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_listings(read_table(spark, tables_dir, "listings"))


def run_best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_offers(read_table(spark, tables_dir, "listings"))
