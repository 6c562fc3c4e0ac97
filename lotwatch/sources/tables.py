"""Reading the stored tables of a crawl site from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so the columns and filters
of the query that follows are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("index_pages", "detail_pages", "price_state", "raw_ads", "listings")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """The whole listings table at ``path`` (a folder or file in ``file_format``)."""
    return spark.read.format(file_format).load(path)
