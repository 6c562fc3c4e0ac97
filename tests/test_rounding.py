"""Exact halves round away from zero in every published figure."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotwatch.functions import scoring


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(429_000_000, 400_000_000, 61_175, 4)], "price long, median long, km long, age int")
    row = df.select(
        scoring.pct_from_median("price", "median").alias("up"),
        scoring.pct_from_median(F.lit(371_000_000), "median").alias("down"),
        scoring.pct_from_median(F.lit(515_000_000), "median").alias("far"),
        scoring.score_usage("km", "age").alias("usage"),
        scoring.annual_depreciation(F.lit(80_000), F.lit(79_900), F.lit(1)).alias("loss"),
        scoring.score_value(F.lit(159), F.lit(0), F.lit(160)).alias("value"),
        scoring.pct_from_median("price", F.lit(0)).alias("none"),
    ).first()
    assert row.up == 7.3 and row.down == -7.3 and row.far == 28.8
    assert row.usage == 12.6 and row.loss == 0.13 and row.value == 0.1
    assert row.none is None
