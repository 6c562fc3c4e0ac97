"""Per-group medians and counts.

The marts use the *lower* median: the ceil(n/2)-th smallest value, always an observed
price (for 10, 20, 30, 40 it is 20).

``group_median`` is exact and safe under skew. It first counts rows per
``(group, value)``; that aggregation combines map-side, so a group holding a third of
all rows still leaves each task with one row per distinct price. Only those distinct
prices are then shuffled by group, and a running sum over them finds the value where
the cumulative count first reaches half the group. The sort per group is bounded by the
number of distinct prices in it, not by its rows.

``group_median_approx`` uses Spark's mergeable quantile sketch instead: one aggregation,
fixed memory per group, a value within a small rank error of the median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    *,
    min_count: int = 1,
    count_name: str = "n",
    median_name: str = "median_price",
) -> DataFrame:
    """One row per group of ``keys`` with at least ``min_count`` non-NULL values.

    Columns: ``keys``, ``count_name`` (rows with a value), ``median_name`` (lower median).
    """
    keys = list(keys)
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return median_from_counts(per_value, keys, value, "_rows", min_count=min_count, count_name=count_name, median_name=median_name)


def median_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    rows: str,
    *,
    min_count: int = 1,
    count_name: str = "n",
    median_name: str = "median_price",
) -> DataFrame:
    """Lower median per group from rows of (``keys``, ``value``, ``rows``), one per distinct value.

    The input is already reduced to distinct values, so each group's window holds at
    most its distinct values. NULL keys form groups of their own.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(value)
    upto = F.sum(rows).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(rows).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = counts.select(*keys, value, F.col(rows).alias("_rows"), upto.alias("_upto"), total.alias(count_name))
    n = F.col(count_name)
    # The lower median is the value whose cumulative count first reaches ceil(n/2):
    # 2 * upto >= n, while the count before it is still below half.
    at_median = (n >= min_count) & (F.col("_upto") * 2 >= n) & ((F.col("_upto") - F.col("_rows")) * 2 < n)
    return ranked.where(at_median).select(*keys, n.cast("long").alias(count_name), F.col(value).alias(median_name))


def group_median_approx(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    *,
    min_count: int = 1,
    count_name: str = "n",
    median_name: str = "median_price",
    accuracy: int = 10_000,
) -> DataFrame:
    """Like ``group_median`` but with an approximate median from a quantile sketch.

    The count is exact. The median is an observed value whose rank is within about
    ``n / accuracy`` of the lower median.
    """
    keys = list(keys)
    stats = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, 0.5, accuracy).alias(median_name),
    )
    return stats.where(F.col(count_name) >= min_count).select(*keys, count_name, median_name)
