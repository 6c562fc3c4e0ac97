"""Deal labels kept current after every load, and each listing whose label changed.

A label depends on a listing's price and on the median of identical cars, so it can change although the
listing did not. Beside each version of the listings table lies a table of how many listings of each peer
group have each price. A load changes a few of those counts; medians follow from the counts alone, and only
groups that a batch touched are looked at again.

Many batches are worked out together. For each touched group, its counts per price are carried from batch to
batch, which gives the median after each one and the prices whose label it turned. A listing's label then
changes where its price moved, or where the label of its price did. So the work follows the changes of counts and
of labels, not every price of a group after every batch.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions.scoring import GOOD_PERCENT, GREAT_PERCENT, OVER_PERCENT, deal_label
from lotwatch.operators.cleaning import LISTING_DDL, clean_listings
from lotwatch.operators.joins import broadcast_if_small, hold, releasing
from lotwatch.operators.medians import median_from_counts
from lotwatch.operators.upsert import collapse_batches, upsert
from lotwatch.plans.loads import current_table, pending_rows, publish_applied, tables_beside
from lotwatch.plans.marts import PEER_KEYS
from lotwatch.sources import versions
from lotwatch.sources.tables import read_table

PRICE_KEYS = [*PEER_KEYS, "price"]
CHANGES_DDL = "batch_id bigint, link string, old_label string, new_label string, price bigint, median_price bigint"
_STEP = {"median_price": "bigint", "old_median": "bigint", "turned": "array<bigint>"}
# Stands for the table before the first batch.
_START = -1


def price_counts(listings: DataFrame) -> DataFrame:
    """How many listings of each peer group have each price."""
    return listings.groupBy(*PRICE_KEYS).agg(F.count("*").alias("listings"))


def price_spans(listings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The prices of every listing and the batches between which it had them.

    ``arrivals`` has one cleaned row per batch and link. A span holds from the batch ``batch_id`` up to, but not
    including, ``until`` (NULL: to the end); old_price is the price before it. A listing stays in the peer group that it came with.
    """
    columns = ["link", "batch_id", *PRICE_KEYS]
    rows = listings.withColumn("batch_id", F.lit(_START).cast("long")).select(*columns).unionByName(arrivals.select(*columns))
    order = Window.partitionBy("link").orderBy("batch_id")
    first = F.first(F.struct(*PEER_KEYS)).over(order)
    seen = rows.select("link", "batch_id", "price", first.alias("_peers"), F.lag("price").over(order).alias("old_price"))
    moves = seen.where("old_price is null or price <> old_price")
    return moves.select("link", "batch_id", F.lead("batch_id").over(order).alias("until"), "_peers.*", "price", "old_price")


def count_changes(spans: DataFrame) -> DataFrame:
    """What each batch adds to the listings per peer group and price; a price that a listing leaves loses one."""
    came = spans.where(F.col("batch_id") > _START)
    left = came.where("old_price is not null").withColumn("price", F.col("old_price"))
    both = came.withColumn("change", F.lit(1)).unionByName(left.withColumn("change", F.lit(-1)))
    return both.groupBy(*PRICE_KEYS, "batch_id").agg(F.sum("change").alias("change"))


def market_steps(counts: DataFrame, changes: DataFrame, min_count: int = 5) -> DataFrame:
    """For each batch and peer group that it touched, the median after the batch and before it.

    Columns: the peer keys, batch_id, median_price, old_median and turned, the prices that listings have after the batch and whose
    label it changed. Medians are NULL while the group has fewer than ``min_count`` listings.
    """
    touched = counts.join(changes.select(*PEER_KEYS).distinct(), list(PEER_KEYS), "left_semi")
    start = touched.select(*PRICE_KEYS, F.lit(_START).cast("long").alias("batch_id"), F.col("listings").alias("change"))
    events = start.unionByName(changes.select(*PRICE_KEYS, "batch_id", "change"))
    schema = events.select(*PEER_KEYS, "batch_id", *[F.lit(None).cast(kind).alias(name) for name, kind in _STEP.items()]).schema

    def _steps(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("batch_id")
        steps = walk_median(*(group.column(c).to_pylist() for c in ("batch_id", "price", "change")), min_count)
        columns = [pa.array([k.as_py()] * len(steps), k.type) for k in key]
        own = [pa.array([step[i] for step in steps], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]
        return pa.table([*columns, *own], schema.names)

    return events.groupBy(*PEER_KEYS).applyInArrow(_steps, schema)


def walk_median(batches: list[int], prices: list[int], changes: list[int], min_count: int) -> list[tuple]:
    """The steps of one peer group, from its changes in the order of their batches: batch, median, median before, turned prices."""
    values = sorted(set(prices))
    place = {price: i for i, price in enumerate(values)}
    held, total = [0] * len(values), 0
    at = below = 0  # the median's place, and the listings at lower ones
    old, old_bounds, steps = None, None, []
    for batch, events in groupby(zip(batches, prices, changes), itemgetter(0)):
        for _, price, change in events:
            i = place[price]
            held[i] += change
            total += change
            below += change if i < at else 0
        median = bounds = None
        if total >= max(min_count, 1):
            middle = (total + 1) // 2
            while below >= middle:
                at -= 1
                below -= held[at]
            while below + held[at] < middle:
                below += held[at]
                at += 1
            median = values[at]
            bounds = (
                bisect_right(values, median * GREAT_PERCENT // 100), bisect_right(values, median * GOOD_PERCENT // 100),
                bisect_left(values, -(-median * OVER_PERCENT // 100)),
            )
        if batch > _START:
            if old_bounds and bounds:
                turned = {i for one, other in zip(old_bounds, bounds) for i in range(min(one, other), max(one, other))}
            else:
                turned = range(len(values)) if old_bounds or bounds else ()
            steps.append((batch, median, old, [values[i] for i in turned if held[i] > 0]))
        old, old_bounds = median, bounds
    return steps


def label_changes(spans: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per batch and listing whose deal label differs from the one before the batch."""
    label = lambda price, median: F.when(F.col(price).isNotNull() & F.col(median).isNotNull(), deal_label(price, median))
    labels = [label("old_price", "old_median").alias("old_label"), label("price", "median_price").alias("new_label"), "price", "median_price"]
    moved = spans.where(F.col("batch_id") > _START).join(steps.drop("turned"), [*PEER_KEYS, "batch_id"])
    repriced = moved.select("batch_id", "link", *labels)
    # Prices whose label a batch changed, with the listings that had that price before and after it.
    turned = steps.withColumn("price", F.explode("turned")).drop("turned").withColumnRenamed("batch_id", "_at")
    stayed = spans.join(broadcast_if_small(turned), PRICE_KEYS).where("_at > batch_id and (until is null or _at < until)")
    stayed = stayed.withColumn("old_price", F.col("price")).select(F.col("_at").alias("batch_id"), "link", *labels)
    return repriced.unionByName(stayed).where(~F.col("new_label").eqNullSafe(F.col("old_label")))


def follow_labels(spark: SparkSession, raw: DataFrame, table_root: str, start: DataFrame | None = None) -> DataFrame:
    """Load every new batch of ``raw`` into the table under ``table_root`` and return all label changes so far.

    The label changes, the counts per price (``<table_root>_prices``) and each group's median and number of listings
    (``<table_root>_medians``) are part of the new table version. A run that stops early leaves none of them, so the next
    one goes on after the last finished batch and reports no batch twice.
    """
    table, _ = current_table(spark, table_root, start)
    if table is None:
        table = spark.createDataFrame([], LISTING_DDL)
    pending = pending_rows(spark, raw, table_root)
    batches = pending.select("batch_id").distinct()
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        stored = tables_beside(spark, table_root, "prices")
        counts = spark.read.parquet(stored[-1]) if stored and stored[-1] else price_counts(table)
        with releasing():
            arrivals = hold(clean_listings(pending, per=("batch_id", "link")))
            spans = hold(price_spans(table, arrivals))
            changes = hold(count_changes(spans))
            steps = hold(market_steps(counts, changes))
            prices = counts.unionByName(changes.select(*PRICE_KEYS, F.col("change").alias("listings")))
            prices = hold(prices.groupBy(*PRICE_KEYS).agg(F.sum("listings").alias("listings")).where("listings > 0"))
            medians = median_from_counts(prices, PEER_KEYS, "price", "listings", count_name="total_cars_in_market")
            publish_applied(
                upsert(table, collapse_batches(arrivals)), table_root, newest, batches,
                beside={"labels": label_changes(spans, steps), "prices": prices, "medians": medians},
            )
    written = [path for path in tables_beside(spark, table_root, "labels") if path]
    return spark.read.schema(CHANGES_DDL).parquet(*written) if written else spark.createDataFrame([], CHANGES_DDL)


def run_follow_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the labels of the stored listings through every stored raw batch, in a fresh versioned table."""
    raw, listings = (read_table(spark, tables_dir, t) for t in ("raw_ads", "listings"))
    return follow_labels(spark, raw, versions.scratch_folder(spark, "listings"), start=listings)


# Spark's Python workers need not have this package: the functions above travel with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
