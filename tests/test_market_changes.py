"""Label changes, monthly depreciation, reposts and misread ads against SQL and plain loops."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lotwatch.operators.cleaning import clean_listings
from lotwatch.plans import label_changes, tracking
from lotwatch.sources import versions
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir


def test_reposts_rank_words_without_the_rest_of_the_ad(spark, capsys):
    tracking.trace_reposts(read_table(spark, data_dir("sf0.001"), "raw_ads")).explain("formatted")
    ranked = re.findall(r"\) Window\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert ranked
    for columns in ranked:
        assert {c.split("#")[0] for c in columns.split(", ")} <= {"link", "_size", "_word", "_count"}


def label(price: int, median: int) -> str:
    percent = 100 * price
    if percent <= 85 * median:
        return "Great Deal (>15% cheaper)"
    if percent <= 95 * median:
        return "Good Price (5-15% cheaper)"
    return "Overpriced (>15% more)" if percent >= 115 * median else "Market Price"


def labels_of(table: dict) -> dict:
    groups = defaultdict(list)
    for row in table.values():
        groups[row["peers"]].append(row["price"])
    medians = {peers: sorted(prices)[(len(prices) - 1) // 2] for peers, prices in groups.items() if len(prices) >= 5}
    return {k: (label(r["price"], medians[r["peers"]]), r["price"], medians[r["peers"]]) for k, r in table.items() if r["peers"] in medians}


def test_label_changes_follow_the_market_not_every_price_after_every_batch(spark):
    # Made-up market of identical cars: 600 ads with a price each, of which every batch re-prices one.
    draw = random.Random(7)
    prices = {link: 1_000 + 3 * link for link in range(600)}
    peers = ("Brand", "Model", 2020, "Gearbox", "Fuel")
    ddl = "brand string, model string, year int, transmission string, fuel_type string, price long, "
    start = [(*peers, price, 1) for price in prices.values()]
    events, want, median = [], [], sorted(prices.values())[299]
    for batch in range(500):
        link = draw.randrange(600)
        new = prices[link] + draw.choice((-900, -2, 5, 700))
        events += [(*peers, prices[link], batch, -1), (*peers, new, batch, 1)]
        prices[link] = new
        before, median = median, sorted(prices.values())[299]
        want.append((batch, median, before, sorted({p for p in prices.values() if label(p, before) != label(p, median)})))
    steps = label_changes.market_steps(spark.createDataFrame(start, ddl + "listings long"), spark.createDataFrame(events, ddl + "batch_id long, change long"))
    got = sorted((r.batch_id, r.median_price, r.old_median, sorted(r.turned)) for r in steps.collect())
    assert got == want and 0 < sum(len(turned) for *_, turned in got) < 3_000
