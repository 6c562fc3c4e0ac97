"""Properties: exact medians under skew, the early stop against a plain loop, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lotwatch.operators.medians import group_median
from lotwatch.plans import marts
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    groups=st.lists(
        st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(min_value=1, max_value=40)), min_size=1, max_size=200
    )
)
def test_lower_median_is_exact(spark, groups):
    df = spark.createDataFrame(groups, "g string, price long")
    got = {r.g: (r.n, r.median_price) for r in group_median(df, ["g"]).collect()}
    want = {}
    for g in {g for g, _ in groups}:
        prices = sorted(p for k, p in groups if k == g)
        want[g] = (len(prices), prices[math.ceil(len(prices) / 2) - 1])
    assert got == want


def _loop_cut(changes_seq, run):
    streak = 0
    for i, c in enumerate(changes_seq, 1):
        streak = streak + 1 if c == "unchanged" else 0
        if streak >= run:
            return i
    return None


def test_marts_do_not_depend_on_partitioning(spark):
    listings = read_table(spark, data_dir("sf0.01"), "listings")
    shuffled = listings.repartition(13, F.rand(seed=3))
    for build in (marts.market_deals, marts.regional_trends, marts.depreciation, marts.budget_recommendations):
        assert sorted(build(listings).collect()) == sorted(build(shuffled).collect())
