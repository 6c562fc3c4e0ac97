"""Scalar business rules of the marts: deal labels, depreciation, budget bands and scores.

All are built-in Spark expressions. Rounded values are worked out in whole numbers, so
that exact halves always go away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deal labels, from cheapest to dearest, as published in the deals mart.
GREAT_DEAL = "Great Deal (>15% cheaper)"
GOOD_PRICE = "Good Price (5-15% cheaper)"
OVERPRICED = "Overpriced (>15% more)"
MARKET_PRICE = "Market Price"

# Budget bands: upper price bound in VND (inclusive) and label; prices above the last
# bound fall in the last label.
BUDGET_BOUNDS = (300_000_000, 500_000_000, 700_000_000)
BUDGET_LABELS = ("1. Dưới 300 Tr", "2. Từ 300 - 500 Tr", "3. Từ 500 - 700 Tr", "4. Trên 700 Tr")


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of whole numbers rounded to ``places``, halves away from zero.

    NULL when the denominator is not positive.
    """
    doubled = F.abs(numerator).cast("decimal(38,0)") * (2 * 10**places) + denominator
    steps = (doubled - doubled % (denominator * 2)) / (denominator * 2)
    return F.when(denominator > 0, F.signum(numerator) * steps.cast("double") / 10**places)


def pct_from_median(price: Column | str, median: Column | str) -> Column:
    """``(price - median) / median * 100`` rounded to one decimal; NULL when the median is 0."""
    p, m = _col(price), _col(median)
    return round_ratio((p - m) * 100, m, 1)


# Percent of the median up to which a price is a great deal or good, and from which it is overpriced.
GREAT_PERCENT, GOOD_PERCENT, OVER_PERCENT = 85, 95, 115


def deal_label(
    price: Column | str,
    median: Column | str,
    great: int = GREAT_PERCENT,
    good: int = GOOD_PERCENT,
    over: int = OVER_PERCENT,
) -> Column:
    """Label a price against its peers' median, first match wins, bounds inclusive.

    Compared on integers (``100 * price <= 85 * median``), so the published rounded
    percentage never moves a listing across a bound.
    """
    p, m = _col(price) * 100, _col(median)
    return (
        F.when(p <= m * great, F.lit(GREAT_DEAL))
        .when(p <= m * good, F.lit(GOOD_PRICE))
        .when(p >= m * over, F.lit(OVERPRICED))
        .otherwise(F.lit(MARKET_PRICE))
    )


def annual_depreciation(
    price: Column | str, older_price: Column | str, year_gap: Column | str
) -> Column:
    """Linear yearly loss relative to the newer price, in percent, two decimals.

    ``(price - older_price) / price / year_gap * 100``; 0.0 unless the gap and the price
    are positive. Negative when the older year was cheaper.
    """
    p, o, g = _col(price), _col(older_price), _col(year_gap)
    rate = round_ratio((p - o) * 100, p * g, 2)
    return F.when((g > 0) & (p > 0), rate).otherwise(F.lit(0.0))


def budget_segment(
    price: Column | str,
    bounds: tuple[int, ...] = BUDGET_BOUNDS,
    labels: tuple[str, ...] = BUDGET_LABELS,
) -> Column:
    """Budget band of a price: the first band whose upper bound is at least the price."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    p = _col(price)
    expr = F.when(p <= bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(p <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def vehicle_age(year: Column | str, current_year: int = 2026) -> Column:
    """``current_year - year + 1``: a car made this year is one year old."""
    return (F.lit(current_year) - _col(year) + 1).cast("int")


def km_per_year(km: Column | str, age: Column | str) -> Column:
    """Mileage per year of age as a double; 0.0 when the age is not positive."""
    a = _col(age)
    return F.when(a > 0, _col(km) / a).otherwise(F.lit(0.0))


def score_year(age: Column | str) -> Column:
    """Age score: 40 - 4 per year, 0 from ten years on; not capped above (age -1 scores 44)."""
    a = _col(age)
    return F.when(a >= 10, F.lit(0)).otherwise(F.lit(40) - a * 4).cast("int")


def score_usage(km: Column | str, age: Column | str, free_km: int = 5_000, span_km: int = 15_000) -> Column:
    """Usage score: 40 up to 5,000 km per year of age, then falling linearly; one decimal."""
    k, a = _col(km), _col(age)
    falling = round_ratio((a * (span_km + free_km) - k) * 40, a * span_km, 1)
    return F.when((a <= 0) | (k <= a * free_km), F.lit(40.0)).otherwise(falling)


def score_value(price: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Value score within a band: 20 at its lowest price, 0 at its highest; 10 if all are equal."""
    p, low, high = _col(price), _col(lo), _col(hi)
    return F.when(high == low, F.lit(10.0)).otherwise(
        round_ratio((high - p) * 20, high - low, 1)
    )


def total_score(year_score: Column | str, usage_score: Column | str, value_score: Column | str) -> Column:
    """Sum of the three scores, added in that order and not rounded again."""
    return _col(year_score) + _col(usage_score) + _col(value_score)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
