"""The rows of each group that no other row beats in three columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.joins import broadcast_if_small


def unbeaten(df: DataFrame, group: Sequence[str], low: tuple[str, str], high: str) -> DataFrame:
    """Rows of ``df`` that no row of their group beats.

    A row beats another when neither column of ``low`` is higher, ``high`` is not lower, and at least one
    of the three differs. Equal rows stay or go together. The group columns and the three must not be null.

    ``high`` has few distinct values, such as years, and splits the work: a group of any size is cut by
    value, each part keeps the rows on its own edge, and only those few are compared with the edges of higher values.
    Both steps sort by the first column of ``low`` and carry the smallest second one, so no pairs are made.
    """
    first, second = low
    keys = [*group, high]
    points = df.groupBy(*keys, first).agg(F.min(second).alias(second))
    before = Window.partitionBy(*keys).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    edge = points.withColumn("_least", F.min(second).over(before)).where(f"_least is null or {second} < _least").drop("_least")

    values = edge.groupBy(*group).agg(F.collect_set(high).alias("_values"))
    # Each point goes to its own value and to every lower one, where it may beat others.
    spread = edge.join(values, list(group)).withColumn("_at", F.explode(F.filter("_values", lambda v: v <= F.col(high))))
    order = Window.partitionBy(*group, "_at").orderBy(first, second, F.desc(high)).rowsBetween(Window.unboundedPreceding, -1)
    best = spread.withColumn("_least", F.min(second).over(order)).where(f"_at = {high} and (_least is null or {second} < _least)")
    return df.join(broadcast_if_small(best.select(*keys, *low)), [*keys, *low], "left_semi")
