"""The nearest rows of every row within its group, by a number and a weighted step such as a year.

Groups are cut into blocks of neighbouring numbers, so one of any size is spread over many tasks. Every row first
searches its own block, which bounds how far away its nearest rows can be. Only rows whose bound reaches beyond
their block, few when blocks are full, then visit the other blocks within it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.joins import broadcast_if_small, hold


def search_block(asking: pd.DataFrame, block: pd.DataFrame, weight: int, n: int) -> pd.DataFrame:
    """The ``n`` nearest rows of ``block`` for each row of ``asking``: id, near_id, near_carried and distance.

    Both have the columns id, number, step and carried. Within one step, rows sorted by number hold the nearest ones
    next to where the asking row would stand, so only ``n`` + 1 on either side are compared.
    """
    block = block.sort_values("id", kind="stable", ignore_index=True)
    number, step = block["number"].to_numpy(), block["step"].to_numpy()
    at, at_step = asking["number"].to_numpy(), asking["step"].to_numpy()
    own = block["id"].searchsorted(asking["id"].to_numpy()) if len(block) else np.zeros(len(asking), int)
    own = np.where((own < len(block)) & (block["id"].to_numpy()[np.minimum(own, len(block) - 1)] == asking["id"].to_numpy()), own, -1)
    far = np.iinfo(np.int64).max
    best, best_at = np.full((len(asking), n), far), np.full((len(asking), n), len(block))
    for value in np.unique(step):
        rows = np.flatnonzero(step == value)
        up = rows[np.argsort(number[rows], kind="stable")]
        down = rows[np.argsort(-number[rows], kind="stable")]
        gap = np.abs(at_step - value) * weight
        for order, first in ((up, np.searchsorted(number[up], at, "left")), (down, np.searchsorted(-number[down], -at, "right"))):
            places = first[:, None] + np.arange(n + 1)
            found = np.append(order, len(block))[np.minimum(places, len(order))]
            distance = np.abs(np.append(number, 0)[found] - at[:, None]) + gap[:, None]
            distance = np.where((found == len(block)) | (found == own[:, None]), far, distance)
            both, both_at = np.hstack([best, distance]), np.hstack([best_at, found])
            # Rows of the block are in order of id, so their places settle ties.
            chosen = np.lexsort((both_at, both), axis=1)[:, :n]
            best, best_at = np.take_along_axis(both, chosen, 1), np.take_along_axis(both_at, chosen, 1)
    row, rank = np.nonzero(best < far)
    near = best_at[row, rank]
    return pd.DataFrame(
        {
            "id": asking["id"].to_numpy()[row],
            "near_id": block["id"].to_numpy()[near],
            "near_carried": block["carried"].to_numpy()[near],
            "distance": best[row, rank],
        }
    )


def nearest_rows(
    df: DataFrame, group: Sequence[str], key: str, number: str, step: str, weight: int, n: int, carry: str, block_rows: int = 20_000
) -> DataFrame:
    """For every row of ``df``, the ``n`` nearest other rows of its group; fewer if the group has fewer.

    The distance is the difference of ``number`` plus ``weight`` for each unit between the ``step`` values, and ties go by ``key``, a
    unique text. All columns must be whole numbers or texts without NULL. Columns: ``key``, ``carry``, rank (from 1), near_``key``,
    near_``carry`` and distance.
    """
    plain = df.select(
        *[F.col(g).alias(f"g{i}") for i, g in enumerate(group)], F.col(key).alias("id"),
        F.col(number).cast("long").alias("number"), F.col(step).cast("long").alias("step"), F.col(carry).cast("long").alias("carried"),
    )
    groups = [f"g{i}" for i in range(len(group))]
    sizes = plain.groupBy(*groups, "number").agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*groups).orderBy("number"))
    cells = sizes.withColumn("block", F.floor((upto - F.col("_rows")) / block_rows))
    rows = hold(plain.join(broadcast_if_small(cells.drop("_rows")), [*groups, "number"]))
    found = "id string, near_id string, near_carried long, distance long"

    own = hold(rows.groupBy(*groups, "block").applyInPandas(lambda block: search_block(block, block, weight, n), found))
    reach = own.groupBy("id").agg(F.when(F.count("*") == n, F.max("distance")).alias("reach"))
    extents = cells.groupBy(*groups, "block").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    others = extents.select(*groups, F.col("block").alias("other"), "low", "high")
    several = extents.where("block > 0").select(*groups).distinct()
    visits = (
        rows.join(broadcast_if_small(several), groups, "left_semi")
        .join(reach, "id", "left")
        .join(broadcast_if_small(others), groups)
        .where("other <> block and (reach is null or (low <= number + reach and high >= number - reach))")
        .select(*groups, F.col("other").alias("block"), "id", "number", "step", "carried")
    )
    keys = [*groups, "block"]
    visits = hold(visits)
    visited = rows.select(*visits.columns).join(broadcast_if_small(visits.select(*keys).distinct()), keys, "left_semi").select(*visits.columns)
    both = visits.withColumn("asks", F.lit(True)).unionByName(visited.withColumn("asks", F.lit(False)))
    beyond = both.groupBy(*keys).applyInPandas(lambda b: search_block(b[b["asks"]], b[~b["asks"]], weight, n), found)
    order = Window.partitionBy("id").orderBy("distance", "near_id")
    ranked = own.unionByName(beyond).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.join(plain.select("id", "carried"), "id").select(
        F.col("id").alias(key), F.col("carried").alias(carry), "rank", F.col("near_id").alias(f"near_{key}"),
        F.col("near_carried").alias(f"near_{carry}"), "distance",
    )


# Workers get this module's code with each task and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
