"""Hard negatives for training embeddings, found with R-trees.

For an anchor, the rows of its own label with the highest inner products are positives. Hard negatives
of a positive are rows of other labels that score nearly as high as it does, but not higher. All rows
are dealt to trees, and all anchors, in blocks, are looked up in every tree. A task packs its tree by sorting
and tiling: rows are sorted along one coordinate after the other and cut into leaves of equal size. The bounding
box of a leaf or of several leaves gives an interval for each coordinate's share of the inner product, and so bounds for the
score of every row in it. A queue opens the most promising box first and passes over boxes outside
the score window or below the lowest score still wanted.

Components are taken as whole numbers of a small unit, which makes scores exact, so ties are real ties and
every run and machine gives the same rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNITS = 256
# Rows in one tree, and anchors looked up by one task, at most.
TREE = 65_536
ANCHORS = 8_192
LEAF = 512
FAN = 8

_LOWEST, _HIGHEST = -(2**62), 2**62
_FOUND = {"anchor_id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64(), "found_id": pa.int64(), "score": pa.int64()}
_FOUND_DDL = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, units: int = UNITS
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` says which of its rows are anchors. A component x counts as
    floor(units * x), and a score is the inner product with the anchor. Higher scores come first, and
    of equal ones the smaller vec_id. Positives are the first ``positives`` other rows of the anchor's label. For each, the first
    ``negatives`` rows of other labels whose score is ``least`` to ``most`` percent of the positive's are returned, ranked from 1. A
    positive without any gives no row.

    Rows with a null vec_id or label take no part, nor do vectors that are null or empty or have a null or non-finite
    component. Vectors of different lengths have no score with each other. Of several rows with one vec_id, the smallest in label and
    then embedding counts. Other columns are not read. Scores must stay below 2**62.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (
        vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
        .checkpoint()
    )
    asked = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("embedding").alias("anchor"))
    trees = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TREE))
    blocks = max(1, math.ceil(asked.count() / ANCHORS))

    def look_up(questions: DataFrame, wanted: int) -> DataFrame:
        """The best ``wanted`` rows of every tree for every window."""
        dealt = rows.select("vec_id", "label", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"))
        dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        sent = questions.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
        sent = sent.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        return dealt.groupBy("tree", "block").cogroup(sent.groupBy("tree", "block")).applyInArrow(
            lambda mine, theirs: _look_up(mine, theirs, wanted, units), _FOUND_DDL
        )

    def first(found: DataFrame, key: list[str], wanted: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    window = "struct<positive_id:long,score:long,low:long,high:long>"
    anything = F.array(F.struct(F.lit(None), F.lit(None), F.lit(_LOWEST), F.lit(_HIGHEST)).cast(window))
    best = first(look_up(asked.withColumns({"windows": anything, "same": F.lit(True)}), positives), ["anchor_id"], positives)
    # Whole numbers: the lowest score from ``least`` percent on, and the highest up to ``most`` percent.
    low = F.expr(f"(score * {least} + pmod(-score * {least}, 100)) div 100")
    high = F.expr(f"(score * {most} - pmod(score * {most}, 100)) div 100")
    windows = (
        best.withColumns({"low": low, "high": high})
        .where("low <= high")
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct(F.col("found_id").alias("positive_id"), "score", "low", "high")).alias("windows"))
    )
    found = look_up(asked.join(windows, "anchor_id").withColumn("same", F.lit(False)), negatives)
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


class BoxTree:
    """Whole-number vectors packed into leaves, with the bounding boxes of leaves and of groups of them.

    ``order`` has the row numbers leaf by leaf, and ``vectors`` the rows in that order.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF, fan: int = FAN) -> None:
        tiles = _tiles(vectors, leaf)
        self.order = np.concatenate(tiles)
        self.vectors = vectors[self.order]
        self.starts = np.cumsum([0, *map(len, tiles)])
        self.fan = fan
        low, high = (side.reduceat(self.vectors, self.starts[:-1]) for side in (np.minimum, np.maximum))
        self.levels = [(low, high)]
        while len(low) > 1:
            groups = np.arange(0, len(low), fan)
            low, high = np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups)
            self.levels.append((low, high))

    def bounds(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the lowest and the highest inner product that each box allows with each point."""
        up, down = np.maximum(points, 0), np.minimum(points, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def best_first(self, bounds: list[tuple[np.ndarray, np.ndarray]], point: int, useful) -> Iterator[slice]:
        """The rows of one leaf after the other, the highest bound first.

        ``useful`` tells for the bounds of a box whether a row in it could still be wanted; it is asked when the
        box's turn comes, as what is wanted can have changed by then.
        """
        top = len(self.levels) - 1
        queue = [(-bounds[top][1][point, 0], top, 0)]
        while queue:
            highest, level, box = heapq.heappop(queue)
            if not useful(bounds[level][0][point, box], -highest):
                continue
            if level == 0:
                yield slice(self.starts[box], self.starts[box + 1])
                continue
            high = bounds[level - 1][1][point]
            for child in range(box * self.fan, min((box + 1) * self.fan, len(high))):
                heapq.heappush(queue, (-high[child], level - 1, child))


def _tiles(vectors: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers leaf by leaf, by sort-tile-recursive packing along the widest coordinates first."""
    tiles = [np.arange(len(vectors))]
    widest = np.argsort(-vectors.var(axis=0), kind="stable")
    for step, coordinate in enumerate(widest):
        pages = math.ceil(max(map(len, tiles)) / leaf)
        if pages <= 1:
            break
        size = leaf * math.ceil(pages / math.ceil(pages ** (1 / (len(widest) - step))))
        slabs = []
        for tile in tiles:
            tile = tile[np.argsort(vectors[tile, coordinate], kind="stable")]
            slabs += [tile[at : at + size] for at in range(0, len(tile), size)]
        tiles = slabs
    return [tile[at : at + leaf] for tile in tiles for at in range(0, len(tile), leaf)]


def _whole(column: pa.ChunkedArray, units: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors as whole numbers, by their length: row numbers and a matrix."""
    lists = column.combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.float64)
    sizes = np.diff(offsets)
    out = {}
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        out[size] = at, np.floor(values[offsets[at][:, None] + np.arange(size)] * units)
    return out


def _look_up(mine: pa.Table, theirs: pa.Table, wanted: int, units: int) -> pa.Table:
    """What a tree of the rows in ``mine`` has for the anchors in ``theirs``."""
    found: dict[str, list] = {name: [] for name in _FOUND}
    if len(mine) and len(theirs):
        rows, anchors = _whole(mine.column("embedding"), units), _whole(theirs.column("anchor"), units)
        ids, labels = mine.column("vec_id").to_numpy(), mine.column("label").to_numpy()
        about = theirs.select(["anchor_id", "anchor_label", "windows", "same"])
        for size in sorted(rows.keys() & anchors.keys()):
            (at, vectors), (asked, points) = rows[size], anchors[size]
            if np.abs(vectors).max() * np.abs(points).max() * size >= 2**53:  # beyond what floating point adds up exactly
                vectors, points = vectors.astype(np.int64), points.astype(np.int64)
            tree = BoxTree(vectors)
            own_ids, own_labels = ids[at][tree.order], labels[at][tree.order]
            for start in range(0, len(asked), 256):
                some = asked[start : start + 256]
                bounds = tree.bounds(points[start : start + 256])
                for k, question in enumerate(about.take(some).to_pylist()):
                    right = (own_labels == question["anchor_label"]) == question["same"]
                    right &= own_ids != question["anchor_id"]
                    best = _search(tree, bounds, k, points[start + k], own_ids, right, question["windows"], wanted)
                    for window, hits in zip(question["windows"], best):
                        for score, row_id in hits:
                            for name, value in zip(_FOUND, (question["anchor_id"], window["positive_id"], window["score"], row_id, int(score))):
                                found[name].append(value)
    return pa.table([pa.array(found[name], kind) for name, kind in _FOUND.items()], list(_FOUND))


def _search(
    tree: BoxTree, bounds: list, k: int, point: np.ndarray, ids: np.ndarray, right: np.ndarray, windows: list[dict], wanted: int
) -> list[list[tuple[float, int]]]:
    """For each window of scores, the first ``wanted`` right rows as (score, id). ``k`` is the point's place in ``bounds``."""
    high = [window["high"] for window in windows]
    least = [window["low"] for window in windows]  # a row below has no chance in its window
    best: list[list[tuple[float, int]]] = [[] for _ in windows]

    def useful(bottom: float, top: float) -> bool:
        return any(top >= a and bottom <= b for a, b in zip(least, high))

    for leaf in tree.best_first(bounds, k, useful):
        scores = tree.vectors[leaf] @ point
        at = np.flatnonzero((scores >= min(least)) & right[leaf])
        if not len(at):
            continue
        scores, leaf_ids = scores[at], ids[leaf][at]
        for w in range(len(windows)):
            fits = np.flatnonzero((scores >= least[w]) & (scores <= high[w]))
            if len(fits):
                new = zip(scores[fits].tolist(), leaf_ids[fits].tolist())
                best[w] = heapq.nsmallest(wanted, [*best[w], *new], key=lambda row: (-row[0], row[1]))
                if len(best[w]) == wanted:
                    least[w] = best[w][-1][0]
    return best
