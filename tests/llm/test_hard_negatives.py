"""Hard negatives against a plain loop over all rows. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm.hard_negatives import BoxTree, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id long, rank int, score long, tree int"
IS_ANCHOR = "vec_id % 10 = 0"


def wanted(rows: list[tuple]) -> set[tuple]:
    fit = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for anchor, (label, v) in fit.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, (_, w) in fit.items() if i != anchor and len(v) == len(w))
        for positive, i in [x for x in scores if fit[x[1]][0] == label][:5]:
            near = [x for x in scores if fit[x[1]][0] != label and 80 * positive >= 100 * x[0] >= 100 * positive][:5]
            out |= {(anchor, i, rank, other, -positive, -score) for rank, (score, other) in enumerate(near, 1)}
    return out


def made_up_vectors(scale: float) -> list[tuple]:
    rng = random.Random(9)
    centres = [[rng.choice([-0.5, 0.0, 0.5]) for _ in range(6)] for _ in range(4)]
    # Components on a coarse grid give many equal scores.
    rows = [(k, rng.randrange(3), [scale * (c + rng.choice([0, 0, 0.125, -0.25])) for c in rng.choice(centres)]) for k in range(400)]
    rows += [(k, 1, [0.5 * scale] * 6) for k in range(400, 450)]
    odd = [(500, 1, None), (510, None, [1.0] * 6), (520, 1, [1.0, None] + [1.0] * 4), (530, 1, [float("nan")] * 6), (540, 1, []), (None, 1, [1.0] * 6)]
    rows += [*odd, (550, 1, [1.0, 1.0]), (551, 1, [1.0, 0.5]), (552, 2, [1.0, 0.5]), (560, 2, [0.0] * 6), (561, 2, [float("inf")] * 6)]
    return [(*row, 1, 2, 3, 4) for row in rows]


@pytest.mark.parametrize("scale", [1.0, 2.0**18])
def test_hard_negatives_equal_a_plain_loop(spark, scale):
    rows = made_up_vectors(scale)
    repeated = [rows[20], rows[21], rows[430]]
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows + repeated, SCHEMA).repartition(3), F.expr(IS_ANCHOR)).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == wanted(rows)


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.expr(IS_ANCHOR)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1.0], 0, 0, 0, 0)], SCHEMA), F.expr(IS_ANCHOR)).count() == 0


def test_boxes_bound_scores_and_are_passed_over():
    rng = np.random.RandomState(3)
    centres = rng.randint(-200, 200, (40, 3))
    vectors = (centres[rng.randint(0, 40, 5000)] + rng.randint(-5, 6, (5000, 3))).astype(float)
    tree = BoxTree(vectors, leaf=32)
    assert sorted(tree.order.tolist()) == list(range(5000))
    points = vectors[:20]
    low, high = tree.bounds(points)[0]
    scores = tree.vectors @ points.T
    for leaf, (a, b) in enumerate(zip(tree.starts, tree.starts[1:])):
        assert (low[:, leaf] <= scores[a:b].min(axis=0)).all() and (scores[a:b].max(axis=0) <= high[:, leaf]).all()
    best = np.sort(scores[:, 0])[-5]
    opened = list(tree.best_first(tree.bounds(points), 0, lambda bottom, top: top >= best))
    assert 1 <= len(opened) < len(tree.starts) / 4
