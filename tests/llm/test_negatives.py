"""Hard negatives against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from visitlake.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, block int, score string"


def brute(rows, anchors, positives=5, count=10):
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or not vector or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor in filter(anchors, usable):
        label, vector = usable[anchor]
        scores = {k: sum(x * y for x, y in zip(vector, v)) for k, (_, v) in usable.items() if len(v) == len(vector)}
        ranked = sorted(scores, key=lambda k: (-scores[k], k))
        for p in [k for k in ranked if usable[k][0] == label and k != anchor][:positives]:
            near = [k for k in ranked if usable[k][0] != label and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out += [(anchor, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(near[:count], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Vectors with few distinct values, so that scores tie, and odd ones."""
    pick = random.Random(11)
    rows = [(k, k % 3, [pick.choice([-0.5, -0.25, 0.0, 0.25, 0.5]) for _ in range(6)], 0, "s") for k in range(700)]
    rows += [(k, k % 2, [pick.gauss(0, 0.3) for _ in range(4)], 0, "s") for k in range(700, 900)]
    rows += [(900, 1, None, 0, "s"), (910, None, [0.5] * 6, 0, "s"), (920, 1, [0.5] * 5 + [None], 0, "s"), (930, 1, [math.nan] * 6, 0, "s")]
    rows += [(940, 1, [math.inf] * 6, 0, "s"), (950, 1, [], 0, "s"), (960, 1, [0.0] * 6, 0, "s"), (970, 7, [0.5] * 6, 0, "s"), (None, 1, [0.5] * 6, 0, "s")]
    return rows + rows[:20] + [(5, 9, [0.5] * 6, 1, "t")]


def test_negatives_agree_with_brute_force(spark, rows, monkeypatch):
    expected = brute(rows, lambda k: k % 10 == 0)
    assert len(expected) > 1000
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected
    monkeypatch.setattr(negatives, "_BLOCK", (16, 32))  # many blocks, and several parts of anchors
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_search_stops_before_the_end_of_the_lists():
    import numpy as np

    vectors = np.random.default_rng(2).integers(-128, 128, (5000, 2))
    vectors[7] = (500, 500)
    lists = negatives.SortedLists(np.arange(5000), np.zeros(5000), vectors)
    looked_at = []

    def wanted(ids, labels):
        looked_at.extend(ids)
        return np.ones(len(ids), bool)

    (rows, scores), = lists.best(np.array([3, 3]), wanted, [(-(1 << 62), 1 << 62)], 1)
    assert rows.tolist() == [7] and scores.tolist() == [3000] and len(looked_at) < 300


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
