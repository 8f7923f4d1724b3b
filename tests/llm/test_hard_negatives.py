"""Hard negatives equal those found by scoring every pair.

All vectors are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slice string, place string, score string"


def all_pairs(rows, positives, negatives):
    """The definition over every pair; rows are (vec_id, vector, label) of sound, distinct ids."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    out = []
    for a in rows:
        if a[0] % 10:
            continue
        order = sorted(((-score(a, b), b[0], b[2]) for b in rows if b[0] != a[0]))
        for p, positive, _ in [r for r in order if r[2] == a[2]][:positives]:
            fitting = [r for r in order if r[2] != a[2] and 30 * -p <= 100 * -r[0] <= 90 * -p]
            out += [(a[0], positive, rank, r[1], -p, -r[0]) for rank, r in enumerate(fitting[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 0.3, 5.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 12)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 90)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    vectors = np.float32(centres[rng.integers(0, 5, 400)] + spread * rng.normal(size=(400, 6)))
    vectors[300:] = vectors[300]  # many copies of one vector
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(400, [], 1), (410, [0.0] * 6, 2), (420, [0.5], 1)]
    odd = [(None, [1.0] * 6, 1), (430, None, 1), (440, [math.nan] * 6, 1), (450, [math.inf, 1.0], 1), (460, [1.0, None], 2),
           (470, [1.0] * 6, None)]
    table = spark.createDataFrame([(*row, *["clash"] * 3) for row in [*rows, *rows[:50], *odd]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 3, 4)


def test_near_anchors_spare_most_scores():
    """In tight groups, the scores of a parent settle nearly all vectors for its children."""
    import pyarrow as pa

    rng = np.random.default_rng(6)
    centres = np.eye(8) * 1000
    table = lambda points: pa.table({"vector": pa.array(np.rint(points).astype(int).tolist(), pa.list_(pa.int64()))})
    anchors = hard_negatives.with_tree(table(np.repeat(centres, 8, axis=0) + rng.normal(size=(64, 8))))
    rows = table(centres[rng.integers(0, 8, 500)] + 5 * rng.normal(size=(500, 8)))
    scored = sum(len(chosen) for _, chosen, _ in hard_negatives.scores_along_tree(
        anchors, rows, lambda place, low, high: high >= 500_000))
    assert scored < 0.35 * 64 * 500


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
