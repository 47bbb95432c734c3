"""Hard negatives, held against all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import hard_negatives
from encore.llm.hard_negatives import cells_by_bound, mine_hard_negatives


def by_all_pairs(ids, labels, vectors, anchors, positives=5, negatives=10):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(hard[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in found)


@pytest.mark.parametrize(("number", "width", "spread"), [(9000, 12, 40), (400, 3, 3), (60, 1, 5)])
def test_negatives_equal_all_pairs(spark, monkeypatch, number, width, spread):
    monkeypatch.setattr(hard_negatives, "SHARD", number // 2)
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    draw = np.random.default_rng(number)
    centres = draw.integers(-100, 100, (8, width))
    vectors = centres[draw.integers(0, 8, number)] + draw.integers(-spread, spread + 1, (number, width))
    ids, labels = draw.permutation(number * 3)[:number], draw.integers(0, 4, number)
    vectors[:number // 3] = vectors[0]  # a third are copies of one vector
    rows = [(int(i), v.tolist(), int(y), "x") for i, v, y in zip(ids, vectors, labels)]
    odd = [(9001, None, 1, "x"), (9003, [1] * width, None, "x"), (9006, [None] * width, 1, "x"), (None, [1] * width, 1, "x"), (9009, [], 1, "x"), (9012, [5] * (width + 1), 1, "x"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, label int, rank string")
    found = mine_hard_negatives(table, "vec_id % 30 = 0").collect()
    want = by_all_pairs(ids, labels, vectors, np.flatnonzero(ids % 30 == 0))
    assert want and sorted(map(tuple, found)) == want


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, float("nan")], 1), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert mine_hard_negatives(table, "vec_id = 7").collect() == []
    assert mine_hard_negatives(table, "vec_id = 2").collect() == []
    assert mine_hard_negatives(table.limit(0), "true").collect() == []


def test_cells_come_by_falling_bound():
    draw = np.random.default_rng(3)
    left, right = draw.normal(size=9), draw.normal(size=7)
    visited = list(cells_by_bound(left, right))
    assert sorted((i, j) for _, i, j in visited) == [(i, j) for i in range(9) for j in range(7)]
    assert [b for b, _, _ in visited] == sorted((left[:, None] + right).ravel(), reverse=True)
