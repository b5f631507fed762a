"""Hard negatives against scores of every pair, with small trees so that several are searched."""

import numpy as np
import pytest

from kestrel.llm import hard_negatives


def brute_force(rows, positives=5, negatives=3):
    ids, labels, vectors = (np.array(x) for x in zip(*((r[0], r[1], r[2]) for r in rows)))
    found = []
    for anchor in np.flatnonzero([r[3] for r in rows]):
        scores = (vectors @ vectors[anchor]).astype(int)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != ids[anchor]]
        for p in [k for k in order if labels[k] == labels[anchor]][:positives]:
            fits = [k for k in order if labels[k] != labels[anchor] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(ids[anchor], ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("sizes", [None, (64, 16, 4)])
def test_equals_scores_of_every_pair(spark, monkeypatch, sizes):
    if sizes:
        for name, size in zip(("TREE_ROWS", "PACK_ROWS", "DIRECTORY_TREES"), sizes):
            monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.integers(-9, 10, (900, 5))]
    vectors[100:300] = [vectors[100]] * 200  # many equal vectors
    rows = [(k, int(draw.choice([0, 0, 0, 1, 2, 7])), v, k % 9 == 0) for k, v in enumerate(vectors)]
    rows += [(1000, 8, [3.0] * 5, True), (1001, 9, [0.0] * 5, True), (1002, 9, [0.0] * 5, False)]  # a label of its own; scores of 0
    odd = [(2000, None, [1.0] * 5, True), (2001, 1, None, True), (2002, 1, [1.0, None, 1.0, 1.0, 1.0], True), (2003, 1, [float("nan")] * 5, True), (2004, 1, [float("inf")] * 5, False), (None, 1, [9.0] * 5, True)]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>, anchor boolean").repartition(4)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(frame).collect())) == brute_force(rows)
    assert hard_negatives.mine_hard_negatives(frame.limit(0)).count() == 0


def test_score_bounds_hold_and_tiles_keep_all_rows():
    draw = np.random.default_rng(4)
    points, vectors = draw.normal(size=(500, 6)), draw.normal(size=(20, 6))
    order = hard_negatives.tile_order(points, 16)
    assert sorted(order) == list(range(500))
    leaf = points[order[:16]]
    least, most = hard_negatives.score_bounds(vectors, leaf.min(axis=0)[None], leaf.max(axis=0)[None])
    scores = vectors @ leaf.T
    assert np.all(least <= scores + 1e-9) and np.all(scores <= most + 1e-9)
