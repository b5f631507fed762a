"""Learners for several classes: against NumPy and brute force, and the study built on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.operators.multiclass import LinearClasses, NeighbourClasses, TreeClasses, hard_vote, soft_vote
from kestrel.plans import selection_jobs


@pytest.fixture(scope="module")
def table():
    """Two variants of 240 rows in four classes, the last class missing from the second variant's training rows."""
    draw = np.random.default_rng(8)
    centres = np.array([[0, 0, 0], [3, 0, 0], [0, 3, 0], [3, 3, 1]])
    labels = draw.integers(0, 4, 240)
    x = np.round(centres[labels] + draw.normal(size=(240, 3)), 1)
    return [
        (variant * 1000 + k, variant, int(labels[k]), [float(v) for v in x[k]], k % 4 == variant or (variant == 2 and bool(labels[k] == 3)))
        for variant in (1, 2) for k in range(240)
    ]


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table, "row long, variant int, label int, features array<double>, scored boolean").repartition(5).persist()


def split(table, variant):
    own = [r for r in table if r[1] == variant]
    parts = [[r for r in own if r[4] == scored] for scored in (False, True)]
    return [(np.array([r[0] for r in p]), np.array([r[2] for r in p]), np.array([r[3] for r in p])) for p in parts]


@pytest.mark.parametrize("loss", ["hinge", "logistic"])
def test_linear_classes_stop_where_the_loss_is_least(rows, table, loss):
    learner = LinearClasses(loss)
    weights = learner.fit(rows, 4)
    for variant in (1, 2):
        (_, labels, x), _ = split(table, variant)
        x = np.column_stack((np.ones(len(x)), x))
        sign = np.where(labels[:, None] == np.arange(4), 1.0, -1.0)

        def total(w):
            margin = sign * (x @ w.T)
            losses = np.maximum(1 - margin, 0) ** 2 if loss == "hinge" else np.logaddexp(0, -margin)
            return losses.sum() + 0.5 * (w[:, 1:] ** 2).sum()

        found = total(weights[variant])
        draw = np.random.default_rng(1)
        for size in (1e-1, 1e-2):
            for _ in range(30):
                assert total(weights[variant] + size * draw.normal(size=weights[variant].shape)) > found - 1e-2
    probabilities = np.stack([r["probabilities"] for r in learner.predict(rows, 4).collect()])
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_linear_classes_learn_where_some_partitions_hold_nothing_to_learn(rows):
    learner = LinearClasses("hinge")
    apart = rows.where(~F.col("scored")).unionByName(rows.where("scored")).persist()
    found, wanted = learner.fit(apart, 4), learner.fit(rows, 4)
    assert sorted(found) == sorted(wanted) == [1, 2]
    for variant, weights in wanted.items():
        assert found[variant] == pytest.approx(weights, abs=1e-6)


def test_neighbour_shares_equal_brute_force(rows, table):
    found = {r["row"]: r["probabilities"] for r in NeighbourClasses(3).predict(rows, 4).collect()}
    for variant in (1, 2):
        (ids, labels, x), (asked, _, queries) = split(table, variant)
        for row, query in zip(asked, queries):
            nearest = np.lexsort((ids, np.round(((x - query) ** 2).sum(axis=1), 9)))[:3]
            assert found.pop(row) == pytest.approx(np.bincount(labels[nearest], minlength=4) / 3)
    assert not found


def test_trees_keep_the_catalogue_where_a_class_is_missing(rows, table):
    for learner in (TreeClasses(4), TreeClasses(4, copies=5)):
        found = {r["row"]: r["probabilities"] for r in learner.predict(rows, 4).collect()}
        assert all(len(p) == 4 for p in found.values())
        for variant in (1, 2):
            asked, labels, _ = split(table, variant)[1]
            right = np.array([np.argmax(found[row]) for row in asked]) == labels
            known = labels < 3 if variant == 2 else labels >= 0
            assert right[known].mean() > 0.6
            assert variant == 1 or all(found[row][3] == 0 for row in asked)


def test_tied_votes_go_to_the_first_class(spark):
    frame = spark.createDataFrame([([0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0, 0.0])], "a array<double>, b array<double>, c array<double>")
    for vote in (hard_vote, soft_vote):
        shares = frame.select(vote(["a", "b", "c"], 3).alias("v")).first()["v"]
        assert shares == pytest.approx([1 / 3] * 3) and shares.index(max(shares)) == 0


def test_the_folds_of_a_grid_never_see_their_own_rows(spark):
    draw = np.random.default_rng(5)
    x, labels = np.round(64 * draw.random((120, 2))) / 64, draw.random(120) < 0.5  # exact distances, with ties
    rows = [(k, bool(labels[k]), [float(v) for v in x[k]], k % 4 + 1) for k in range(120)]
    frame = spark.createDataFrame(rows, "id long, label boolean, features array<double>, fold int")
    found = selection_jobs.knn_grid_oof(frame, [1, 5]).collect()
    assert len(found) == 240
    for row in found:
        others = np.flatnonzero(np.arange(120) % 4 != row["id"] % 4)
        nearest = others[np.lexsort((others, np.round(((x[others] - x[row["id"]]) ** 2).sum(axis=1), 12)))][: row["k"]]
        assert row["fold"] == row["id"] % 4 + 1 and row["predicted"] == (labels[nearest].mean() > 0.5)


def test_folds_learn_from_each_other_without_copies_of_rows(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(200, 3))
    labels = (x[:, 0] + draw.normal(size=200) > 0).astype(int)
    rows = [(k % 4 + 1, k, int(labels[k]), [float(v) for v in x[k]]) for k in range(200)]
    folds = spark.createDataFrame(rows, "variant int, row long, label int, features array<double>")
    copied = folds.withColumnRenamed("variant", "fold").withColumn("variant", F.explode(F.array(*(F.lit(f) for f in range(1, 5)))))
    copied = copied.withColumn("scored", F.col("variant") == F.col("fold")).drop("fold")
    learner = LinearClasses("hinge")
    found, wanted = ({r["row"]: r["margins"] for r in learner.margins(told, 1).collect()} for told in (folds, copied))
    assert len(found) == 200
    for row, margins in wanted.items():
        assert found[row] == pytest.approx(margins, abs=1e-6)
