"""Model jobs checked by held-out accuracy, a brute-force fit and argument validation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import classifiers as C
from kestrel.plans import model_jobs
from kestrel.schema import FLOWER_FEATURES
from kestrel.sources.lab import flowers_complete


def test_logistic_regression_beats_the_larger_class(spark, sf01):
    out = model_jobs.logistic_regression_job(spark, sf01)
    train, test = model_jobs.sonar_split(spark, sf01)
    truth = test.select(F.col("id").alias("return_id"), F.col("label").alias("is_mine"))
    acc = model_jobs.accuracy_of(out, truth, "return_id", "predicted_mine", "is_mine")
    assert acc > model_jobs.larger_class_share(truth, "is_mine")


def test_gaussian_nb_matches_a_numpy_fit(spark, sf001):
    out = {r.flower_id: (r.predicted, r.probs) for r in model_jobs.gaussian_nb_job(spark, sf001).collect()}
    rows = flowers_complete(spark, sf001).collect()
    x = np.array([[r[c] for c in FLOWER_FEATURES] for r in rows], dtype=float)
    y = np.array([r["species"] for r in rows])
    classes = sorted(set(y))
    logp = []
    for c in classes:
        xc = x[y == c]
        mu, var = xc.mean(0), xc.var(0)
        logp.append(math.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(1))
    logp = np.array(logp).T
    probs = np.exp(logp - logp.max(1, keepdims=True))
    probs /= probs.sum(1, keepdims=True)
    for r, p in zip(rows, probs):
        predicted, got = out[r["flower_id"]]
        assert np.allclose(got, p, atol=1e-9)
        assert predicted == classes[int(np.argmax(p))]


def test_unknown_model_type_and_parameter_are_errors():
    with pytest.raises(ValueError):
        C.make_learner("Perceptron", "{}")
    with pytest.raises(ValueError):
        C.make_learner("DecisionTree", '{"max_depth": 3, "min_samples_leaf": 2}')
    assert isinstance(C.make_learner("SVM", '{"C": 1, "kernel": "linear"}'), C.LinearSVM)
    assert isinstance(C.make_learner("KNN", '{"n_neighbors": 5}'), C.KNN)


def test_too_deep_a_tree_is_an_error(spark):
    with pytest.raises(ValueError, match="30"):
        C.Tree(31).fit(spark.range(1))


def test_unknown_kernel_is_an_error(spark):
    rows = spark.createDataFrame([(1, True, [0.0, 1.0]), (2, False, [1.0, 0.0])], "id long, label boolean, features array<double>")
    with pytest.raises(ValueError):
        C.KernelSVM(kernel="laplace").fit(rows)
