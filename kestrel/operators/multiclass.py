"""Classifiers for any number of classes that learn many variants of a table side by side.

A variant is one choice of training rows and of rows to score, such as a fold. Rows carry the
``variant``, a unique ``row`` number, the ``label`` (place of the class in the catalogue, from 0), ``features`` and
``scored``: those that are not scored teach. A learner's ``predict`` returns ``row`` and ``probabilities``, in catalogue order,
for every scored row. Linear models also take a table without ``scored``: each variant is then a fold that scores
its own rows and learns from all others, so that no row is copied. So cross-validation, votes and stacking need no loop over folds: linear models
advance all variants in each pass, one search finds the neighbours of all, and only MLlib's trees
are fitted one variant at a time, a few at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.arrays import argmax_index
from kestrel.operators.neighbours import knn
from kestrel.session import run_concurrently, ship_package


def one_hot_of(place: Column, classes: int) -> Column:
    """Certainty for the class at a place, counted from 1."""
    return F.array(*((place == k + 1).cast("double") for k in range(classes)))


def hard_vote(members: list[str], classes: int) -> Column:
    """Each class's share of the members whose most probable class it is."""
    places = [argmax_index(name) for name in members]
    return F.array(*(sum((place == k + 1).cast("double") for place in places) / len(members) for k in range(classes)))


def soft_vote(members: list[str], classes: int) -> Column:
    """The mean of the members' probabilities."""
    return F.array(*(sum(F.element_at(name, k + 1) for name in members) / len(members) for k in range(classes)))


@dataclass
class LinearClasses:
    """One linear model per class against the rest, fitted by Newton steps on squared hinge or logistic loss.

    ``classes`` may be 1, for a model of label 0 against all others.

    Each pass over the rows gives every variant and class its loss, slope and curvature; a step that
    raises the loss is halved. Fitting ends when no slope is left, and an unfinished fit is an error.
    With ``hinge`` the result names a class and no probabilities, so the class counts as certain.
    """

    loss: str = "hinge"
    cost: float = 1.0
    max_passes: int = 60
    tolerance: float = 1e-5

    def _slopes(self, x: np.ndarray, sign: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each class: the loss, its gradient and its second derivatives, side by side."""
        margin = sign * (x @ weights.T)
        if self.loss == "hinge":
            short = np.maximum(1 - margin, 0)
            loss, slope, bend = short**2, -2 * short, 2.0 * (short > 0)
        else:
            right = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss, slope, bend = np.logaddexp(0, -margin), right - 1, right * (1 - right)
        gradient = (sign * slope).T @ x
        second = np.stack([(x * weight[:, None]).T @ x for weight in bend.T])
        return self.cost * np.column_stack((loss.sum(axis=0), gradient, second.reshape(len(second), -1)))

    def fit(self, rows: DataFrame, classes: int) -> dict[int, np.ndarray]:
        """The weights of each variant: a row for each class, the constant first."""
        spark = rows.sparkSession
        ship_package(spark)
        by_fold = "scored" not in rows.columns
        train = (rows if by_fold else rows.where(~F.col("scored"))).select("variant", "label", "features").persist()
        try:
            variants = [r["variant"] for r in train.select("variant").distinct().collect()]
            if not variants:
                return {}
            size = len(train.first()["features"]) + 1
            weights, steps = ({v: np.zeros((classes, size)) for v in variants} for _ in range(2))
            reached = {v: np.full(classes, np.inf) for v in variants}
            ridge = np.eye(size)
            ridge[0, 0] = 1e-6  # the constant is free, but for a trace that keeps the matrix regular
            waiting = set(variants)
            for _ in range(self.max_passes):
                told = spark.sparkContext.broadcast({v: weights[v] + steps[v] for v in waiting})

                def measure(batches: Iterator[pd.DataFrame], told=told) -> Iterator[pd.DataFrame]:
                    sums: dict[int, np.ndarray] = {}
                    for part in batches:
                        for own in [part] if by_fold and len(part) else (own for _, own in part[part["variant"].isin(list(told.value))].groupby("variant")):
                            x = np.column_stack((np.ones(len(own)), np.stack(own["features"])))
                            sign = np.where(own["label"].to_numpy()[:, None] == np.arange(classes), 1.0, -1.0)
                            place = own["variant"].to_numpy()
                            for variant in told.value if by_fold else place[:1]:
                                teaches = place != variant if by_fold else slice(None)
                                sums[variant] = sums.get(variant, 0) + self._slopes(x[teaches], sign[teaches], told.value[variant])
                    if sums:  # a partition may hold no row that teaches
                        yield pd.DataFrame({"variant": list(sums), "sums": [total.ravel() for total in sums.values()]})

                partial = train.mapInPandas(measure, "variant int, sums array<double>").select("variant", array_to_vector("sums").alias("sums"))
                for row in partial.groupBy("variant").agg(vector_to_array(Summarizer.sum(F.col("sums"))).alias("sums")).collect():
                    variant, total = row["variant"], np.array(row["sums"]).reshape(classes, -1)
                    tried = told.value[variant]
                    loss = total[:, 0] + 0.5 * np.einsum("ki,ij,kj->k", tried, ridge, tried)
                    gradient = total[:, 1 : size + 1] + tried @ ridge
                    newton = -np.linalg.solve(total[:, size + 1 :].reshape(classes, size, size) + ridge, gradient[:, :, None])[:, :, 0]
                    worse = loss > reached[variant] + 1e-9 * np.abs(loss)
                    weights[variant] = np.where(worse[:, None], weights[variant], tried)
                    reached[variant] = np.where(worse, reached[variant], loss)
                    steps[variant] = np.where(worse[:, None], steps[variant] / 2, newton)
                    gain = -0.5 * (gradient * newton).sum(axis=1)  # what the next step can still win
                    if not worse.any() and np.all(gain <= self.tolerance * (1 + loss)):
                        waiting.discard(variant)
                told.unpersist()
                if not waiting:
                    return weights
            raise RuntimeError(f"{len(waiting)} linear models did not converge in {self.max_passes} passes")
        finally:
            train.unpersist()

    def margins(self, rows: DataFrame, classes: int) -> DataFrame:
        """``row`` and ``margins`` of every scored row: above 0 for the classes that its model sees in it."""
        told = rows.sparkSession.sparkContext.broadcast(self.fit(rows, classes))

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                for variant, own in part.groupby("variant"):
                    weights = told.value[variant]
                    yield pd.DataFrame({"row": own["row"], "margins": list(np.stack(own["features"]) @ weights[:, 1:].T + weights[:, 0])})

        asked = rows.where("scored") if "scored" in rows.columns else rows
        return asked.select("variant", "row", "features").mapInPandas(score, "row long, margins array<double>")

    def predict(self, rows: DataFrame, classes: int) -> DataFrame:
        margins = self.margins(rows, classes)
        if self.loss == "hinge":
            return margins.select("row", one_hot_of(argmax_index("margins"), classes).alias("probabilities"))
        shares = margins.withColumn("shares", F.transform("margins", lambda z: 1 / (1 + F.exp(-z))))
        total = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b)
        return shares.select("row", F.transform("shares", lambda share: share / total).alias("probabilities"))


@dataclass
class TreeClasses:
    """Gini trees by MLlib; more than one are bootstrapped copies whose probabilities are averaged (bagging)."""

    max_depth: int = 7
    copies: int = 1
    seed: int = 42
    at_once: int = 8

    def predict(self, rows: DataFrame, classes: int) -> DataFrame:
        # The class attribute keeps the number of classes where a variant's training rows lack one.
        named = {"ml_attr": {"type": "nominal", "name": "label", "vals": [str(k) for k in range(classes)]}}
        told = rows.withColumn("vec", array_to_vector("features")).withColumn("label", F.col("label").cast("double")).withMetadata("label", named)
        options = {"featuresCol": "vec", "labelCol": "label", "maxDepth": self.max_depth, "maxBins": 64, "seed": self.seed}
        learner = DecisionTreeClassifier(**options)
        if self.copies > 1:
            learner = RandomForestClassifier(**options, numTrees=self.copies, featureSubsetStrategy="all", bootstrap=True)

        def one(variant: int) -> DataFrame:
            own = told.where(F.col("variant") == variant)
            model = learner.fit(own.where(~F.col("scored")))
            return model.transform(own.where("scored")).select("row", vector_to_array("probability").alias("probabilities"))

        variants = sorted(r["variant"] for r in rows.select("variant").distinct().collect())
        return reduce(DataFrame.unionByName, run_concurrently(one, variants, self.at_once))


@dataclass
class NeighbourClasses:
    """Shares of the classes among the ``k`` nearest training rows; ties in distance go to the lower row number."""

    k: int = 3

    def neighbours(self, rows: DataFrame) -> DataFrame:
        """The nearest training rows of every scored row: its ``row``, and their ``label`` and ``rank`` from 1."""
        # One more coordinate keeps the variants further apart than any two rows of one variant.
        length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
        apart = 2 * (rows.agg(F.max(length)).first()[0] or 0.0) + 1
        placed = rows.withColumn("vec", F.concat("features", F.array(F.col("variant") * F.lit(apart))))
        train = placed.where(~F.col("scored"))
        found = knn(placed.where("scored").select(F.col("row").alias("qid"), "vec"), train.select(F.col("row").alias("rid"), "vec"), self.k)
        told = found.join(train.select(F.col("row").alias("rid"), "label", "variant"), "rid")
        told = told.join(rows.where("scored").select(F.col("row").alias("qid"), F.col("variant").alias("own")), "qid").where("variant = own")
        return told.select(F.col("qid").alias("row"), "label", "rank")

    def predict(self, rows: DataFrame, classes: int) -> DataFrame:
        shares = F.array(*(F.avg((F.col("label") == k).cast("double")) for k in range(classes)))
        return self.neighbours(rows).groupBy("row").agg(shares.alias("probabilities"))


def numbered(rows: DataFrame, path: str, order: tuple[str, ...] = ("variant", "id")) -> DataFrame:
    """Rows in the given order, with their number as ``row``, in a written table."""
    rows.orderBy(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
