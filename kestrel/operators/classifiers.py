"""Binary classifiers behind one interface, for cross-validation, votes and stacking.

A learner's ``fit`` takes rows with ``id`` (bigint), ``label`` (boolean), ``features``
(array<double>) and ``vec`` (ml vector) and returns a fitted model whose ``score`` adds
``probability`` (of the positive class, NULL for label-only models), ``margin`` and
``predicted`` to rows keyed by ``id``. Linear SVMs, trees, forests, boosted trees and
logistic regression are MLlib estimators; the kernel SVM adds Nystroem features from
broadcast landmarks; kNN and Gaussian naive Bayes are aggregates and block joins.

A learner that can score all folds of a cross-validation together has ``score_folds``, which
returns what :func:`score_folds` does.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ranking import seeded_rank
from kestrel.operators.multiclass import numbered
from kestrel.operators.neighbours import knn
from kestrel.session import run_concurrently, ship_package, work_path

MLLIB_MAX_DEPTH = 30
# Stored partitions that a task of a gathered fit reads in turn, where there are more than two for each core.
PARTITIONS_PER_TASK = 8

MODEL_ALIASES = {
    "SVC": "svm", "SVM": "svm",
    "DecisionTree": "tree",
    "kNN": "knn", "KNN": "knn",
    "LogisticClassifier": "logistic",
    "GaussianNB": "gaussian_nb",
    "ANN": "ann",
    "RandomForest": "forest",
    "GradientBoosting": "gbt",
}

ALLOWED_PARAMS = {
    "svm": {"C", "kernel", "gamma", "degree", "coef0", "landmarks", "seed"},
    "tree": {"max_depth", "seed"},
    "knn": {"n_neighbors", "K"},
    "logistic": set(),
    "gaussian_nb": set(),
    "forest": {"n_trees", "max_depth", "sample_fraction", "seed"},
    "gbt": {"n_rounds", "step", "max_depth", "seed"},
    "ann": {"topology", "learningRate", "maxEpochs", "maxEpochsVal", "numExecutions", "validationRatio"},
}


def _label_double(df: DataFrame) -> DataFrame:
    return df.withColumn("_y", F.col("label").cast("double"))


def fit_persisted(est, df: DataFrame, extra: tuple[str, ...] = (), gathered: bool = False):
    """Fit an iterative MLlib estimator on only the columns it reads, persisted for the fit.

    MLlib passes over its input once per iteration; without persisting, every pass would
    re-read the parquet and recompute the scaling. Memory-and-disk storage lets
    partitions that do not fit spill instead of failing, and lost blocks are recomputed
    from lineage if an executor goes away. Every task of every pass reports to the driver, so
    with ``gathered`` a task takes several partitions of a large table.
    """
    rows = _label_double(df).select("vec", "_y", *extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not gathered:
            return est.fit(rows)
        cores, parts = df.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
        return est.fit(rows.coalesce(max(cores, math.ceil(parts / PARTITIONS_PER_TASK))) if parts > 2 * cores else rows)
    finally:
        rows.unpersist()


def _out(df: DataFrame, prob, margin, predicted) -> DataFrame:
    return df.select("id", prob.cast("double").alias("probability"), margin.cast("double").alias("margin"), predicted.alias("predicted"))


def score_folds(rows: DataFrame, make_learner: Callable[[], object], folds: list[int], workers: int = 4) -> DataFrame:
    """Each row's score by a model of the other folds: (fold, id, probability, predicted)."""
    learner = make_learner()
    if hasattr(learner, "score_folds"):
        return learner.score_folds(rows, folds, workers)

    def one(fold: int) -> DataFrame:
        scored = make_learner().fit(rows.filter(F.col("fold") != fold)).score(rows.filter(F.col("fold") == fold))
        return scored.select(F.lit(fold).cast("int").alias("fold"), "id", "probability", "predicted")

    return reduce(DataFrame.unionByName, run_concurrently(one, folds, workers))


# ---------------------------------------------------------------- MLlib wrappers

@dataclass
class MLlibModel:
    model: object
    kind: str

    def score(self, df: DataFrame) -> DataFrame:
        t = self.model.transform(df.select("id", "vec"))
        raw = vector_to_array("rawPrediction")
        if self.kind == "svm":
            margin = F.element_at(raw, 2)
            return _out(t, F.lit(None), margin, margin >= 0)
        prob = F.element_at(vector_to_array("probability"), 2)
        return _out(t, prob, F.element_at(raw, 2), prob >= 0.5)


@dataclass
class LinearSVM:
    """Soft-margin linear SVM with cost C: MLlib hinge loss with regParam = 1 / (C n)."""

    C: float = 1.0
    max_iter: int = 100
    tol: float = 1e-3

    def fit(self, df: DataFrame) -> MLlibModel:
        n = df.count()
        est = LinearSVC(
            featuresCol="vec", labelCol="_y", regParam=1.0 / (self.C * max(n, 1)), standardization=False,
            maxIter=self.max_iter, tol=self.tol,
        )
        return MLlibModel(fit_persisted(est, df, gathered=True), "svm")


@dataclass
class Tree:
    """Gini tree; depth -1 is as deep as MLlib allows, and a greater depth than that is an error.

    ``weight_col`` gives row weights.
    """

    max_depth: int = 7
    seed: int = 42
    max_bins: int = 64
    weight_col: str | None = None

    def fit(self, df: DataFrame) -> MLlibModel:
        depth = MLLIB_MAX_DEPTH if self.max_depth in (-1, None) else int(self.max_depth)
        if depth > MLLIB_MAX_DEPTH:
            raise ValueError(f"a tree can be {MLLIB_MAX_DEPTH} levels deep at most, not {depth}")
        est = DecisionTreeClassifier(
            featuresCol="vec", labelCol="_y", maxDepth=depth, impurity="gini", maxBins=self.max_bins, seed=self.seed
        )
        if self.weight_col:
            est = est.setWeightCol(self.weight_col)
            return MLlibModel(fit_persisted(est, df, (self.weight_col,)), "tree")
        return MLlibModel(fit_persisted(est, df), "tree")


@dataclass
class Logistic:
    reg: float = 0.0
    max_iter: int = 200

    def fit(self, df: DataFrame) -> MLlibModel:
        est = LogisticRegression(featuresCol="vec", labelCol="_y", regParam=self.reg, maxIter=self.max_iter, family="binomial")
        return MLlibModel(fit_persisted(est, df), "logistic")


@dataclass
class Forest:
    n_trees: int = 100
    max_depth: int = 10
    sample_fraction: float = 0.7
    seed: int = 42

    def fit(self, df: DataFrame) -> MLlibModel:
        est = RandomForestClassifier(
            featuresCol="vec", labelCol="_y", numTrees=self.n_trees, maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt", subsamplingRate=self.sample_fraction, bootstrap=True, seed=self.seed,
            maxBins=64,
        )
        return MLlibModel(fit_persisted(est, df), "forest")


@dataclass
class Boosted:
    n_rounds: int = 30
    step: float = 1.0
    max_depth: int = 2
    seed: int = 42

    def fit(self, df: DataFrame) -> MLlibModel:
        est = GBTClassifier(
            featuresCol="vec", labelCol="_y", maxIter=self.n_rounds, stepSize=self.step, maxDepth=self.max_depth,
            lossType="logistic", seed=self.seed, maxBins=64,
        )
        return MLlibModel(fit_persisted(est, df), "gbt")


# ---------------------------------------------------------------- kernel SVM

def kernel_matrix(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    if kernel == "rbf":
        d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-gamma * np.maximum(d, 0.0))
    if kernel in ("poly", "polynomial"):
        return (gamma * a @ b.T + coef0) ** degree
    if kernel == "sigmoid":
        return np.tanh(gamma * a @ b.T + coef0)
    if kernel == "linear":
        return a @ b.T
    raise ValueError(f"unknown kernel {kernel!r}")


@dataclass
class NystroemFeatures:
    """Maps rows to m features whose inner products approximate the kernel."""

    landmarks: np.ndarray
    projection: np.ndarray
    kernel: str
    gamma: float
    degree: int
    coef0: float

    def transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        me = self
        b = df.sparkSession.sparkContext.broadcast((me.landmarks, me.projection))
        names = [c for c in df.columns if c != "features"]
        schema = ", ".join(f"`{n}` {t}" for n, t in df.select(*names).dtypes) + ", features array<double>"

        def run(batches):
            land, proj = b.value
            for part in batches:
                if part.empty:
                    continue
                x = np.stack(part["features"].to_numpy()).astype(float)
                k = kernel_matrix(x, land, me.kernel, me.gamma, me.degree, me.coef0)
                out = part[names].copy()
                out["features"] = list(k @ proj)
                yield out

        mapped = df.select(*names, "features").mapInPandas(run, schema)
        return mapped.withColumn("vec", array_to_vector("features"))


@dataclass
class KernelSVM:
    """Kernel SVM re-aimed for scale: Nystroem features from m seeded landmark rows, then a
    linear SVM. Non-positive eigenvalues of the landmark kernel (indefinite sigmoid
    kernels) are dropped."""

    C: float = 1.0
    kernel: str = "rbf"
    gamma: float = 0.1
    degree: int = 3
    coef0: float = 0.0
    landmarks: int = 300
    seed: int = 42

    def mapper(self, df: DataFrame) -> NystroemFeatures:
        """Nystroem map from ``landmarks`` seeded rows of ``df`` (a bounded sample)."""
        if self.kernel not in ("rbf", "poly", "polynomial", "sigmoid", "linear"):
            raise ValueError(f"unknown kernel {self.kernel!r}")
        ranked = seeded_rank(df.select("id", "features"), "id", self.seed, salt=":landmarks")
        rows = ranked.filter(F.col("_rank") <= self.landmarks).select("features").collect()
        land = np.array([r[0] for r in rows], dtype=float)
        kmm = kernel_matrix(land, land, self.kernel, self.gamma, self.degree, self.coef0)
        vals, vecs = np.linalg.eigh((kmm + kmm.T) / 2)
        keep = vals > 1e-10 * max(vals.max(), 1e-300)
        proj = vecs[:, keep] / np.sqrt(vals[keep])
        return NystroemFeatures(land, proj, self.kernel, self.gamma, int(self.degree), float(self.coef0))

    def fit(self, df: DataFrame):
        mapper = self.mapper(df)
        inner = LinearSVM(self.C).fit(mapper.transform(df.select("id", "label", "features")))
        return MappedModel(mapper, inner)


@dataclass
class MappedModel:
    mapper: NystroemFeatures
    inner: MLlibModel

    def score(self, df: DataFrame) -> DataFrame:
        return self.inner.score(self.mapper.transform(df.select("id", "features")))


# ---------------------------------------------------------------- kNN and naive Bayes

def fold_neighbours(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The ``k`` nearest rows of other folds, by one search for all folds: (row, rank, label), and the rows by number.

    Ties of distance go to the lowest id.
    """
    path = work_path(rows.sparkSession, "fold-neighbours")
    table = numbered(rows.select("id", F.col("fold").cast("int").alias("fold"), "label", "features"), path, ("id", "fold"))
    asked, known = (table.select(F.col("row").alias(name), F.col("features").alias("vec"), "fold") for name in ("qid", "rid"))
    found = knn(asked, known, k, exclude_same="fold")
    told = found.join(table.select(F.col("row").alias("rid"), "label"), "rid")
    return told.select(F.col("qid").alias("row"), "rank", "label"), table


@dataclass
class KNN:
    k: int = 3

    def score_folds(self, rows: DataFrame, folds: list[int], workers: int) -> DataFrame:
        nearest, table = fold_neighbours(rows, self.k)
        shares = nearest.groupBy("row").agg(F.avg(F.col("label").cast("double")).alias("probability"))
        return shares.join(table, "row").select("fold", "id", "probability", (F.col("probability") > 0.5).alias("predicted"))

    def fit(self, df: DataFrame):
        return KNNModel(self.k, df.select(F.col("id").alias("rid"), F.col("features").alias("vec"), "label"))


@dataclass
class KNNModel:
    k: int
    train: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        q = df.select(F.col("id").alias("qid"), F.col("features").alias("vec"))
        nbrs = knn(q, self.train.select("rid", "vec"), self.k)
        votes = nbrs.join(self.train.select("rid", "label"), "rid").groupBy("qid").agg(
            F.avg(F.col("label").cast("double")).alias("_share")
        )
        return _out(
            votes.withColumnRenamed("qid", "id"), F.col("_share"), F.col("_share") - F.lit(0.5), F.col("_share") > 0.5
        )


@dataclass
class GaussianNB:
    """One diagonal Gaussian per class: priors, means and population variances by aggregate."""

    var_floor: float = 0.0

    def fit(self, df: DataFrame):
        d = len(df.select("features").first()[0])
        aggs = [F.count(F.lit(1)).alias("n")]
        for i in range(d):
            x = F.element_at("features", i + 1)
            aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
        rows = df.groupBy("label").agg(*aggs).collect()
        total = sum(r["n"] for r in rows)
        params = {}
        for r in rows:
            var = np.array([r[f"v{i}"] for i in range(d)]) + self.var_floor
            if np.any(var <= 0):
                raise ValueError("a class has a zero-variance feature")
            params[bool(r["label"])] = (math.log(r["n"] / total), np.array([r[f"m{i}"] for i in range(d)]), var)
        if set(params) != {True, False}:
            raise ValueError("both classes are needed")
        return GaussianNBModel(params)


def gaussian_log_score(params: tuple, d: int) -> F.Column:
    prior, mean, var = params
    total = F.lit(prior)
    for i in range(d):
        x = F.element_at("features", i + 1)
        total = total - F.lit(0.5 * math.log(2 * math.pi * var[i])) - (x - F.lit(mean[i])) ** 2 / F.lit(2 * var[i])
    return total


@dataclass
class GaussianNBModel:
    params: dict

    def score(self, df: DataFrame) -> DataFrame:
        d = len(self.params[True][1])
        lp = gaussian_log_score(self.params[True], d)
        ln = gaussian_log_score(self.params[False], d)
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(ln - lp))
        return _out(df, prob, lp - ln, prob >= 0.5)


# ---------------------------------------------------------------- configs

def parse_params(params: str | dict | None) -> dict:
    if params is None:
        return {}
    return json.loads(params) if isinstance(params, str) else dict(params)


def canonical_type(model_type: str) -> str:
    if model_type not in MODEL_ALIASES:
        raise ValueError(f"unknown model type {model_type!r}")
    return MODEL_ALIASES[model_type]


def make_learner(model_type: str, params: str | dict | None = None, seed: int = 42):
    """A learner for a model_configs row; an unknown type or parameter is an error."""
    kind = canonical_type(model_type)
    p = parse_params(params)
    unknown = set(p) - ALLOWED_PARAMS[kind]
    if unknown:
        raise ValueError(f"unknown parameters for {model_type}: {sorted(unknown)}")
    if kind == "svm":
        kernel = p.get("kernel", "rbf")
        if kernel == "linear":
            return LinearSVM(float(p.get("C", 1.0)))
        return KernelSVM(
            float(p.get("C", 1.0)), kernel, float(p.get("gamma", 0.1)), int(p.get("degree", 3)),
            float(p.get("coef0", 0.0)), int(p.get("landmarks", 300)), int(p.get("seed", seed)),
        )
    if kind == "tree":
        return Tree(int(p.get("max_depth", -1)), int(p.get("seed", seed)))
    if kind == "knn":
        return KNN(int(p.get("n_neighbors", p.get("K", 3))))
    if kind == "logistic":
        return Logistic()
    if kind == "gaussian_nb":
        return GaussianNB()
    if kind == "forest":
        return Forest(int(p.get("n_trees", 100)), int(p.get("max_depth", 10)), float(p.get("sample_fraction", 0.7)), int(p.get("seed", seed)))
    if kind == "gbt":
        return Boosted(int(p.get("n_rounds", 30)), float(p.get("step", 1.0)), int(p.get("max_depth", 2)), int(p.get("seed", seed)))
    raise ValueError(f"{model_type} is trained by the network trainer, not as a single learner")


def to_model_rows(df: DataFrame, id_col: str, label_col: str, features_col: str = "features") -> DataFrame:
    """Rows in the learner layout: id, label, features and the same values as an ml vector."""
    return df.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(features_col).alias("features")
    ).withColumn("vec", array_to_vector("features"))
