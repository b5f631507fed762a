"""Single-model jobs: SVMs, trees, forests, boosting, logistic regression, naive Bayes.

Article jobs share the time split of :mod:`kestrel.plans.news_setup`; sonar and flower
jobs hold out 20% of each class with the seeded stratified split.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.arrays import classes_literal
from kestrel.operators import classifiers as C
from kestrel.operators import metrics as M
from kestrel.operators import sampling as S
from kestrel.operators.gaussian import fit_gaussian_classes
from kestrel.plans.news_setup import time_split
from kestrel.schema import FLOWER_FEATURES, SONAR_FEATURES
from kestrel.sources.lab import flowers_complete, sonar_valid
from kestrel.session import run_concurrently
from kestrel.sources.tables import read_table


def news_model_rows(spark: SparkSession, tables_dir: str, scaling: str = "minmax"):
    split = time_split(spark, tables_dir, scaling)
    train = C.to_model_rows(split.train, "article_id", "popular")
    test = C.to_model_rows(split.test, "article_id", "popular")
    return split, train, test


def _article_output(scored: DataFrame, cols: list[tuple[str, str]]) -> DataFrame:
    return scored.select(F.col("id").alias("article_id"), *[F.col(src).alias(dst) for src, dst in cols])


# ---------------------------------------------------------------- SVMs

def svm_linear_job(spark: SparkSession, tables_dir: str, C_cost: float = 1.0) -> DataFrame:
    _split, train, test = news_model_rows(spark, tables_dir)
    model = C.LinearSVM(C_cost).fit(train)
    return _article_output(model.score(test), [("margin", "margin"), ("predicted", "predicted")])


def pick_config(spark: SparkSession, tables_dir: str, model_type: str, **wanted) -> tuple[int, str, dict]:
    """The first model_configs row (lowest config_id) of a type whose params hold ``wanted``."""
    rows = read_table(spark, tables_dir, "model_configs").orderBy("config_id").collect()
    kind = C.canonical_type(model_type)
    for r in rows:
        if C.MODEL_ALIASES.get(r["model_type"]) != kind:
            continue
        p = C.parse_params(r["params"])
        if all(p.get(k) == v for k, v in wanted.items()):
            return r["config_id"], r["model_type"], p
    raise ValueError(f"no {model_type} config with {wanted}")


def svm_kernel_job(spark: SparkSession, tables_dir: str, kernel: str = "poly", degree: int | None = 3) -> DataFrame:
    """Kernel SVM from a model_configs row (polynomial degree 3 by default), Nystroem-approximated."""
    wanted = {"kernel": kernel}
    if degree is not None and kernel == "poly":
        wanted["degree"] = degree
    _cid, mtype, params = pick_config(spark, tables_dir, "SVC", **wanted)
    _split, train, test = news_model_rows(spark, tables_dir)
    model = C.make_learner(mtype, params).fit(train)
    return _article_output(model.score(test), [("margin", "margin"), ("predicted", "predicted")])


def svm_probability_job(spark: SparkSession, tables_dir: str, C_cost: float = 1.0, folds: int = 5, seed: int = 42) -> DataFrame:
    """Platt-calibrated probabilities from out-of-fold margins, and support-vector flags."""
    _split, train, test = news_model_rows(spark, tables_dir)
    folded = S.kfold(train, "id", folds, seed).persist(StorageLevel.MEMORY_AND_DISK)

    def fold_margins(f: int) -> DataFrame:
        m = C.LinearSVM(C_cost).fit(folded.filter(F.col("fold") != f))
        return m.score(folded.filter(F.col("fold") == f)).select("id", "margin")

    parts = run_concurrently(fold_margins, range(1, folds + 1))
    oof = parts[0]
    for part in parts[1:]:
        oof = oof.unionByName(part)
    calib_rows = oof.join(train.select("id", "label"), "id").select(
        array_to_vector(F.array("margin")).alias("m"), F.col("label").cast("double").alias("y")
    )
    platt = LogisticRegression(featuresCol="m", labelCol="y", regParam=0.0).fit(calib_rows)
    a, b = float(platt.coefficients[0]), float(platt.intercept)
    final = C.LinearSVM(C_cost).fit(train)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b))))
    tr = final.score(train).join(train.select("id", "label"), "id").select(
        "id", F.lit("train").alias("role"), prob.alias("probability"),
        (F.when(F.col("label"), 1.0).otherwise(-1.0) * F.col("margin") <= 1.0).alias("is_support"),
    )
    te = final.score(test).select("id", F.lit("test").alias("role"), prob.alias("probability"), F.lit(False).alias("is_support"))
    out = tr.unionByName(te).withColumnRenamed("id", "article_id")
    return out.withMetadata("probability", {"platt_slope": a, "platt_intercept": b})


# ---------------------------------------------------------------- trees and forests

def decision_tree_job(spark: SparkSession, tables_dir: str, max_depth: int = 7) -> DataFrame:
    _split, train, test = news_model_rows(spark, tables_dir, "none")
    model = C.Tree(max_depth).fit(train)
    return _article_output(model.score(test), [("probability", "probability"), ("predicted", "predicted")])


def random_forest_job(spark: SparkSession, tables_dir: str, n_trees: int = 100) -> DataFrame:
    _split, train, test = news_model_rows(spark, tables_dir, "none")
    model = C.Forest(n_trees, 10, 0.7).fit(train)
    return _article_output(model.score(test), [("probability", "probability"), ("predicted", "predicted")])


def feature_importance_job(spark: SparkSession, tables_dir: str, top_k: int = 18, n_trees: int = 100) -> DataFrame:
    """Impurity-gain shares of a fitted forest, ranked, with the top k flagged for a named list."""
    split, train, _test = news_model_rows(spark, tables_dir, "none")
    model = C.Forest(n_trees, 10, 0.7).fit(train).model
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    pairs = sorted(((f, float(v) / total) for f, v in zip(split.features, imp)), key=lambda t: (-t[1], t[0]))
    rows = [(f, v, i + 1, i + 1 <= top_k) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, in_top_k boolean")


def boosted_rounds(
    train: DataFrame, val: DataFrame, max_rounds: int = 200, depth: int = 3, step: float = 0.1, patience: int = 10,
    checkpoint_every: int = 5,
) -> tuple[list[tuple[int, float, float, float | None]], int]:
    """Gradient boosting on logistic loss, one regression tree per round on the residuals.

    Returns per-round (round, train_error, val_error, val_auc) and the best round; stops
    after ``patience`` rounds without a lower validation error. The running margin is a
    column, and the lineage is cut with checkpoints every few rounds.
    """
    spark = train.sparkSession
    from kestrel.session import checkpoint_root

    checkpoint_root(spark)
    pos = train.filter(F.col("label")).count()
    n = train.count()
    prior = math.log(max(pos, 1) / max(n - pos, 1))
    rows = train.withColumn("_role", F.lit("train")).unionByName(val.withColumn("_role", F.lit("validation")))
    state = rows.select("id", "vec", "label", "_role", F.lit(prior).alias("_f")).checkpoint()
    history, best_round, best_err, since = [], 0, float("inf"), 0
    for rnd in range(0, max_rounds + 1):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_f")))
        if rnd > 0:  # before the first tree there is no round to report
            wrong = ((p >= 0.5) != F.col("label")).cast("double")
            errs = state.groupBy("_role").agg(F.avg(wrong).alias("e")).collect()
            err = {r["_role"]: r["e"] for r in errs}
            auc_row = M.grouped_auc(
                state.filter(F.col("_role") == "validation").withColumn("_s", p).withColumn("_g", F.lit(0)), ["_g"], "_s", "label"
            ).first()
            history.append((rnd, err.get("train"), err.get("validation"), auc_row["auc"] if auc_row else None))
            if err.get("validation", 1.0) < best_err:
                best_err, best_round, since = err["validation"], rnd, 0
            else:
                since += 1
                if since >= patience:
                    break
        if rnd == max_rounds:
            break
        resid = state.filter(F.col("_role") == "train").select("vec", (F.col("label").cast("double") - p).alias("_r"))
        tree = DecisionTreeRegressor(featuresCol="vec", labelCol="_r", maxDepth=depth, maxBins=64).fit(resid)
        state = tree.transform(state).withColumn("_f", F.col("_f") + F.lit(step) * F.col("prediction")).drop("prediction")
        if (rnd + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    return history, best_round


def boosting_early_stop_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    _split, train, _test = news_model_rows(spark, tables_dir, "none")
    marked = S.holdout(train, "id", 0.2, seed, "_part")
    history, best = boosted_rounds(marked.filter(F.col("_part") == "train").drop("_part"),
                                   marked.filter(F.col("_part") == "test").drop("_part"))
    rows = [(r, tr, va, auc, r == best) for r, tr, va, auc in history]
    return spark.createDataFrame(rows, "round int, train_error double, val_error double, val_auc double, is_best boolean")


# ---------------------------------------------------------------- sonar models

def sonar_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    rows = sonar_valid(spark, tables_dir).select(
        "return_id", "is_mine", F.array(*[F.col(c).cast("double") for c in SONAR_FEATURES]).alias("features")
    )
    marked = S.stratified_holdout(rows, "return_id", "is_mine", 0.2, seed, "_part")
    train = C.to_model_rows(marked.filter(F.col("_part") == "train"), "return_id", "is_mine")
    test = C.to_model_rows(marked.filter(F.col("_part") == "test"), "return_id", "is_mine")
    return train, test


def logistic_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = sonar_split(spark, tables_dir)
    scored = C.Logistic().fit(train).score(test)
    return scored.select(F.col("id").alias("return_id"), "probability", F.col("predicted").alias("predicted_mine"))


def gradient_boosting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = sonar_split(spark, tables_dir)
    scored = C.Boosted(30, 1.0, 2).fit(train).score(test)
    return scored.select(F.col("id").alias("return_id"), "probability", F.col("predicted").alias("predicted_mine"))


def adaboost_stumps(train: DataFrame, rounds: int = 30, checkpoint_every: int = 5) -> list[tuple[object, float]]:
    """SAMME AdaBoost with depth-1 trees: (stump, weight) per round.

    Row weights live in a column; each round fits a weighted stump, raises the weights of
    misclassified rows by exp(alpha) and renormalises. The lineage is cut by checkpoints.
    """
    from kestrel.session import checkpoint_root

    checkpoint_root(train.sparkSession)
    n = train.count()
    state = train.select("id", "vec", F.col("label").cast("double").alias("_y"), F.lit(1.0 / n).alias("_w")).checkpoint()
    stumps = []
    for t in range(rounds):
        stump = DecisionTreeClassifier(featuresCol="vec", labelCol="_y", weightCol="_w", maxDepth=1, maxBins=64).fit(state)
        pred = stump.transform(state).withColumn("_miss", (F.col("prediction") != F.col("_y")).cast("double"))
        agg = pred.agg(F.sum(F.col("_w") * F.col("_miss")).alias("e"), F.sum("_w").alias("w")).first()
        err = agg["e"] / agg["w"]
        if err >= 0.5:
            break
        err = max(err, 1e-12)
        alpha = math.log((1 - err) / err)
        stumps.append((stump, alpha))
        if err <= 1e-12:
            break
        state = pred.select("id", "vec", "_y", (F.col("_w") * F.exp(F.lit(alpha) * F.col("_miss"))).alias("_w"))
        total = state.agg(F.sum("_w")).first()[0]
        state = state.withColumn("_w", F.col("_w") / F.lit(total))
        if (t + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    return stumps


def adaboost_score(df: DataFrame, stumps: list[tuple[object, float]]) -> DataFrame:
    """Weighted vote of the stumps, scaled to [-1, 1]: (sum alpha * (+1 / -1)) / sum alpha."""
    total = sum(a for _s, a in stumps) or 1.0
    out = df.select("id", "vec", F.lit(0.0).alias("_score"))
    for i, (stump, alpha) in enumerate(stumps):
        out = stump.setPredictionCol(f"_p{i}").setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}").transform(out)
        out = out.withColumn("_score", F.col("_score") + F.lit(alpha / total) * (F.col(f"_p{i}") * 2 - 1)).drop(
            f"_p{i}", f"_raw{i}", f"_prob{i}"
        )
    return out.select("id", F.col("_score").alias("score"))


def adaboost_job(spark: SparkSession, tables_dir: str, rounds: int = 30) -> DataFrame:
    train, test = sonar_split(spark, tables_dir)
    stumps = adaboost_stumps(train, rounds)
    scored = adaboost_score(test, stumps)
    return scored.select(F.col("id").alias("return_id"), "score", (F.col("score") > 0).alias("predicted_mine"))


# ---------------------------------------------------------------- flower models

def species_catalogue(df: DataFrame) -> list[str]:
    """Species in alphabetical order (a catalogue of distinct labels, small by nature)."""
    return sorted(r[0] for r in df.select("species").distinct().collect())


def gaussian_nb_fit(df: DataFrame, label: str, features: list[str], classes: list[str]) -> dict:
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}")]
    rows = {r[label]: r for r in df.groupBy(label).agg(*aggs).collect()}
    total = sum(r["n"] for r in rows.values())
    params = {}
    for cls in classes:
        r = rows[cls]
        var = [r[f"v_{c}"] for c in features]
        if any(v is None or v <= 0 for v in var):
            raise ValueError(f"class {cls} has a zero-variance feature")
        params[cls] = (math.log(r["n"] / total), [r[f"m_{c}"] for c in features], var)
    return params


def gaussian_nb_scores(params: dict, features: list[str], classes: list[str]) -> F.Column:
    """Log prior plus the summed log normal densities, one entry per class in order."""
    out = []
    for cls in classes:
        prior, mean, var = params[cls]
        s = F.lit(prior)
        for c, m, v in zip(features, mean, var):
            s = s - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v)
        out.append(s)
    return F.array(*out)


def gaussian_nb_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fl = flowers_complete(spark, tables_dir)
    classes = species_catalogue(fl)
    params = gaussian_nb_fit(fl, "species", FLOWER_FEATURES, classes)
    logs = gaussian_nb_scores(params, FLOWER_FEATURES, classes)
    from kestrel.functions.arrays import softmax

    probs = softmax(logs)
    return fl.select("flower_id", probs.alias("probs")).select(
        "flower_id",
        F.element_at(classes_literal(classes), F.array_position("probs", F.array_max("probs")).cast("int")).alias("predicted"),
        "probs",
    )


def full_covariance_gaussian_job(spark: SparkSession, tables_dir: str, ridge: float = 0.01) -> DataFrame:
    """Popularity of later articles from one Gaussian per class with a full covariance matrix.

    ``log_odds`` above zero means popular. If all earlier articles are of one class, there are no odds and
    every later one gets that class.
    """
    split = time_split(spark, tables_dir, "zscore")
    model = fit_gaussian_classes(split.train, "popular", ridge=ridge)
    truth = split.test.select("article_id", "popular")
    if len(model.classes) == 1:
        return truth.select("article_id", F.lit(None).cast("double").alias("log_odds"), F.lit(model.classes[0]).alias("predicted"), "popular")
    odds = F.element_at("log_densities", 2) - F.element_at("log_densities", 1)
    scored = model.score(split.test, "article_id").select("article_id", odds.alias("log_odds"))
    return scored.join(truth, "article_id").select("article_id", "log_odds", (F.col("log_odds") >= 0).alias("predicted"), "popular")


def one_vs_rest_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One logistic model per species against the rest; the most confident names the flower."""
    fl = flowers_complete(spark, tables_dir)
    classes = species_catalogue(fl)
    rows = fl.select("flower_id", "species", F.array(*[F.col(c).cast("double") for c in FLOWER_FEATURES]).alias("features"))
    marked = S.stratified_holdout(rows, "flower_id", "species", 0.2, seed, "_part")
    train = marked.filter(F.col("_part") == "train").withColumn("vec", array_to_vector("features"))
    test = marked.filter(F.col("_part") == "test").withColumn("vec", array_to_vector("features"))
    scored = test.select("flower_id", "vec")
    for i, cls in enumerate(classes):
        lr = LogisticRegression(featuresCol="vec", labelCol="_y", regParam=0.0, maxIter=200, family="binomial",
                                probabilityCol=f"_prob{i}", rawPredictionCol=f"_raw{i}", predictionCol=f"_pred{i}")
        model = lr.fit(train.withColumn("_y", (F.col("species") == cls).cast("double")))
        scored = model.transform(scored).withColumn(f"_s{i}", F.element_at(vector_to_array(f"_prob{i}"), 2)).drop(
            f"_prob{i}", f"_raw{i}", f"_pred{i}"
        )
    arr = F.array(*[F.col(f"_s{i}") for i in range(len(classes))])
    return scored.select(
        "flower_id",
        F.element_at(classes_literal(classes), F.array_position(arr, F.array_max(arr)).cast("int")).alias("predicted"),
        arr.alias("scores"),
    )


def accuracy_of(scored: DataFrame, truth: DataFrame, key: str, predicted: str, actual: str) -> float:
    row = scored.join(truth, key).agg(F.avg((F.col(predicted) == F.col(actual)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def larger_class_share(df: DataFrame, label: str) -> float:
    counts = [r[1] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)
