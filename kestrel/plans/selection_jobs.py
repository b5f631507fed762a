"""Cross-validation, grid search, final evaluation and ensemble jobs on articles and sonar.

The cross-validation setup takes every distinct article with all 58 features, labels it
popular when its shares exceed the median, scales the features (min-max fitted on all of
these rows, as the study does before folding) and deals 10 seeded folds. The rows are
persisted once and every fit of every config reads them. Ensemble jobs use the time split
of :mod:`kestrel.plans.news_setup` instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.quantiles import exact_quantile
from kestrel.operators import classifiers as C
from kestrel.operators import ensembles as EN
from kestrel.operators import metrics as M
from kestrel.operators import sampling as S
from kestrel.operators import scaling as SC
from kestrel.operators import selection as SEL
from kestrel.operators.multiclass import LinearClasses
from kestrel.operators.neighbours import knn
from kestrel.operators.stored_models import NetworkModel, save_model
from kestrel.plans.model_jobs import news_model_rows
from kestrel.plans.news_setup import scaled_rows, stored_articles
from kestrel.schema import NEWS_FEATURES, SONAR_FEATURES
from kestrel.session import run_concurrently, task_count, work_path
from kestrel.sources.lab import sonar_valid
from kestrel.sources.tables import read_table


def labelled_articles(spark: SparkSession, tables_dir: str, scaling: str) -> DataFrame:
    """Complete articles as ``id``, ``label`` and scaled ``features``."""
    arts = stored_articles(spark, tables_dir, NEWS_FEATURES)
    threshold = exact_quantile(arts.select("shares"), "shares", 0.5)
    params = {}
    if scaling in ("minmax", "zscore"):
        fit = SC.minmax_fit(arts, NEWS_FEATURES) if scaling == "minmax" else SC.zscore_fit(arts, NEWS_FEATURES, 1)
        params = SC.params_dict(fit)
    label = (F.col("shares") > F.lit(threshold)).alias("label")
    return scaled_rows(arts, params, NEWS_FEATURES, scaling, [F.col("article_id").alias("id"), label]).drop("vec")


def stored_with(rows: DataFrame, dealt: DataFrame) -> DataFrame:
    """Rows with what their ids were dealt, persisted, and with their features as ``vec``.

    Ids are dealt without the features, so that these are shuffled once. Vectors repeat the features and are not stored.
    Small tables would be joined into one partition, and each fit would then use one core.
    """
    spread = rows.repartition(task_count(rows.sparkSession), "id")
    stored = spread.join(dealt.hint("shuffle_hash"), "id").persist(StorageLevel.MEMORY_AND_DISK)
    return stored.withColumn("vec", array_to_vector("features"))


def cv_rows(
    spark: SparkSession, tables_dir: str, scaling: str = "minmax", k: int = 10, seed: int = 42
) -> DataFrame:
    """Learner-layout rows (id, label, features, fold, vec), persisted for repeated fits."""
    rows = labelled_articles(spark, tables_dir, scaling)
    return stored_with(rows, S.kfold(rows.select("id"), "id", k, seed))


def configs(spark: SparkSession, tables_dir: str) -> list[dict]:
    """The model_configs rows (a fixed-size grid) in config_id order."""
    rows = read_table(spark, tables_dir, "model_configs").orderBy("config_id").collect()
    return [r.asDict() for r in rows]


def config_by_id(spark: SparkSession, tables_dir: str, config_id: int) -> dict:
    for c in configs(spark, tables_dir):
        if c["config_id"] == config_id:
            return c
    raise ValueError(f"no model config {config_id}")


def first_config(spark: SparkSession, tables_dir: str, model_type: str, **wanted) -> dict:
    kind = C.canonical_type(model_type)
    for c in configs(spark, tables_dir):
        if C.MODEL_ALIASES.get(c["model_type"]) == kind and all(C.parse_params(c["params"]).get(k) == v for k, v in wanted.items()):
            return c
    raise ValueError(f"no {model_type} config with {wanted}")


def _summary(result: SEL.CVResult) -> DataFrame:
    return result.summary.select("metric", "mean", "std")


def write_side_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> str:
    """Write a job's side outputs (out-of-fold rows, matrices) under the shared work folder."""
    base = work_path(spark, name)
    for key, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{key}")
    return base


# ---------------------------------------------------------------- one config

def cross_validate_job(spark: SparkSession, tables_dir: str, config_id: int | None = None) -> DataFrame:
    """Seven metrics as mean and population std over 10 folds for one SVM, tree or kNN config.

    Defaults to the kNN config with K = 9. The out-of-fold predictions and the pooled
    matrix are written under the shared work folder.
    """
    cfg = config_by_id(spark, tables_dir, config_id) if config_id else first_config(spark, tables_dir, "kNN", n_neighbors=9)
    if C.canonical_type(cfg["model_type"]) == "ann":
        return repeated_cross_validate_job(spark, tables_dir, cfg["config_id"])
    rows = cv_rows(spark, tables_dir)
    result = SEL.cross_validate(rows, lambda: C.make_learner(cfg["model_type"], cfg["params"]))
    write_side_tables(spark, "cross-validate", {"out_of_fold": result.oof, "pooled_matrix": result.pooled})
    return _summary(result)


def network_config(cfg: dict) -> dict:
    p = C.parse_params(cfg["params"])
    unknown = set(p) - C.ALLOWED_PARAMS["ann"]
    if unknown:
        raise ValueError(f"unknown network parameters: {sorted(unknown)}")
    return {
        "topology": list(p.get("topology", [10])),
        "lr": float(p.get("learningRate", 0.01)),
        "max_epochs": int(p.get("maxEpochs", 100)),
        "patience": int(p.get("maxEpochsVal", 20)),
        "runs": int(p.get("numExecutions", 5)),
        "ratio": float(p.get("validationRatio", 0.2)),
    }


def repeated_cross_validate_job(spark: SparkSession, tables_dir: str, config_id: int | None = None) -> DataFrame:
    """A network config over 10 folds x its runs: run-averaged fold metrics, mean and std.

    Defaults to the first network config. Per-run metrics and the run-averaged pooled
    matrix are written under the shared work folder.
    """
    cfg = config_by_id(spark, tables_dir, config_id) if config_id else first_config(spark, tables_dir, "ANN")
    nc = network_config(cfg)
    rows = cv_rows(spark, tables_dir)
    oof = SEL.network_out_of_fold(
        rows, "id", [nc["topology"]], nc["runs"], nc["ratio"], nc["lr"], nc["max_epochs"], nc["patience"]
    )
    per_run, summary, matrix = SEL.network_summary(oof)
    write_side_tables(spark, "repeated-cross-validate", {"per_run_metrics": per_run, "matrix": matrix})
    return summary.select("metric", "mean", "std")


# ---------------------------------------------------------------- grid search

def knn_grid_oof(rows: DataFrame, ks: list[int]) -> DataFrame:
    """Out-of-fold kNN votes for several K from one neighbour search, for all folds, at the largest K.

    (k, fold, id, label, predicted): popular when more than half of the K nearest training
    rows are popular; ties of distance go to the lowest id.
    """
    nearest, table = C.fold_neighbours(rows, max(ks))
    kk = F.explode(F.array(*[F.lit(k) for k in sorted(ks)])).alias("k")
    votes = nearest.select("row", "rank", "label", kk).filter(F.col("rank") <= F.col("k"))
    shares = votes.groupBy("k", "row").agg(F.avg(F.col("label").cast("double")).alias("_share"))
    truth = table.select("row", "fold", "id", "label")
    return shares.join(truth, "row").select("k", "fold", "id", "label", (F.col("_share") > 0.5).alias("predicted"))


def svm_grid_oof(rows: DataFrame, params: dict) -> DataFrame:
    """Out-of-fold predictions of one SVM config, all folds fitted in the same passes: (fold, id, label, predicted).

    The landmarks of a kernel are drawn from the features of all rows, once for all folds.
    """
    learner = C.make_learner("SVM", params)
    if isinstance(learner, C.KernelSVM):
        rows = learner.mapper(rows).transform(rows.select("id", "label", "fold", "features")).drop("vec")
    told = rows.select(F.col("fold").cast("int").alias("variant"), (~F.col("label")).cast("int").alias("label"), "features", F.col("id").alias("row"))
    margins = LinearClasses("hinge", cost=learner.C).margins(told, 1)
    truth = rows.select("fold", "id", "label")
    return margins.select(F.col("row").alias("id"), (F.element_at("margins", 1) >= 0).alias("predicted")).join(truth, "id")


def search_grid(spark: SparkSession, tables_dir: str) -> list[dict]:
    """The model_configs rows of the study's four searched kinds: networks, SVMs, trees, kNN."""
    return [c for c in configs(spark, tables_dir) if C.MODEL_ALIASES.get(c["model_type"]) in ("ann", "svm", "tree", "knn")]


def grid_fold_accuracy(spark: SparkSession, rows: DataFrame, grid: list[dict], workers: int = 8) -> DataFrame:
    """(config_id, fold, accuracy) of every config on the folds of ``rows``.

    kNN configs share one neighbour search per fold at the largest K; all network configs,
    folds and runs train together, one pass over the rows per epoch, with fold accuracy
    averaged over runs; the folds of an SVM config share its passes; tree fits run a few at a time.
    """
    per_fold = []
    knn_cfgs = [c for c in grid if C.MODEL_ALIASES[c["model_type"]] == "knn"]
    if knn_cfgs:
        def k_of(c):
            p = C.parse_params(c["params"])
            return int(p.get("n_neighbors", p.get("K", 3)))

        ks = {c["config_id"]: k_of(c) for c in knn_cfgs}
        oof = knn_grid_oof(rows, sorted(set(ks.values())))
        acc = oof.groupBy("k", "fold").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
        ids = spark.createDataFrame([(cid, k) for cid, k in ks.items()], "config_id bigint, k int")
        per_fold.append(ids.join(acc, "k").select("config_id", "fold", "accuracy"))
    ann_cfgs = [c for c in grid if C.MODEL_ALIASES[c["model_type"]] == "ann"]
    if ann_cfgs:
        # Networks that are trained alike share each pass over the rows.
        alike: dict[str, list[tuple[int, dict]]] = {}
        for c in ann_cfgs:
            settings = network_config(c)
            topology = settings.pop("topology")
            alike.setdefault(json.dumps(settings, sort_keys=True), []).append((c["config_id"], topology))
        for told, members in alike.items():
            nc = json.loads(told)
            oof = SEL.network_out_of_fold(
                rows, "id", [topology for _, topology in members], nc["runs"], nc["ratio"], nc["lr"], nc["max_epochs"], nc["patience"]
            )
            acc = oof.groupBy("config", "fold", "run").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a"))
            acc = acc.groupBy("config", "fold").agg(F.avg("a").alias("accuracy"))
            ids = spark.createDataFrame([(i, config_id) for i, (config_id, _) in enumerate(members)], "config int, config_id bigint")
            per_fold.append(ids.join(acc, "config").select("config_id", "fold", "accuracy"))
    def svm_accuracy(c):
        oof = svm_grid_oof(rows, C.parse_params(c["params"]))
        found = oof.groupBy("fold").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a")).collect()
        return [(c["config_id"], r["fold"], float(r["a"])) for r in found]

    svm_cfgs = [c for c in grid if C.MODEL_ALIASES[c["model_type"]] == "svm"]
    if svm_cfgs:
        found = [r for part in run_concurrently(svm_accuracy, svm_cfgs) for r in part]
        per_fold.append(spark.createDataFrame(found, "config_id bigint, fold int, accuracy double"))
    others = [c for c in grid if C.MODEL_ALIASES[c["model_type"]] == "tree"]
    folds = SEL.fold_ids(rows)

    def one(task):
        c, f = task
        model = C.make_learner(c["model_type"], c["params"]).fit(rows.filter(F.col("fold") != f))
        scored = model.score(rows.filter(F.col("fold") == f)).join(rows.select("id", "label"), "id")
        a = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
        return (c["config_id"], f, float(a))

    tasks = [(c, f) for c in others for f in folds]
    if tasks:
        per_fold.append(spark.createDataFrame(run_concurrently(one, tasks, workers), "config_id bigint, fold int, accuracy double"))
    allf = per_fold[0]
    for p in per_fold[1:]:
        allf = allf.unionByName(p)
    return allf


def rank_configs(spark: SparkSession, per_fold: DataFrame, grid: list[dict]) -> DataFrame:
    """Mean and population std of fold accuracy per config; best per kind (aliases merged),
    highest mean, lowest config_id on a tie."""
    types = spark.createDataFrame(
        [(c["config_id"], c["model_type"], C.MODEL_ALIASES[c["model_type"]]) for c in grid],
        "config_id bigint, model_type string, kind string",
    )
    summary = per_fold.groupBy("config_id").agg(F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_std"))
    w = Window.partitionBy("kind").orderBy(F.desc("accuracy_mean"), "config_id")
    return summary.join(types, "config_id").withColumn("is_best", F.row_number().over(w) == 1)


def grid_search_job(spark: SparkSession, tables_dir: str, workers: int = 8) -> DataFrame:
    """Fold accuracy (mean, population std) of every network, SVM, tree and kNN config on
    the same 10 folds, and the best config per model type (lowest config_id on a tie)."""
    rows = cv_rows(spark, tables_dir)
    grid = search_grid(spark, tables_dir)
    ranked = rank_configs(spark, grid_fold_accuracy(spark, rows, grid, workers), grid)
    return ranked.select("config_id", "model_type", "accuracy_mean", "accuracy_std", "is_best")


def range_search_job(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 9, resolution: int = 5, k: int = 10, seed: int = 42) -> DataFrame:
    """Tree depth over an evenly spaced grid on valid sonar returns, 10 stratified folds."""
    depths = sorted({int(round(lo + i * (hi - lo) / (resolution - 1))) for i in range(resolution)})
    valid = sonar_valid(spark, tables_dir).select(
        "return_id", "is_mine", F.array(*[F.col(c).cast("double") for c in SONAR_FEATURES]).alias("features")
    )
    folded = S.kfold(valid, "return_id", k, seed, strata=["is_mine"])
    rows = C.to_model_rows(folded, "return_id", "is_mine").join(folded.select(F.col("return_id").alias("id"), "fold"), "id")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    folds = SEL.fold_ids(rows)

    def one(task):
        d, f = task
        model = C.Tree(d).fit(rows.filter(F.col("fold") != f))
        scored = model.score(rows.filter(F.col("fold") == f)).join(rows.select("id", "label"), "id")
        return (d, f, float(scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]))

    accs = run_concurrently(one, [(d, f) for d in depths for f in folds])
    rows.unpersist()
    df = spark.createDataFrame(accs, "max_depth int, fold int, accuracy double")
    summary = df.groupBy("max_depth").agg(F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_std"))
    w = Window.orderBy(F.desc("accuracy_mean"), "max_depth")
    return summary.withColumn("is_best", F.row_number().over(w) == 1)


# ---------------------------------------------------------------- final evaluation

def final_evaluate_job(spark: SparkSession, tables_dir: str, config_id: int | None = None, p_test: float = 0.2, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Refit one config (default kNN K = 9) on all training articles, score the test ones once.

    Test is 20% of each popularity class; min-max parameters are fitted on all complete
    articles, as the study does. The fitted model and the 2x2 test matrix are written under ``out_dir``.
    """
    cfg = config_by_id(spark, tables_dir, config_id) if config_id else first_config(spark, tables_dir, "kNN", n_neighbors=9)
    rows = labelled_articles(spark, tables_dir, "minmax")
    marked = stored_with(rows, S.stratified_holdout(rows.select("id", "label"), "id", "label", p_test, seed, "_part").drop("label"))
    train = marked.filter(F.col("_part") == "train").drop("_part")
    test = marked.filter(F.col("_part") == "test").drop("_part")
    if C.canonical_type(cfg["model_type"]) == "ann":
        from kestrel.operators import neural as NN

        nc = network_config(cfg)
        data = train.select("features", F.array(F.col("label").cast("double")).alias("target"), F.array(F.lit(NN.TRAIN)).alias("roles"))
        net = NN.Network.build(len(NEWS_FEATURES), nc["topology"], 1, seed=seed)
        model = NetworkModel(NN.train_replicas(data, [net], lr=nc["lr"], max_epochs=nc["max_epochs"]).best[0])
    else:
        model = C.make_learner(cfg["model_type"], cfg["params"]).fit(train)
    base = out_dir or work_path(spark, "final-evaluate")
    save_model(spark, model, f"{base}/model")
    scored = model.score(test).select("id", "predicted")
    joined = scored.join(test.select("id", "label"), "id").persist(StorageLevel.MEMORY_AND_DISK)
    m = M.binary_metrics(joined, [], "label", "predicted")
    SEL.pooled_matrix(joined, []).write.parquet(f"{base}/test_matrix")
    return SEL.metrics_long(m, [])


# ---------------------------------------------------------------- ensembles on the time split

def default_members(svm_c: float = 1.0, depth: int = 7, k: int = 9):
    return [lambda: C.LinearSVM(svm_c), lambda: C.Tree(depth), lambda: C.KNN(k)]


def _articles_out(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("id").alias("article_id"), "predicted", "probability")


def voting_classifier_job(spark: SparkSession, tables_dir: str, voting: str = "hard", weights: list[float] | None = None) -> DataFrame:
    """SVM (C = 1), tree (depth 7) and kNN (K = 9) fitted on earlier articles, voting on later ones."""
    _split, train, test = news_model_rows(spark, tables_dir)
    model = EN.Voting(default_members(), weights, voting).fit(train)
    return _articles_out(model.score(test))


def bagging_job(spark: SparkSession, tables_dir: str, copies: int = 10, fraction: float = 1.0, replace: bool = True, seed: int = 42) -> DataFrame:
    """Ten depth-7 trees on bootstrap samples of the earlier articles; mean probability."""
    _split, train, test = news_model_rows(spark, tables_dir)
    model = EN.Bagging(copies, 7, fraction, replace, seed).fit(train)
    return model.score(test).select(F.col("id").alias("article_id"), "probability", "predicted")


def stacking_job(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Logistic meta-model over logistic, kNN (K = 9) and tree (depth 5) out-of-fold probabilities."""
    _split, train, test = news_model_rows(spark, tables_dir)
    members = [lambda: C.Logistic(), lambda: C.KNN(9), lambda: C.Tree(5)]
    model = EN.Stacking(members, folds, seed).fit(train)
    return model.score(test).select(F.col("id").alias("article_id"), "probability", "predicted")


# ---------------------------------------------------------------- ensembles in cross-validation

def voting_cross_validate_job(spark: SparkSession, tables_dir: str, voting: str = "hard", weights: list[float] | None = None) -> DataFrame:
    """The SVM, tree and kNN vote cross-validated on the shared 10 folds."""
    rows = cv_rows(spark, tables_dir)
    result = SEL.cross_validate(rows, lambda: EN.Voting(default_members(), weights, voting), workers=2)
    return _summary(result)


def bagging_cross_validate_job(spark: SparkSession, tables_dir: str, copies: int = 10, val_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Bagged trees per fold: scored on an inner 20% hold-out of the training part, then
    refitted on the whole training part and scored on the fold. Both stages summarised."""
    rows = cv_rows(spark, tables_dir)
    folds = SEL.fold_ids(rows)

    def one(f: int):
        train = rows.filter(F.col("fold") != f)
        test = rows.filter(F.col("fold") == f)
        inner = S.holdout(train, "id", val_fraction, seed + f, "_part")
        m_in = EN.Bagging(copies, 7, 1.0, True, seed).fit(inner.filter(F.col("_part") == "train").drop("_part"))
        val = inner.filter(F.col("_part") == "test").drop("_part")
        s_in = m_in.score(val).join(val.select("id", "label"), "id").select(
            F.lit("inner").alias("stage"), F.lit(f).alias("fold"), "label", "predicted"
        )
        m_out = EN.Bagging(copies, 7, 1.0, True, seed).fit(train)
        s_out = m_out.score(test).join(test.select("id", "label"), "id").select(
            F.lit("fold").alias("stage"), F.lit(f).alias("fold"), "label", "predicted"
        )
        both = s_in.unionByName(s_out)
        return [tuple(r) for r in M.binary_metrics(both, ["stage", "fold"], "label", "predicted").select("stage", "fold", *M.METRICS).collect()]

    per = [r for part in run_concurrently(one, folds, 2) for r in part]
    df = spark.createDataFrame(per, "stage string, fold int, " + ", ".join(f"{m} double" for m in M.METRICS))
    return SEL.summarise_folds(df, ["stage"]).select("stage", "metric", "mean", "std")


def chained_model_job(spark: SparkSession, tables_dir: str, voting: str = "hard") -> DataFrame:
    """z-score scaling then the SVM, tree and kNN vote, the whole chain refitted in each fold."""
    rows = cv_rows(spark, tables_dir, scaling="none")

    def chain():
        return EN.Chain(EN.Voting(default_members(), None, voting))

    return _summary(SEL.cross_validate(rows, chain, workers=2))


@dataclass
class NearestCentroid:
    """A user model: the class whose mean feature vector is closest, computed by aggregation.

    Any object with ``fit(rows) -> model`` and ``model.score(rows)`` returning
    (id, probability, margin, predicted) can be cross-validated or vote.
    """

    def fit(self, df: DataFrame):
        d = len(df.select("features").first()[0])
        aggs = [F.avg(F.element_at("features", i + 1)).alias(f"m{i}") for i in range(d)]
        cents = {bool(r["label"]): [r[f"m{i}"] for i in range(d)] for r in df.groupBy("label").agg(*aggs).collect()}
        return NearestCentroidModel(cents)


@dataclass
class NearestCentroidModel:
    centroids: dict

    def score(self, df: DataFrame) -> DataFrame:
        def sq(c):
            lit = F.array(*[F.lit(float(v)) for v in c])
            return F.aggregate(F.zip_with("features", lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)

        dp, dn = sq(self.centroids[True]), sq(self.centroids[False])
        return df.select("id", F.lit(None).cast("double").alias("probability"), (dn - dp).alias("margin"), (dp <= dn).alias("predicted"))


def custom_estimator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user model (nearest centroid) cross-validated alone and as a vote member with a tree and kNN."""
    rows = cv_rows(spark, tables_dir)
    alone = SEL.cross_validate(rows, NearestCentroid).summary.withColumn("setup", F.lit("alone"))
    members = [NearestCentroid, lambda: C.Tree(7), lambda: C.KNN(9)]
    voted = SEL.cross_validate(rows, lambda: EN.Voting(members), workers=2).summary.withColumn("setup", F.lit("vote"))
    return alone.unionByName(voted).select("setup", "metric", "mean", "std")
