"""Model studies on the lab tables: flower model comparison, sonar ensembles, sonar reductions.

Flowers: seven multiclass model kinds are fitted on 80% of each species (z-score scaling
fitted on those rows) and scored once on the rest. Sonar ensembles: twelve single and
combined models cross-validated on ten stratified folds. Sonar reductions: four ways of
reducing the bands, each followed by a logistic regression fitted on the reduced train
part and scored on the reduced test part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.arrays import argmax_index, classes_literal
from kestrel.operators import classifiers as C
from kestrel.operators import ensembles as EN
from kestrel.operators import metrics as M
from kestrel.operators import neural as NN
from kestrel.operators import reduction as RD
from kestrel.operators import sampling as S
from kestrel.operators import scaling as SC
from kestrel.operators import selection as SEL
from kestrel.operators.neighbours import knn, vote
from kestrel.operators.tsne import TSNESettings, tsne_layout
from kestrel.plans.model_jobs import adaboost_score, adaboost_stumps, gaussian_nb_fit, gaussian_nb_scores
from kestrel.operators.manifold import joint_affinities
from kestrel.plans.reduction_jobs import perplexity_affinities_job
from kestrel.plans.selection_jobs import write_side_tables
from kestrel.schema import FLOWER_FEATURES, SONAR_FEATURES
from kestrel.session import run_concurrently
from kestrel.sources.lab import flowers_complete, sonar_valid

# ---------------------------------------------------------------- flowers


def _ovr(est) -> OneVsRest:
    return OneVsRest(classifier=est, featuresCol="vec", labelCol="_k", predictionCol="_pk")


def flower_model_comparison_job(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 500) -> DataFrame:
    """Test accuracy and support-weighted F1 of seven model kinds on held-out flowers."""
    fl = flowers_complete(spark, tables_dir)
    classes = sorted(r[0] for r in fl.select("species").distinct().collect())
    marked = S.stratified_holdout(fl, "flower_id", "species", 0.2, seed, "_part")
    params = SC.params_dict(SC.zscore_fit(marked.filter(F.col("_part") == "train"), FLOWER_FEATURES, 1))
    idx = (F.array_position(classes_literal(classes), F.col("species")) - 1).cast("double")
    rows = marked.select(
        F.col("flower_id").alias("id"), "species", "_part", idx.alias("_k"),
        F.array(*[SC.zscore_expr(c, params[c]) for c in FLOWER_FEATURES]).alias("features"),
    ).withColumn("vec", array_to_vector("features")).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("_part") == "train")
    test = rows.filter(F.col("_part") == "test")
    n_train = train.count()
    label_of = F.element_at(classes_literal(classes), (F.col("_pk") + 1).cast("int"))

    def mllib(name, est):
        return name, est.fit(train).transform(test.select("id", "vec")).select("id", label_of.alias("predicted"))

    def rbf():
        mapper = C.KernelSVM(1.0, "rbf", 1.0 / len(FLOWER_FEATURES), landmarks=min(300, n_train), seed=seed).mapper(train)
        tr, te = mapper.transform(train.select("id", "_k", "features")), mapper.transform(test.select("id", "features"))
        model = _ovr(LinearSVC(regParam=1.0 / n_train, standardization=False, maxIter=100, tol=1e-3)).fit(tr)
        return "svm_rbf", model.transform(te).select("id", label_of.alias("predicted"))

    def nearest():
        nb = knn(test.select(F.col("id").alias("qid"), F.col("features").alias("vec")),
                 train.select(F.col("id").alias("rid"), F.col("features").alias("vec")), 3)
        votes = vote(nb, train.select(F.col("id").alias("rid"), F.col("species").alias("label")), 3)
        return "knn", votes.select(F.col("qid").alias("id"), "predicted")

    def bayes():
        scaled = train.select("species", *[F.element_at("features", i + 1).alias(c) for i, c in enumerate(FLOWER_FEATURES)])
        p = gaussian_nb_fit(scaled, "species", FLOWER_FEATURES, classes)
        flat = test.select("id", *[F.element_at("features", i + 1).alias(c) for i, c in enumerate(FLOWER_FEATURES)])
        logs = gaussian_nb_scores(p, FLOWER_FEATURES, classes)
        return "gaussian_nb", flat.select("id", F.element_at(classes_literal(classes), argmax_index(logs)).alias("predicted"))

    def network():
        onehot = F.array(*[(F.col("species") == F.lit(c)).cast("double") for c in classes])
        data = train.select("features", onehot.alias("target"), F.array(F.lit(NN.TRAIN)).alias("roles"))
        net = NN.Network.build(len(FLOWER_FEATURES), [8], len(classes), seed=seed)
        best = NN.train_replicas(data, [net], lr=0.01, max_epochs=epochs).best[0]
        out = NN.score_rows(test.select("id", "features"), best, "id")
        return "network", out.select("id", F.element_at(classes_literal(classes), argmax_index("outputs")).alias("predicted"))

    tasks = [
        lambda: mllib("svm_linear", _ovr(LinearSVC(regParam=1.0 / n_train, standardization=False, maxIter=100, tol=1e-3))),
        rbf,
        lambda: mllib("decision_tree", DecisionTreeClassifier(featuresCol="vec", labelCol="_k", predictionCol="_pk", maxDepth=5, seed=seed)),
        nearest,
        lambda: mllib("logistic_regression", LogisticRegression(featuresCol="vec", labelCol="_k", predictionCol="_pk", family="multinomial", maxIter=100)),
        bayes,
        network,
    ]
    results = run_concurrently(lambda t: t(), tasks)
    preds = None
    for name, p in results:
        part = p.join(test.select("id", F.col("species").alias("actual")), "id").withColumn("model", F.lit(name))
        preds = part if preds is None else preds.unionByName(part)
    preds = preds.persist(StorageLevel.MEMORY_AND_DISK)
    matrix = M.confusion_long(preds, ["model"], classes)
    write_side_tables(spark, "flower-model-comparison", {"confusion_matrix": matrix})
    per_class = M.per_class_from_confusion(matrix, ["model"])
    support = matrix.groupBy("model", F.col("actual").alias("class")).agg(F.sum("n").alias("_s"))
    wf1 = per_class.join(support, ["model", "class"]).filter(F.col("_s") > 0).groupBy("model").agg(
        (F.sum(F.col("f1") * F.col("_s")) / F.sum("_s")).alias("weighted_f1")
    )
    acc = preds.groupBy("model").agg(
        F.avg((F.col("actual") == F.coalesce(F.col("predicted"), F.lit(""))).cast("double")).alias("test_accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )
    return acc.join(wf1, "model").select("model", "test_accuracy", "weighted_f1", "n_test")


# ---------------------------------------------------------------- sonar ensembles

@dataclass
class AdaBoostStumps:
    """SAMME AdaBoost of depth-1 trees, as a learner: predicted when the weighted vote is for mines."""

    rounds: int = 30

    def fit(self, df: DataFrame):
        return AdaBoostModel(adaboost_stumps(df, self.rounds))


@dataclass
class AdaBoostModel:
    stumps: list

    def score(self, df: DataFrame) -> DataFrame:
        s = adaboost_score(df, self.stumps)
        return s.select("id", F.lit(None).cast("double").alias("probability"), F.col("score").alias("margin"), (F.col("score") > 0).alias("predicted"))


def sonar_fold_rows(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    valid = sonar_valid(spark, tables_dir).select(
        "return_id", "is_mine", F.array(*[F.col(c).cast("double") for c in SONAR_FEATURES]).alias("features")
    )
    folded = S.kfold(valid, "return_id", k, seed, strata=["is_mine"])
    return folded.select(
        F.col("return_id").alias("id"), F.col("is_mine").alias("label"), "features", "fold"
    ).withColumn("vec", array_to_vector("features")).persist(StorageLevel.MEMORY_AND_DISK)


def sonar_ensemble_study_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Mean and population std of held-out fold accuracy of twelve models on ten stratified folds."""
    rows = sonar_fold_rows(spark, tables_dir, 10, seed)
    singles = {
        "logistic_regression": lambda: C.Logistic(),
        "knn": lambda: C.KNN(3),
        "decision_tree": lambda: C.Tree(-1, seed),
        "gaussian_nb": lambda: C.GaussianNB(),
        "svm": lambda: C.LinearSVM(1.0),
    }
    members = list(singles.values())
    models = dict(singles)
    models.update({
        "hard_vote": lambda: EN.Voting(members, None, "hard"),
        "soft_vote": lambda: EN.Voting(members, None, "soft"),
        "stacking": lambda: EN.Stacking(members, 5, seed),
        "bagging": lambda: EN.Bagging(10, -1, 1.0, True, seed),
        "random_forest": lambda: C.Forest(100, 10, 0.7, seed),
        "adaboost": lambda: AdaBoostStumps(30),
        "gradient_boosting": lambda: C.Boosted(30, 1.0, 2, seed),
    })

    def one(name):
        oof = SEL.out_of_fold(rows, models[name], workers=2)
        per = oof.groupBy("fold").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a"))
        r = per.agg(F.avg("a"), F.stddev_pop("a"), F.count(F.lit(1))).first()
        return (name, float(r[0]), float(r[1]), int(r[2]))

    out = run_concurrently(one, list(models), 3)
    return spark.createDataFrame(out, "model string, accuracy_mean double, accuracy_std double, n_folds int")


# ---------------------------------------------------------------- sonar reductions

def _logistic_accuracy(train: DataFrame, test: DataFrame) -> float:
    model = LogisticRegression(featuresCol="vec", labelCol="_y", maxIter=100).fit(
        train.select(array_to_vector("z").alias("vec"), F.col("is_mine").cast("double").alias("_y"))
    )
    t = model.transform(test.select(array_to_vector("z").alias("vec"), F.col("is_mine").cast("double").alias("_y")))
    return float(t.agg(F.avg((F.col("prediction") == F.col("_y")).cast("double"))).first()[0])


def sonar_dimension_reduction_study_job(
    spark: SparkSession, tables_dir: str, share: float = 0.95, seed: int = 42, tsne_iterations: int = 1000
) -> DataFrame:
    """Test accuracy of a logistic regression on PCA (95% variance), ICA (2), Fisher (1) and
    t-SNE (2) reductions of the sonar bands, each fitted on a stratified 80% train part."""
    valid = sonar_valid(spark, tables_dir)
    marked = S.stratified_holdout(valid, "return_id", "is_mine", 0.2, seed, "_part").persist(StorageLevel.MEMORY_AND_DISK)
    train = marked.filter(F.col("_part") == "train")
    results = []
    pca = RD.pca_fit(train, SONAR_FEATURES)
    k = pca.n_for_share(share)
    vals = np.clip(pca.eigenvalues, 0, None)
    z = marked.select("return_id", "is_mine", "_part", pca.transform_column(k).alias("z"))
    results.append(("pca", k, _logistic_accuracy(z.filter("_part = 'train'"), z.filter("_part = 'test'")), float(vals[:k].sum() / vals.sum())))
    white = marked.select("return_id", "is_mine", "_part", pca.transform_column(2, whiten=True).alias("_w"))
    w, _ = RD.fast_ica(white.filter("_part = 'train'").select("_w").cache(), 2, "tanh", 1e-6, 200, seed)
    z = white.select("return_id", "is_mine", "_part", RD.project(F.col("_w"), np.zeros(2), w.T).alias("z"))
    results.append(("ica", 2, _logistic_accuracy(z.filter("_part = 'train'"), z.filter("_part = 'test'")), None))
    mean, _v, axes = RD.fisher_axes(train, "is_mine", SONAR_FEATURES, 1)
    values = F.array(*[F.col(c).cast("double") for c in SONAR_FEATURES])
    z = marked.select("return_id", "is_mine", "_part", RD.project(values, mean, axes).alias("z"))
    results.append(("fisher", 1, _logistic_accuracy(z.filter("_part = 'train'"), z.filter("_part = 'test'")), None))
    joint = joint_affinities(perplexity_affinities_job(spark, tables_dir, 30.0, 90))
    layout, _hist = tsne_layout(joint, TSNESettings(iterations=tsne_iterations, seed=seed))
    z = marked.select("return_id", "is_mine", "_part").join(
        layout.select(F.col("id").alias("return_id"), F.array("y0", "y1").alias("z")), "return_id"
    )
    results.append(("tsne", 2, _logistic_accuracy(z.filter("_part = 'train'"), z.filter("_part = 'test'")), None))
    marked.unpersist()
    return spark.createDataFrame(results, "method string, n_dims int, test_accuracy double, variance_share double")
