"""Jobs over stored model outputs: binary popularity scores and three-band member predictions.

``popularity_scores`` holds out-of-fold scores of binary models; a retried write repeats a
whole row, so rows are taken once per ``score_id``, and NULL or NaN scores are left out.
``band_predictions`` holds the outputs of the ensemble members on the bands low < medium <
high. Each job returns a DataFrame; the SQL constants beside them state the same result
for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.arrays import argmax_index, first_true_label, labels_at_or_above, relu, sigmoid, softmax, tanh
from kestrel.operators import metrics as M
from kestrel.operators.encoding import class_catalog, label_union, unknown_labels
from kestrel.operators.voting import (
    align_members,
    majority_vote,
    small_table,
    soft_vote,
    weighted_vote,
)
from kestrel.schema import BANDS
from kestrel.sources.tables import read_table

THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def clean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity scores once per score_id, without NULL or NaN scores."""
    s = read_table(spark, tables_dir, "popularity_scores").filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return s.dropDuplicates(["score_id"])


def band_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "band_predictions")


# ---------------------------------------------------------------- binary scores

def binary_metrics_job(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    out = M.binary_metrics(s, ["config_id"], "popular", F.col("score") >= F.lit(threshold))
    return out.select("config_id", "tn", "fp", "fn", "tp", *M.METRICS)


_SCORES_CTE = """
WITH s AS (
  SELECT DISTINCT ON (score_id) * FROM popularity_scores
  WHERE score IS NOT NULL AND NOT isnan(score)
)"""

_METRICS_FROM_CELLS = """
  (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
  1 - (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS error,
  CASE WHEN tn = tn + fp + fn + tp THEN 1.0 WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS sensitivity,
  CASE WHEN tp = tn + fp + fn + tp THEN 1.0 WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS specificity,
  CASE WHEN tn = tn + fp + fn + tp THEN 1.0 WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS ppv,
  CASE WHEN tp = tn + fp + fn + tp THEN 1.0 WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS npv"""

BINARY_METRICS_SQL = _SCORES_CTE + """,
c AS (
  SELECT config_id,
    count(*) FILTER (WHERE NOT popular AND score < 0.5) AS tn,
    count(*) FILTER (WHERE NOT popular AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE popular AND score < 0.5) AS fn,
    count(*) FILTER (WHERE popular AND score >= 0.5) AS tp
  FROM s GROUP BY config_id
), m AS (SELECT config_id, tn, fp, fn, tp, """ + _METRICS_FROM_CELLS + """ FROM c)
SELECT *, CASE WHEN ppv + sensitivity = 0 THEN 0.0 ELSE 2 * ppv * sensitivity / (ppv + sensitivity) END AS f1 FROM m
"""


def regression_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    y = F.when(F.col("popular"), F.lit(1.0)).otherwise(F.lit(0.0))
    p = F.col("score")
    return s.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(F.pow(F.log1p(y) - F.log1p(p), 2)).alias("msle"),
    )


REGRESSION_LOSS_SQL = _SCORES_CTE + """
SELECT config_id, count(*) AS n,
  avg(power(popular::INT - score, 2)) AS mse,
  avg(abs(popular::INT - score)) AS mae,
  avg(power(ln(1 + popular::INT) - ln(1 + score), 2)) AS msle
FROM s GROUP BY config_id
"""


def binary_cross_entropy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    p = F.least(F.greatest(F.col("score"), F.lit(1e-12)), F.lit(1.0 - 1e-12))
    term = F.when(F.col("popular"), -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    out = s.rollup("config_id", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss"), F.grouping_id().alias("_g")
    )
    return out.filter(F.col("config_id").isNotNull() & (F.col("_g") < 3)).select("config_id", "fold", "n", "loss")


BINARY_CROSS_ENTROPY_SQL = _SCORES_CTE + """,
t AS (SELECT config_id, fold, popular, least(greatest(score, 1e-12), 1 - 1e-12) AS p FROM s)
SELECT config_id, fold, count(*) AS n,
  avg(CASE WHEN popular THEN -ln(p) ELSE -ln(1 - p) END) AS loss
FROM t GROUP BY GROUPING SETS ((config_id, fold), (config_id))
"""


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    return M.grouped_auc(s, ["config_id"], "score", "popular")


ROC_AUC_SQL = _SCORES_CTE + """,
g AS (SELECT config_id, score, count(*) FILTER (WHERE popular) AS pos,
             count(*) FILTER (WHERE NOT popular) AS neg FROM s GROUP BY config_id, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY config_id ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT config_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c GROUP BY config_id
"""


def threshold_sweep_job(
    spark: SparkSession, tables_dir: str, thresholds: list[float] | None = None
) -> DataFrame:
    """Metrics at every threshold from one pass: per-threshold counts are aggregate columns."""
    ts = thresholds or THRESHOLDS
    s = clean_scores(spark, tables_dir)
    aggs = [F.count_if(F.col("popular")).alias("_pos"), F.count_if(~F.col("popular")).alias("_neg")]
    for i, t in enumerate(ts):
        aggs.append(F.count_if(F.col("popular") & (F.col("score") >= F.lit(t))).alias(f"_tp{i}"))
        aggs.append(F.count_if(~F.col("popular") & (F.col("score") >= F.lit(t))).alias(f"_fp{i}"))
    wide = s.groupBy("config_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp"))
            for i, t in enumerate(ts)
        ]
    )
    long = wide.select("config_id", "_pos", "_neg", F.explode(rows).alias("_r")).select(
        "config_id",
        F.col("_r.threshold").alias("threshold"),
        (F.col("_neg") - F.col("_r.fp")).alias("tn"),
        F.col("_r.fp").alias("fp"),
        (F.col("_pos") - F.col("_r.tp")).alias("fn"),
        F.col("_r.tp").alias("tp"),
    )
    m = M.binary_metric_columns()
    return long.select(
        "config_id", "threshold", "tn", "fp", "fn", "tp",
        *[m[k].alias(k) for k in ["sensitivity", "specificity", "ppv", "f1"]],
    )


THRESHOLD_SWEEP_SQL = _SCORES_CTE + """,
t AS (SELECT (i * 5)::DOUBLE / 100 AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT config_id, threshold,
    count(*) FILTER (WHERE NOT popular AND score < threshold) AS tn,
    count(*) FILTER (WHERE NOT popular AND score >= threshold) AS fp,
    count(*) FILTER (WHERE popular AND score < threshold) AS fn,
    count(*) FILTER (WHERE popular AND score >= threshold) AS tp
  FROM s CROSS JOIN t GROUP BY config_id, threshold
), m AS (SELECT config_id, threshold, tn, fp, fn, tp, """ + _METRICS_FROM_CELLS + """ FROM c)
SELECT config_id, threshold, tn, fp, fn, tp, sensitivity, specificity, ppv,
  CASE WHEN ppv + sensitivity = 0 THEN 0.0 ELSE 2 * ppv * sensitivity / (ppv + sensitivity) END AS f1 FROM m
"""


def fold_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    correct = (F.col("score") >= F.lit(0.5)) == F.col("popular")
    per_run = s.groupBy("config_id", "fold", "run").agg(F.avg(correct.cast("double")).alias("acc"))
    per_fold = per_run.groupBy("config_id", "fold").agg(F.avg("acc").alias("acc"))
    per_cfg = per_fold.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("acc").alias("accuracy_mean"),
        F.stddev_pop("acc").alias("accuracy_std"),
    )
    cfg = small_table(read_table(spark, tables_dir, "model_configs").select("config_id", "model_type"))
    return per_cfg.join(cfg, "config_id", "left").select(
        "config_id", "model_type", "n_folds", "accuracy_mean", "accuracy_std"
    )


FOLD_SUMMARY_SQL = _SCORES_CTE + """,
r AS (SELECT config_id, fold, run, avg(((score >= 0.5) = popular)::INT::DOUBLE) AS acc FROM s GROUP BY ALL),
f AS (SELECT config_id, fold, avg(acc) AS acc FROM r GROUP BY ALL),
c AS (SELECT config_id, count(*) AS n_folds, avg(acc) AS accuracy_mean, stddev_pop(acc) AS accuracy_std FROM f GROUP BY ALL)
SELECT c.config_id, m.model_type, n_folds, accuracy_mean, accuracy_std
FROM c LEFT JOIN model_configs m USING (config_id)
"""


def pooled_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    pred = F.col("score") >= F.lit(0.5)
    runs = M.confusion_counts(s, ["config_id", "fold", "run"], "popular", pred)
    folds = runs.groupBy("config_id", "fold").agg(*[F.avg(c).alias(c) for c in ["tn", "fp", "fn", "tp"]])
    pooled = folds.groupBy("config_id").agg(*[F.sum(c).alias(c) for c in ["tn", "fp", "fn", "tp"]])
    cells = F.array(
        F.struct(F.lit(False).alias("actual"), F.lit(False).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(False).alias("actual"), F.lit(True).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(True).alias("actual"), F.lit(False).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(True).alias("actual"), F.lit(True).alias("predicted"), F.col("tp").alias("n")),
    )
    return pooled.select("config_id", F.explode(cells).alias("_c")).select(
        "config_id", F.col("_c.actual").alias("actual"), F.col("_c.predicted").alias("predicted"),
        F.col("_c.n").cast("double").alias("n"),
    )


POOLED_CONFUSION_SQL = _SCORES_CTE + """,
cells AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) v(actual, predicted)),
runs AS (SELECT DISTINCT config_id, fold, run FROM s),
r AS (
  SELECT runs.config_id, runs.fold, runs.run, cells.actual, cells.predicted,
    (SELECT count(*) FROM s WHERE s.config_id = runs.config_id AND s.fold = runs.fold AND s.run = runs.run
       AND s.popular = cells.actual AND (s.score >= 0.5) = cells.predicted) AS n
  FROM runs CROSS JOIN cells
),
f AS (SELECT config_id, fold, actual, predicted, avg(n) AS n FROM r GROUP BY ALL)
SELECT config_id, actual, predicted, sum(n)::DOUBLE AS n FROM f GROUP BY ALL
"""


def leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = clean_scores(spark, tables_dir)
    counts = M.confusion_counts(s, ["config_id"], "popular", F.col("score") >= F.lit(0.5))
    m = M.binary_metric_columns()
    per = counts.select(
        "config_id",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
        m["accuracy"].alias("accuracy"),
        m["f1"].alias("f1"),
    )
    cfg = small_table(read_table(spark, tables_dir, "model_configs").select("config_id", "model_type"))
    # One row per model: ranking this small result needs no partitioning.
    w = Window.orderBy(F.desc("accuracy"))
    return per.join(cfg, "config_id", "left").select(
        "config_id", "model_type", "n", "accuracy", "f1", F.rank().over(w).cast("int").alias("rank")
    )


LEADERBOARD_SQL = _SCORES_CTE + """,
c AS (
  SELECT config_id,
    count(*) FILTER (WHERE NOT popular AND score < 0.5) AS tn,
    count(*) FILTER (WHERE NOT popular AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE popular AND score < 0.5) AS fn,
    count(*) FILTER (WHERE popular AND score >= 0.5) AS tp
  FROM s GROUP BY config_id
), m AS (SELECT config_id, tn + fp + fn + tp AS n, """ + _METRICS_FROM_CELLS + """ FROM c),
f AS (SELECT config_id, n, accuracy,
  CASE WHEN ppv + sensitivity = 0 THEN 0.0 ELSE 2 * ppv * sensitivity / (ppv + sensitivity) END AS f1 FROM m)
SELECT f.config_id, mc.model_type, n, accuracy, f1, (rank() OVER (ORDER BY accuracy DESC))::INT AS rank
FROM f LEFT JOIN model_configs mc USING (config_id)
"""


# ---------------------------------------------------------------- band predictions

def majority_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return majority_vote(band_predictions(spark, tables_dir), ["article_id", "fold"], BANDS)


_BANDS_SQL = "(VALUES ('low', 1), ('medium', 2), ('high', 3)) b(label, idx)"

MAJORITY_VOTE_SQL = """
WITH v AS (SELECT * FROM band_predictions WHERE predicted IN ('low', 'medium', 'high')),
c AS (SELECT article_id, fold, predicted, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT article_id, fold, min(actual) AS actual, count(*)::INT AS n_votes FROM v GROUP BY ALL),
w AS (SELECT c.article_id, c.fold, c.predicted,
        row_number() OVER (PARTITION BY c.article_id, c.fold ORDER BY c.n DESC, b.idx) AS r
      FROM c JOIN """ + _BANDS_SQL + """ ON c.predicted = b.label)
SELECT t.article_id, t.fold, t.actual, t.n_votes, w.predicted
FROM t JOIN w ON t.article_id = w.article_id AND t.fold = w.fold AND w.r = 1
"""


def weighted_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = band_predictions(spark, tables_dir)
    cfg = read_table(spark, tables_dir, "model_configs")
    return weighted_vote(preds, cfg, ["article_id", "fold"], BANDS)


WEIGHTED_VOTE_SQL = """
WITH mem AS (SELECT DISTINCT config_id FROM band_predictions),
w AS (SELECT config_id, vote_weight / sum(vote_weight) OVER () AS weight FROM mem JOIN model_configs USING (config_id)),
v AS (SELECT p.*, w.weight FROM band_predictions p JOIN w USING (config_id) WHERE predicted IN ('low', 'medium', 'high')),
tot AS (SELECT article_id, fold, sum(weight) AS total FROM v GROUP BY ALL),
c AS (SELECT article_id, fold, predicted, sum(weight) AS s FROM v GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY article_id, fold ORDER BY s DESC, b.idx) AS rn
      FROM c JOIN """ + _BANDS_SQL + """ ON c.predicted = b.label)
SELECT tot.article_id, tot.fold,
  CASE WHEN tot.total > 0 THEN r.predicted END AS predicted,
  CASE WHEN tot.total > 0 THEN r.s / tot.total END AS weight_share
FROM tot JOIN r ON tot.article_id = r.article_id AND tot.fold = r.fold AND r.rn = 1
"""


def soft_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = band_predictions(spark, tables_dir)
    cfg = read_table(spark, tables_dir, "model_configs")
    return soft_vote(preds, cfg, ["article_id", "fold"], BANDS)


SOFT_VOTE_SQL = """
WITH mem AS (SELECT DISTINCT config_id FROM band_predictions),
w AS (SELECT config_id, vote_weight / sum(vote_weight) OVER () AS weight FROM mem JOIN model_configs USING (config_id)),
u AS (SELECT p.article_id, p.fold, w.weight,
        CASE WHEN probs IS NOT NULL THEN probs[1] WHEN predicted = 'low' THEN 1.0 ELSE 0.0 END AS p1,
        CASE WHEN probs IS NOT NULL THEN probs[2] WHEN predicted = 'medium' THEN 1.0 ELSE 0.0 END AS p2,
        CASE WHEN probs IS NOT NULL THEN probs[3] WHEN predicted = 'high' THEN 1.0 ELSE 0.0 END AS p3
      FROM band_predictions p JOIN w USING (config_id)
      WHERE probs IS NOT NULL OR predicted IN ('low', 'medium', 'high')),
s AS (SELECT article_id, fold, sum(weight * p1) AS s1, sum(weight * p2) AS s2, sum(weight * p3) AS s3 FROM u GROUP BY ALL),
n AS (SELECT article_id, fold, s1 / (s1 + s2 + s3) AS q1, s2 / (s1 + s2 + s3) AS q2, s3 / (s1 + s2 + s3) AS q3,
        s1 + s2 + s3 AS total FROM s)
SELECT article_id, fold,
  CASE WHEN total > 0 THEN [q1, q2, q3] END AS probs,
  CASE WHEN total <= 0 THEN NULL WHEN q1 >= q2 AND q1 >= q3 THEN 'low' WHEN q2 >= q3 THEN 'medium' ELSE 'high' END AS predicted
FROM n
"""


def classify_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = band_predictions(spark, tables_dir).filter(F.col("probs").isNotNull())
    idx = argmax_index("probs")
    return p.select("pred_id", idx.alias("class_index")).select(
        "pred_id", "class_index", F.element_at(F.array(*[F.lit(b) for b in BANDS]), F.col("class_index")).alias("label")
    )


CLASSIFY_SCORES_SQL = """
SELECT pred_id,
  CASE WHEN probs[1] >= probs[2] AND probs[1] >= probs[3] THEN 1 WHEN probs[2] >= probs[3] THEN 2 ELSE 3 END AS class_index,
  CASE WHEN probs[1] >= probs[2] AND probs[1] >= probs[3] THEN 'low' WHEN probs[2] >= probs[3] THEN 'medium' ELSE 'high' END AS label
FROM band_predictions WHERE probs IS NOT NULL
"""


def classify_multilabel_job(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    p = band_predictions(spark, tables_dir).filter(F.col("probs").isNotNull())
    labels = labels_at_or_above("probs", BANDS, threshold)
    return p.select("pred_id", labels.alias("labels")).select(
        "pred_id", "labels", F.size("labels").cast("int").alias("n_labels")
    )


CLASSIFY_MULTILABEL_SQL = """
SELECT pred_id, labels, len(labels)::INT AS n_labels FROM (
  SELECT pred_id, list_filter([CASE WHEN probs[1] >= 0.5 THEN 'low' END,
                               CASE WHEN probs[2] >= 0.5 THEN 'medium' END,
                               CASE WHEN probs[3] >= 0.5 THEN 'high' END], lambda x: x IS NOT NULL) AS labels
  FROM band_predictions WHERE probs IS NOT NULL)
"""


def accuracy_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = band_predictions(spark, tables_dir)
    kept = F.col("predicted").isin(BANDS)
    out = p.rollup("config_id", "fold").agg(
        F.count_if(kept).alias("n"),
        F.count_if(~kept | F.col("predicted").isNull()).alias("n_excluded"),
        F.try_divide(
            F.count_if(kept & (F.col("predicted") == F.col("actual"))).cast("double"),
            F.count_if(kept).cast("double"),
        ).alias("accuracy"),
    )
    return out.filter(F.col("config_id").isNotNull())


ACCURACY_BY_MODEL_SQL = """
SELECT config_id, fold,
  count(*) FILTER (WHERE predicted IN ('low', 'medium', 'high')) AS n,
  count(*) FILTER (WHERE predicted IS NULL OR predicted NOT IN ('low', 'medium', 'high')) AS n_excluded,
  (count(*) FILTER (WHERE predicted IN ('low', 'medium', 'high') AND predicted = actual))::DOUBLE
    / nullif(count(*) FILTER (WHERE predicted IN ('low', 'medium', 'high')), 0) AS accuracy
FROM band_predictions GROUP BY GROUPING SETS ((config_id, fold), (config_id))
"""


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_long(band_predictions(spark, tables_dir), ["config_id"], BANDS)


CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT config_id FROM band_predictions),
grid AS (SELECT g.config_id, a.label AS actual, p.label AS predicted
         FROM g CROSS JOIN """ + _BANDS_SQL.replace(" b(", " a(") + """ CROSS JOIN """ + _BANDS_SQL.replace(" b(", " p(") + """)
SELECT grid.config_id, grid.actual, grid.predicted, count(bp.pred_id) AS n
FROM grid LEFT JOIN band_predictions bp
  ON bp.config_id = grid.config_id AND bp.actual = grid.actual AND bp.predicted = grid.predicted
GROUP BY ALL
"""


def per_class_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = M.confusion_long(band_predictions(spark, tables_dir), ["config_id"], BANDS)
    pc = M.per_class_from_confusion(long, ["config_id"])
    return pc.select("config_id", "class", "support", *M.METRICS)


_PER_CLASS_CTE = """
WITH v AS (SELECT * FROM band_predictions WHERE predicted IN ('low', 'medium', 'high')),
cls AS (SELECT DISTINCT v.config_id, b.label AS class FROM v CROSS JOIN """ + _BANDS_SQL + """),
c AS (
  SELECT cls.config_id, cls.class,
    count(v.pred_id) FILTER (WHERE v.actual = cls.class) AS support,
    count(v.pred_id) FILTER (WHERE v.actual = cls.class AND v.predicted = cls.class) AS tp,
    count(v.pred_id) FILTER (WHERE v.actual = cls.class AND v.predicted <> cls.class) AS fn,
    count(v.pred_id) FILTER (WHERE v.actual <> cls.class AND v.predicted = cls.class) AS fp,
    count(v.pred_id) FILTER (WHERE v.actual <> cls.class AND v.predicted <> cls.class) AS tn
  FROM cls JOIN v ON v.config_id = cls.config_id GROUP BY ALL
),
m0 AS (SELECT config_id, class, support, tn, fp, fn, tp, """ + _METRICS_FROM_CELLS + """ FROM c),
m1 AS (SELECT *, CASE WHEN ppv + sensitivity = 0 THEN 0.0 ELSE 2 * ppv * sensitivity / (ppv + sensitivity) END AS f1 FROM m0),
pc AS (
  SELECT config_id, class, support,
    CASE WHEN support > 0 THEN accuracy ELSE 0.0 END AS accuracy,
    CASE WHEN support > 0 THEN error ELSE 0.0 END AS error,
    CASE WHEN support > 0 THEN sensitivity ELSE 0.0 END AS sensitivity,
    CASE WHEN support > 0 THEN specificity ELSE 0.0 END AS specificity,
    CASE WHEN support > 0 THEN ppv ELSE 0.0 END AS ppv,
    CASE WHEN support > 0 THEN npv ELSE 0.0 END AS npv,
    CASE WHEN support > 0 THEN f1 ELSE 0.0 END AS f1
  FROM m1
)"""

PER_CLASS_METRICS_SQL = _PER_CLASS_CTE + "\nSELECT * FROM pc\n"


def multiclass_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = M.confusion_long(band_predictions(spark, tables_dir), ["config_id"], BANDS)
    pc = M.per_class_from_confusion(long, ["config_id"])
    acc = long.groupBy("config_id").agg(
        (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0))) / F.sum("n")).alias(
            "accuracy"
        )
    )
    return M.multiclass_from_per_class(pc, ["config_id"], acc)


MULTICLASS_METRICS_SQL = _PER_CLASS_CTE + """,
acc AS (SELECT config_id, avg((actual = predicted)::INT::DOUBLE) AS accuracy FROM v GROUP BY ALL),
wt AS (SELECT config_id, 'weighted' AS averaging,
         sum(sensitivity * support) / sum(support) AS sensitivity, sum(specificity * support) / sum(support) AS specificity,
         sum(ppv * support) / sum(support) AS ppv, sum(npv * support) / sum(support) AS npv, sum(f1 * support) / sum(support) AS f1
       FROM pc WHERE support > 0 GROUP BY ALL),
mc AS (SELECT config_id, 'macro' AS averaging, avg(sensitivity) AS sensitivity, avg(specificity) AS specificity,
         avg(ppv) AS ppv, avg(npv) AS npv, avg(f1) AS f1 FROM pc WHERE support > 0 GROUP BY ALL),
u AS (SELECT * FROM wt UNION ALL SELECT * FROM mc)
SELECT u.config_id, averaging, accuracy, 1 - accuracy AS error, sensitivity, specificity, ppv, npv, f1
FROM u JOIN acc USING (config_id)
"""


def cross_entropy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = band_predictions(spark, tables_dir).filter(F.col("probs").isNotNull())
    idx = F.array_position(F.array(*[F.lit(b) for b in BANDS]), F.col("actual")).cast("int")
    prob = F.greatest(F.element_at("probs", idx), F.lit(1e-12))
    return p.filter(idx > 0).groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(-F.log(prob)).alias("loss")
    )


CROSS_ENTROPY_SQL = """
SELECT config_id, count(*) AS n,
  avg(-ln(greatest(probs[CASE actual WHEN 'low' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END], 1e-12))) AS loss
FROM band_predictions WHERE probs IS NOT NULL AND actual IN ('low', 'medium', 'high') GROUP BY config_id
"""


def align_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_members(band_predictions(spark, tables_dir), ["article_id", "fold"])


ALIGN_PREDICTIONS_SQL = """
WITH m AS (SELECT config_id, row_number() OVER (ORDER BY config_id) AS pos, count(*) OVER () AS nm
           FROM (SELECT DISTINCT config_id FROM band_predictions)),
k AS (SELECT article_id, fold, min(actual) AS actual, count(DISTINCT config_id) AS present FROM band_predictions GROUP BY ALL),
g AS (SELECT k.article_id, k.fold, m.pos, max(bp.predicted) AS predicted
      FROM k CROSS JOIN m LEFT JOIN band_predictions bp
        ON bp.article_id = k.article_id AND bp.fold = k.fold AND bp.config_id = m.config_id GROUP BY ALL)
SELECT k.article_id, k.fold, k.actual,
  (SELECT list(g.predicted ORDER BY g.pos) FROM g WHERE g.article_id = k.article_id AND g.fold = k.fold) AS predictions,
  ((SELECT max(nm) FROM m) - k.present)::INT AS n_missing
FROM k
"""


def class_catalog_job(spark: SparkSession, tables_dir: str, order: str = "first") -> DataFrame:
    return class_catalog(band_predictions(spark, tables_dir), "actual", "pred_id", order)


CLASS_CATALOG_SQL = """
SELECT (row_number() OVER (ORDER BY first_id, label))::INT AS class_index, label
FROM (SELECT actual AS label, min(pred_id) AS first_id FROM band_predictions WHERE actual IS NOT NULL GROUP BY actual)
"""


def label_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_union(band_predictions(spark, tables_dir), "actual", "predicted", "pred_id")


LABEL_UNION_SQL = """
WITH a AS (SELECT actual AS label, min(pred_id) AS f, 0 AS g FROM band_predictions WHERE actual IS NOT NULL GROUP BY 1),
p AS (SELECT predicted AS label, min(pred_id) AS f, 1 AS g FROM band_predictions
      WHERE predicted IS NOT NULL AND predicted NOT IN (SELECT label FROM a) GROUP BY 1),
u AS (SELECT * FROM a UNION ALL SELECT * FROM p)
SELECT (row_number() OVER (ORDER BY g, f, label))::INT AS class_index, label,
  CASE WHEN g = 0 THEN 'actual' ELSE 'predicted' END AS source FROM u
"""


def unknown_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_labels(band_predictions(spark, tables_dir), BANDS, "predicted", ["config_id"])


UNKNOWN_LABELS_SQL = """
SELECT config_id, predicted, count(*) AS n FROM band_predictions
WHERE predicted IS NOT NULL AND predicted NOT IN ('low', 'medium', 'high') GROUP BY ALL
"""


def one_hot_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kestrel.functions.arrays import one_hot

    p = band_predictions(spark, tables_dir)
    return p.select("pred_id", one_hot("actual", BANDS).alias("onehot"))


ONE_HOT_ENCODE_SQL = """
SELECT pred_id, [actual = 'low', actual = 'medium', actual = 'high'] AS onehot FROM band_predictions
"""


def ordinal_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kestrel.functions.arrays import ordinal_code

    p = band_predictions(spark, tables_dir)
    return p.select("pred_id", ordinal_code("actual", BANDS).alias("code"))


ORDINAL_ENCODE_SQL = """
SELECT pred_id, CASE actual WHEN 'low' THEN 0.0 WHEN 'medium' THEN 0.5 WHEN 'high' THEN 1.0 END AS code
FROM band_predictions
"""


def decode_one_hot_job(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Flags = probability >= threshold per band; the first flagged band is the label.

    A row with no flag cannot be decoded; it is kept with a NULL label and
    ``decodable = false`` so that it can be reported rather than failing the job.
    """
    p = band_predictions(spark, tables_dir).filter(F.col("probs").isNotNull())
    flags = F.transform("probs", lambda x: x >= F.lit(float(threshold)))
    label = first_true_label(flags, BANDS)
    return p.select("pred_id", label.alias("label")).withColumn("decodable", F.col("label").isNotNull())


DECODE_ONE_HOT_SQL = """
SELECT pred_id,
  CASE WHEN probs[1] >= 0.5 THEN 'low' WHEN probs[2] >= 0.5 THEN 'medium' WHEN probs[3] >= 0.5 THEN 'high' END AS label,
  (probs[1] >= 0.5 OR probs[2] >= 0.5 OR probs[3] >= 0.5) AS decodable
FROM band_predictions WHERE probs IS NOT NULL
"""


def softmax_activations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activations of z = ln(probs) for members whose probabilities are all positive."""
    p = band_predictions(spark, tables_dir).filter(
        F.col("probs").isNotNull() & F.forall("probs", lambda x: x > 0)
    )
    z = F.transform("probs", lambda x: F.log(x))
    return p.select("pred_id", z.alias("_z")).select(
        "pred_id",
        sigmoid("_z").alias("sigmoid"),
        tanh("_z").alias("tanh_z"),
        relu("_z").alias("relu"),
        softmax("_z").alias("softmax"),
    )


SOFTMAX_ACTIVATIONS_SQL = """
WITH z AS (
  SELECT pred_id, list_transform(probs, lambda x: ln(x)) AS z FROM band_predictions
  WHERE probs IS NOT NULL AND list_bool_and(list_transform(probs, lambda x: x > 0))
)
SELECT pred_id,
  list_transform(z, lambda x: 1 / (1 + exp(-x))) AS sigmoid,
  list_transform(z, lambda x: tanh(x)) AS tanh_z,
  list_transform(z, lambda x: greatest(x, 0.0)) AS relu,
  list_transform(z, lambda x: exp(x - list_max(z)) / list_sum(list_transform(z, lambda y: exp(y - list_max(z))))) AS softmax
FROM z
"""
