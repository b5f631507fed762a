"""Jobs that prepare the article table: features, labels, scaling, profiles and splits.

Articles arrive with exact re-deliveries, so every job takes each ``article_id`` once.
Scalers are fitted on articles published before a cut-off date and applied to all
articles; fitted parameters are small per-feature tables that are inlined as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.ranking import seeded_hash_sql
from kestrel.operators import prepare as P
from kestrel.operators import sampling as S
from kestrel.operators import scaling as SC
from kestrel.operators import stats as ST
from kestrel.operators.linalg import covariance_long
from kestrel.schema import DATA_CHANNELS, NEWS_FEATURES, SCALER_FIT_BEFORE, LATER_ARTICLES_FROM
from kestrel.session import work_path
from kestrel.sources.tables import complete_articles, distinct_articles, read_table


def published_before(day: str) -> Column:
    return F.col("published_at") < F.lit(day).cast("timestamp_ntz")


def _feature_list_sql(expr) -> str:
    return ", ".join(expr(f) for f in NEWS_FEATURES)


# ---------------------------------------------------------------- selection and labels

def select_features_job(spark: SparkSession, tables_dir: str, target: str = "shares") -> DataFrame:
    arts = distinct_articles(spark, tables_dir)
    return P.select_features(arts, target=target, exclude=["url", "timedelta"], key="article_id")


SELECT_FEATURES_SQL = """
SELECT DISTINCT ON (article_id) * EXCLUDE (url, timedelta, shares) FROM articles
"""


def named_feature_entries(spark: SparkSession, tables_dir: str, preset: int) -> list[str]:
    """The hand-typed list of a preset in position order (a fixed-size side table)."""
    rows = (
        read_table(spark, tables_dir, "feature_lists")
        .filter(F.col("preset") == preset)
        .dropDuplicates(["preset", "position"])
        .orderBy("position")
        .collect()
    )
    return [r["feature"] for r in rows]


def select_named_features_job(spark: SparkSession, tables_dir: str, preset: int = 2) -> DataFrame:
    arts = distinct_articles(spark, tables_dir)
    entries = named_feature_entries(spark, tables_dir, preset)
    out, skipped = P.select_named(arts, entries, key="article_id")
    out = out.withMetadata("article_id", {"skipped_feature_entries": skipped})
    return out


def assemble_features_job(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    feats = features or NEWS_FEATURES
    arts = distinct_articles(spark, tables_dir)
    return arts.select("article_id", P.assemble(arts, feats, "features")).select(
        "article_id", "features", P.complete_flag("features").alias("complete")
    )


ASSEMBLE_FEATURES_SQL = (
    "SELECT article_id, features, NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x))) AS complete FROM ("
    "SELECT DISTINCT ON (article_id) article_id, ["
    + _feature_list_sql(lambda f: f"{f}::DOUBLE")
    + "] AS features FROM articles)"
)


def quantile_label_job(spark: SparkSession, tables_dir: str, q: float = 0.5) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id", "shares")
    return P.with_quantile_label(arts, "shares", q).select("article_id", "shares", "threshold", "popular")


QUANTILE_LABEL_SQL = """
WITH a AS (SELECT DISTINCT ON (article_id) article_id, shares FROM articles),
t AS (SELECT quantile_cont(shares, 0.5) AS threshold FROM a)
SELECT article_id, shares, threshold, shares > threshold AS popular FROM a, t
"""


def approx_quantile_label_job(
    spark: SparkSession, tables_dir: str, q: float = 0.5, rank_error: float = 0.001
) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id", "shares")
    t = P.quantile_threshold(arts, "shares", q, approximate=True, rank_error=rank_error)
    return arts.select(
        "article_id", "shares", F.lit(t).cast("double").alias("threshold"), (F.col("shares") > F.lit(t)).alias("popular")
    )


def head_rows_job(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    return P.head_rows(distinct_articles(spark, tables_dir), "article_id", n)


HEAD_ROWS_SQL = """
SELECT * FROM (SELECT DISTINCT ON (article_id) * FROM articles) ORDER BY article_id LIMIT 5000
"""


# ---------------------------------------------------------------- scaling

def _fit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_articles(spark, tables_dir, published_before(SCALER_FIT_BEFORE))


def minmax_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.minmax_fit(_fit_rows(spark, tables_dir), NEWS_FEATURES)


_FIT_CTE = f"""
WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles),
tr AS (SELECT * FROM a WHERE published_at < TIMESTAMP '{SCALER_FIT_BEFORE}')"""

MINMAX_FIT_SQL = _FIT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, min({f})::DOUBLE AS min_value, max({f})::DOUBLE AS max_value FROM tr" for f in NEWS_FEATURES
)


def minmax_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = SC.minmax_fit(_fit_rows(spark, tables_dir), NEWS_FEATURES)
    arts = distinct_articles(spark, tables_dir)
    return SC.apply_minmax(arts, params, NEWS_FEATURES, ["article_id"])


def _minmax_sql_expr(f: str) -> str:
    return (
        f"CASE WHEN p.{f}_hi = p.{f}_lo THEN (CASE WHEN a.{f} IS NOT NULL THEN 0.0 END) "
        f"ELSE (a.{f} - p.{f}_lo) / (p.{f}_hi - p.{f}_lo) END AS {f}"
    )


MINMAX_SCALE_SQL = (
    _FIT_CTE
    + ",\np AS (SELECT "
    + _feature_list_sql(lambda f: f"min({f})::DOUBLE AS {f}_lo, max({f})::DOUBLE AS {f}_hi")
    + " FROM tr)\nSELECT a.article_id, "
    + _feature_list_sql(_minmax_sql_expr)
    + " FROM a, p"
)


def zscore_fit_job(spark: SparkSession, tables_dir: str, ddof: int = 1) -> DataFrame:
    return SC.zscore_fit(_fit_rows(spark, tables_dir), NEWS_FEATURES, ddof).select("feature", "n", "mean", "std")


ZSCORE_FIT_SQL = _FIT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS std FROM tr" for f in NEWS_FEATURES
)


def zscore_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = SC.zscore_fit(_fit_rows(spark, tables_dir), NEWS_FEATURES, 1)
    arts = distinct_articles(spark, tables_dir)
    return SC.apply_zscore(arts, params, NEWS_FEATURES, ["article_id"])


def _zscore_sql_expr(f: str) -> str:
    return (
        f"CASE WHEN p.{f}_hi = p.{f}_lo THEN (CASE WHEN a.{f} IS NOT NULL THEN 0.0 END) "
        f"ELSE (a.{f} - p.{f}_m) / p.{f}_s END AS {f}"
    )


ZSCORE_SCALE_SQL = (
    _FIT_CTE
    + ",\np AS (SELECT "
    + _feature_list_sql(
        lambda f: f"min({f})::DOUBLE AS {f}_lo, max({f})::DOUBLE AS {f}_hi, avg({f}) AS {f}_m, stddev_samp({f}) AS {f}_s"
    )
    + " FROM tr)\nSELECT a.article_id, "
    + _feature_list_sql(_zscore_sql_expr)
    + " FROM a, p"
)


def save_fitted_scaler_job(spark: SparkSession, tables_dir: str, params_path: str | None = None) -> DataFrame:
    """Fit min-max on early articles, write the table, and scale later arrivals from it alone."""
    path = params_path or work_path(spark, "minmax-params")
    SC.save_params(SC.minmax_fit(_fit_rows(spark, tables_dir), NEWS_FEATURES), path)
    saved = SC.params_dict(SC.load_params(spark, path))
    later = distinct_articles(spark, tables_dir).filter(
        F.col("ingested_at") >= F.lit(LATER_ARTICLES_FROM).cast("timestamp_ntz")
    )
    scaled = SC.apply_minmax(later, saved, NEWS_FEATURES, ["article_id"])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("scaled")) for f in NEWS_FEATURES])
    return scaled.select("article_id", F.explode(pairs).alias("_p")).select("article_id", "_p.feature", "_p.scaled")


SAVE_FITTED_SCALER_SQL = (
    _FIT_CTE
    + ",\np AS (SELECT "
    + _feature_list_sql(lambda f: f"min({f})::DOUBLE AS {f}_lo, max({f})::DOUBLE AS {f}_hi")
    + " FROM tr),\ns AS (SELECT a.article_id, "
    + _feature_list_sql(_minmax_sql_expr)
    + f" FROM a, p WHERE a.ingested_at >= TIMESTAMP '{LATER_ARTICLES_FROM}')\n"
    + "SELECT article_id, feature, scaled FROM s UNPIVOT INCLUDE NULLS (scaled FOR feature IN ("
    + ", ".join(NEWS_FEATURES)
    + "))"
)


# ---------------------------------------------------------------- profiles and statistics

PROFILED = ["timedelta"] + NEWS_FEATURES + ["shares"]


def profile_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.profile(distinct_articles(spark, tables_dir), PROFILED)


def positive_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["global_sentiment_polarity", "title_sentiment_polarity"]
    return ST.positive_mean(distinct_articles(spark, tables_dir), cols)


POSITIVE_MEAN_SQL = """
WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles)
SELECT 'global_sentiment_polarity' AS feature, count(*) FILTER (WHERE global_sentiment_polarity > 0) AS n_positive,
  avg(global_sentiment_polarity) FILTER (WHERE global_sentiment_polarity > 0) AS positive_mean FROM a
UNION ALL
SELECT 'title_sentiment_polarity', count(*) FILTER (WHERE title_sentiment_polarity > 0),
  avg(title_sentiment_polarity) FILTER (WHERE title_sentiment_polarity > 0) FROM a
"""


def median_labelled(spark: SparkSession, tables_dir: str, q: float = 0.5) -> DataFrame:
    return P.with_quantile_label(distinct_articles(spark, tables_dir), "shares", q, threshold_col=None)


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.class_balance(median_labelled(spark, tables_dir), "popular", "publisher")


CLASS_BALANCE_SQL = """
WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles),
l AS (SELECT a.*, shares > (SELECT quantile_cont(shares, 0.5) FROM a) AS popular FROM a),
g AS (SELECT publisher AS group_name, popular, count(*) AS n FROM l GROUP BY ALL
      UNION ALL SELECT 'all', popular, count(*) FROM l GROUP BY ALL)
SELECT group_name, popular, n, n / sum(n) OVER (PARTITION BY group_name) AS share FROM g
"""


def channel_column() -> Column:
    """The data channel whose flag is 1, 'none' when none is, 'unknown' when a flag is NULL."""
    any_null = F.lit(False)
    for c in DATA_CHANNELS:
        any_null = any_null | F.col(c).isNull()
    expr = F.when(any_null, F.lit("unknown"))
    for c in DATA_CHANNELS:
        expr = expr.when(F.col(c) == 1, F.lit(c[len("data_channel_is_"):]))
    return expr.otherwise(F.lit("none"))


def gini_impurity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = median_labelled(spark, tables_dir).withColumn("channel", channel_column())
    return ST.gini_by_group(labelled, "popular", "channel")


GINI_IMPURITY_SQL = (
    """
WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles),
l AS (SELECT a.*, shares > (SELECT quantile_cont(shares, 0.5) FROM a) AS popular,
  CASE WHEN """
    + " OR ".join(f"{c} IS NULL" for c in DATA_CHANNELS)
    + " THEN 'unknown' "
    + " ".join(f"WHEN {c} = 1 THEN '{c[len('data_channel_is_'):]}'" for c in DATA_CHANNELS)
    + """ ELSE 'none' END AS channel FROM a),
c AS (SELECT channel, popular, count(*) AS k FROM l GROUP BY ALL),
s AS (SELECT channel, k, sum(k) OVER (PARTITION BY channel) AS n FROM c)
SELECT channel, max(n)::BIGINT AS n, sum((k / n) * (1 - k / n)) AS gini FROM s GROUP BY channel
"""
)


def feature_covariance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covariance_long(complete_articles(spark, tables_dir), NEWS_FEATURES)


# ---------------------------------------------------------------- splits and folds

def holdout_split_job(spark: SparkSession, tables_dir: str, p: float = 0.2, seed: int = 42) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id")
    return S.holdout(arts, "article_id", p, seed)


def holdout_three_way_job(
    spark: SparkSession, tables_dir: str, p_val: float = 0.2, p_test: float = 0.2, seed: int = 42
) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id")
    return S.holdout_three_way(arts, "article_id", p_val, p_test, seed)


def stratified_split_job(spark: SparkSession, tables_dir: str, p: float = 0.2, seed: int = 42) -> DataFrame:
    arts = median_labelled(spark, tables_dir).select("article_id", "popular")
    return S.stratified_holdout(arts, "article_id", "popular", p, seed)


def kfold_assign_job(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id")
    return S.kfold(arts, "article_id", k, seed)


def inner_validation_split_job(
    spark: SparkSession, tables_dir: str, runs: int = 5, ratio: float = 0.2, seed: int = 42
) -> DataFrame:
    arts = distinct_articles(spark, tables_dir).select("article_id")
    folded = S.kfold(arts, "article_id", 10, seed)
    return S.inner_validation(folded, "article_id", "fold", runs, ratio, seed)


def _rank_sql(table_sql: str, id_col: str, salt: str, strata: str | None = None, seed: int = 42) -> str:
    part = f"PARTITION BY {strata} " if strata else ""
    return (
        f"SELECT *, row_number() OVER ({part}ORDER BY h, {id_col}) AS rk, count(*) OVER ({part.strip()}) AS n FROM ("
        f"SELECT *, {seeded_hash_sql(id_col, seed, salt)} AS h FROM ({table_sql}))"
    )


_DISTINCT_IDS = "SELECT DISTINCT article_id FROM articles"

HOLDOUT_SPLIT_SQL = (
    "SELECT article_id, CASE WHEN rk <= round_even(0.2 * n, 0) THEN 'test' ELSE 'train' END AS split FROM ("
    + _rank_sql(_DISTINCT_IDS, "article_id", ":holdout")
    + ")"
)

HOLDOUT_THREE_WAY_SQL = (
    "SELECT article_id, CASE WHEN rk <= round_even(0.2 * n, 0) THEN 'test' "
    "WHEN rk <= round_even(0.2 * n, 0) + least(round_even(0.2 * n, 0), n - round_even(0.2 * n, 0)) THEN 'validation' "
    "ELSE 'train' END AS split FROM ("
    + _rank_sql(_DISTINCT_IDS, "article_id", ":holdout3")
    + ")"
)

STRATIFIED_SPLIT_SQL = (
    "SELECT article_id, popular, CASE WHEN rk <= round_even(0.2 * n, 0) THEN 'test' ELSE 'train' END AS split FROM ("
    + _rank_sql(
        "SELECT article_id, shares > (SELECT quantile_cont(shares, 0.5) FROM (SELECT DISTINCT ON (article_id) * FROM articles)) "
        "AS popular FROM (SELECT DISTINCT ON (article_id) * FROM articles)",
        "article_id",
        ":stratified",
        "popular",
    )
    + ")"
)

KFOLD_ASSIGN_SQL = (
    "SELECT article_id, ((rk - 1) % 10 + 1)::INT AS fold FROM ("
    + _rank_sql(_DISTINCT_IDS, "article_id", ":kfold")
    + ")"
)

PROFILE_COLUMNS_SQL = "WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles)\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c == 'shares' else 'double'}' AS data_type, count({c}) AS n, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min_value, quantile_cont({c}, 0.5)::DOUBLE AS median, max({c})::DOUBLE AS max_value FROM a"
    for c in PROFILED
)
