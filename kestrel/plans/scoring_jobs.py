"""Fit a popularity model once, store it, and score articles that arrive later from the stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.quantiles import exact_quantile
from kestrel.operators import classifiers as C
from kestrel.operators import metrics as M
from kestrel.operators import scaling as SC
from kestrel.operators.stored_models import PopularityScorer
from kestrel.plans.ingest_jobs import load_news_csv_job
from kestrel.plans.news_setup import scaled_rows
from kestrel.schema import NEWS_FEATURES
from kestrel.session import work_path
from kestrel.sources.tables import complete_articles


def fit_popularity_scorer(spark: SparkSession, tables_dir: str, learner=None) -> PopularityScorer:
    """A model of shares above their median, fitted on all complete articles with min-max scaled features."""
    articles = complete_articles(spark, tables_dir).select("article_id", "shares", *NEWS_FEATURES).persist()
    threshold = exact_quantile(articles.select("shares"), "shares", 0.5)
    if threshold is None:
        raise ValueError("no complete article to fit a model on")
    scaler = SC.minmax_fit(articles, NEWS_FEATURES)
    label = (F.col("shares") > F.lit(threshold)).alias("popular")
    rows = scaled_rows(articles, SC.params_dict(scaler), NEWS_FEATURES, "minmax", ["article_id", label])
    model = (learner or C.Tree(7)).fit(C.to_model_rows(rows, "article_id", "popular"))
    articles.unpersist()
    return PopularityScorer(threshold, scaler, NEWS_FEATURES, model)


def score_articles(scorer: PopularityScorer, articles: DataFrame, id_col: str, keep: list[str]) -> DataFrame:
    """Probability of popular, the prediction, and whether the shares exceed the fitted threshold.

    ``id_col`` must be unique. Features outside the fitted range are scaled beyond 0 and 1.
    """
    popular = (F.col("shares") > F.lit(scorer.threshold)).alias("popular")
    rows = scaled_rows(articles, SC.params_dict(scorer.scaler), scorer.features, "minmax", [id_col])
    scored = scorer.model.score(rows.withColumnRenamed(id_col, "id")).select(F.col("id").alias(id_col), F.col("probability").alias("score"))
    return articles.select(id_col, *keep, popular).join(scored, id_col).select(
        id_col, *keep, "score", (F.col("score") >= 0.5).alias("predicted"), "popular"
    )


def score_news_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every good line of the raw export with a model stored beforehand.

    Under ``out_dir`` are left the stored scorer (``scorer``), the parsed lines and those that did not
    parse, with the reason (``lines``), the scores and their binary metrics.
    """
    base = out_dir or work_path(spark, "score-export")
    fit_popularity_scorer(spark, tables_dir).save(f"{base}/scorer")
    scorer = PopularityScorer.load(spark, f"{base}/scorer")
    lines = load_news_csv_job(spark, tables_dir, f"{base}/lines")
    score_articles(scorer, lines, "line_id", ["file_name", "url"]).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    M.binary_metrics(scores, [], "popular", "predicted").write.parquet(f"{base}/metrics")
    return scores
