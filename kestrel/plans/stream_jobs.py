"""Streaming jobs run to completion over a folder's tables, returning their final tables.

Each job streams the table's files, keeps its progress under ``out_dir`` (a fresh folder
of the shared work area by default) and returns what the stream wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import metrics as M
from kestrel.operators import scaling as SC
from kestrel.schema import NEWS_FEATURES, SCALER_FIT_BEFORE
from kestrel.session import work_path
from kestrel.sources.tables import distinct_articles
from kestrel.streaming import ingest as IN
from kestrel.streaming import scores as SCO


def stream_load_news_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed article rows parsed from the export lines as they arrive (quarantine beside them)."""
    out = out_dir or work_path(spark, "news-csv-stream")
    IN.run_news_csv_stream(IN.stream_source(spark, tables_dir, "news_csv_lines"), out)
    good, _bad = IN.read_news_csv_output(spark, out)
    return good


def fit_scaler_table(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Min-max parameters over distinct articles published before the fit date, written once.

    A restarted stream keeps the parameters that its earlier rows were scaled with.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return path
    arts = distinct_articles(spark, tables_dir, F.col("published_at") < F.lit(SCALER_FIT_BEFORE).cast("timestamp_ntz"))
    return SC.save_params(SC.minmax_fit(arts, NEWS_FEATURES), path)


def stream_scale_articles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving articles scaled with the saved parameter table, one row per distinct article."""
    out = out_dir or work_path(spark, "article-scaling-stream")
    params = fit_scaler_table(spark, tables_dir, f"{out}/params")
    IN.run_article_scaling_stream(IN.stream_source(spark, tables_dir, "articles"), params, out)
    return spark.read.parquet(f"{out}/scaled").select(*IN.SCALED_COLUMNS)


def stream_model_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion counts, accuracy and F1 of each binary model over every score that arrived."""
    out = out_dir or work_path(spark, "model-metrics-stream")
    SCO.run_model_metrics_stream(IN.stream_source(spark, tables_dir, "popularity_scores"), out)
    table = spark.read.parquet(f"{out}/metrics")
    return table.select("config_id", "tn", "fp", "fn", "tp", "accuracy", "f1")


STREAM_MODEL_METRICS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (score_id) * FROM popularity_scores WHERE score IS NOT NULL AND NOT isnan(score)
), c AS (
  SELECT config_id,
    count(*) FILTER (WHERE NOT popular AND score < 0.5) AS tn,
    count(*) FILTER (WHERE NOT popular AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE popular AND score < 0.5) AS fn,
    count(*) FILTER (WHERE popular AND score >= 0.5) AS tp
  FROM s GROUP BY config_id
)
SELECT config_id, tn, fp, fn, tp,
  (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tn = tn + fp + fn + tp THEN 1.0
       WHEN 2 * tp + fp + fn = 0 THEN 0.0
       ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def _scaled_sql(c: str) -> str:
    return (
        f"CASE WHEN p.{c}_lo IS NULL THEN NULL WHEN p.{c}_hi = p.{c}_lo THEN CASE WHEN a.{c} IS NULL THEN NULL ELSE 0.0 END "
        f"ELSE 0.0 + (a.{c} - p.{c}_lo) * 1.0 / (p.{c}_hi - p.{c}_lo) END AS {c}"
    )


STREAM_SCALE_ARTICLES_SQL = (
    "WITH a AS (SELECT DISTINCT ON (article_id) * FROM articles),\n"
    "p AS (SELECT "
    + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in NEWS_FEATURES)
    + f" FROM a WHERE published_at < TIMESTAMP '{SCALER_FIT_BEFORE}')\n"
    "SELECT a.article_id, a.published_at, "
    + ", ".join(_scaled_sql(c) for c in IN.SCALED_COLUMNS[2:])
    + " FROM a, p"
)
