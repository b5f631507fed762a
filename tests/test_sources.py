"""Table and export readers: white space, tables stored as several files, restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from kestrel.plans import news_prep, stream_jobs
from kestrel.sources.tables import read_table
from kestrel.streaming.ingest import with_header_values


def test_stream_of_a_table_in_parts_equals_the_single_file(spark, sf001, tmp_path):
    read_table(spark, sf001, "popularity_scores").repartition(3).write.parquet(f"{tmp_path}/popularity_scores.parquet")
    parts = stream_jobs.stream_model_metrics_job(spark, str(tmp_path), f"{tmp_path}/a").collect()
    single = stream_jobs.stream_model_metrics_job(spark, sf001, f"{tmp_path}/b").collect()
    assert sorted(parts) == sorted(single) and parts


def test_small_files_share_a_batch(spark, sf001, tmp_path):
    read_table(spark, sf001, "popularity_scores").repartition(3).write.parquet(f"{tmp_path}/popularity_scores.parquet")
    stream_jobs.stream_model_metrics_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert [p.name for p in (tmp_path / "out/checkpoint/commits").iterdir() if p.name.isdigit()] == ["0"]


def test_articles_in_files_of_any_order_are_all_scaled_once(spark, sf001, tmp_path):
    articles = read_table(spark, sf001, "articles")
    newest_first = articles.repartitionByRange(4, F.desc("ingested_at"))
    newest_first.write.parquet(f"{tmp_path}/a/articles.parquet")
    articles.repartition(4, F.rand(7)).write.parquet(f"{tmp_path}/b/articles.parquet")
    single = sorted(stream_jobs.stream_scale_articles_job(spark, sf001, f"{tmp_path}/out").collect())
    assert len(single) == articles.select("article_id").distinct().count()
    for order in "ab":
        found = stream_jobs.stream_scale_articles_job(spark, f"{tmp_path}/{order}", f"{tmp_path}/{order}/out").collect()
        assert sorted(found) == single


def test_scaler_parameters_are_fitted_once(spark, sf001, tmp_path):
    path = stream_jobs.fit_scaler_table(spark, sf001, f"{tmp_path}/params")
    before = spark.read.parquet(path).inputFiles()
    stream_jobs.fit_scaler_table(spark, sf001, path)
    assert spark.read.parquet(path).inputFiles() == before


def test_scaler_fit_pushes_its_date_filter_to_the_scan(spark, sf001):
    plan = news_prep.minmax_fit_job(spark, sf001)._jdf.queryExecution().toString()
    assert "LessThan(published_at" in plan


def test_each_line_gets_the_values_of_its_own_header(spark):
    # Two made-up exports whose columns differ in order.
    lines = spark.createDataFrame([(1, "url, shares"), (2, "Shares,url"), (3, "url, shares")], "line_id long, header string")
    found = {r["line_id"]: (r["_names"], r["_url_pos"], r["_has_all"]) for r in with_header_values(lines).collect()}
    assert found == {1: (["url", "shares"], 1, False), 2: (["shares", "url"], 2, False), 3: (["url", "shares"], 1, False)}
