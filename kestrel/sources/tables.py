"""Reading the parquet tables of a data folder and the common cleaned views of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schema import NEWS_FEATURES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_articles(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Articles with re-delivered copies removed, or only those that meet a condition.

    Copies repeat the whole row, so the condition is applied first and reaches the scan.
    """
    articles = read_table(spark, tables_dir, "articles")
    return (articles if where is None else articles.filter(where)).dropDuplicates(["article_id"])


def complete_articles(
    spark: SparkSession, tables_dir: str, features: list[str] | None = None
) -> DataFrame:
    """Distinct articles with no NULL in the given features (all 58 by default)."""
    feats = features or NEWS_FEATURES
    cond = F.lit(True)
    for c in feats:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return distinct_articles(spark, tables_dir, cond)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Rows with a repeated key kept once (the tables promise such rows are copies)."""
    return df.dropDuplicates([key])
