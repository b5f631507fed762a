"""The shared setup of the article model jobs.

Articles are taken once each and only when all 58 features are present. Earlier articles
(published before 2014-07-01) train, later ones test. The label ``popular`` is shares above
the exact median of the training shares, and features are min-max scaled (or z-scored)
with parameters fitted on the training rows only, then packed into one array column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.quantiles import exact_quantile
from kestrel.operators import scaling as SC
from kestrel.schema import LATER_ARTICLES_FROM, NEWS_FEATURES
from kestrel.sources.tables import complete_articles


@dataclass
class TimeSplit:
    """Train and test rows with ``article_id``, ``popular``, ``features`` and ``vec``."""

    train: DataFrame
    test: DataFrame
    threshold: float
    features: list[str]


def stored_articles(spark: SparkSession, tables_dir: str, features: list[str]) -> DataFrame:
    """Complete articles with what models need, stored: threshold, scaler and rows each read them."""
    columns = dict.fromkeys(["article_id", "published_at", "shares", *features])
    return complete_articles(spark, tables_dir, features).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def scaled_rows(df: DataFrame, params: dict, features: list[str], scaling: str, keep: list[str]) -> DataFrame:
    if scaling == "minmax":
        cols = [SC.minmax_expr(f, params[f]) for f in features]
    elif scaling == "zscore":
        cols = [SC.zscore_expr(f, params[f]) for f in features]
    elif scaling == "none":
        cols = [F.col(f).cast("double") for f in features]
    else:
        raise ValueError(f"unknown scaling {scaling!r}")
    arr = F.array(*cols)
    return df.select(*keep, arr.alias("features")).withColumn("vec", array_to_vector("features"))


def time_split(
    spark: SparkSession,
    tables_dir: str,
    scaling: str = "minmax",
    features: list[str] | None = None,
    target_transform=None,
) -> TimeSplit:
    feats = features or NEWS_FEATURES
    arts = stored_articles(spark, tables_dir, feats)
    later = F.col("published_at") >= F.lit(LATER_ARTICLES_FROM).cast("timestamp_ntz")
    train_raw = arts.filter(~later)
    test_raw = arts.filter(later)
    threshold = exact_quantile(train_raw.select("shares"), "shares", 0.5)
    if scaling == "zscore":
        params = SC.params_dict(SC.zscore_fit(train_raw, feats, 1))
    elif scaling == "minmax":
        params = SC.params_dict(SC.minmax_fit(train_raw, feats))
    else:
        params = {}
    label = (F.col("shares") > F.lit(threshold)).alias("popular")
    keep = ["article_id", label, "shares"]
    train = scaled_rows(train_raw, params, feats, scaling, keep)
    test = scaled_rows(test_raw, params, feats, scaling, keep)
    return TimeSplit(train, test, threshold, feats)


def label_double(df: DataFrame, label: str = "popular", out: str = "label") -> DataFrame:
    return df.withColumn(out, F.col(label).cast("double"))
