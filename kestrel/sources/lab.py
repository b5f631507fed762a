"""Validated views of the sonar returns and flower measurements tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.strings import strip
from kestrel.operators.prepare import flag_label
from kestrel.schema import FLOWER_FEATURES, SONAR_CLASSES, SONAR_FEATURES
from kestrel.sources.tables import read_table


def sonar_reason() -> Column:
    """Why a sonar row is invalid, or NULL for a valid one."""
    label = F.upper(strip(F.col("label")))
    missing = F.lit(False)
    out_of_range = F.lit(False)
    for c in SONAR_FEATURES:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
        out_of_range = out_of_range | (F.col(c) < 0) | (F.col(c) > 1)
    return (
        F.when(missing, F.lit("missing feature"))
        .when(out_of_range, F.lit("feature outside [0, 1]"))
        .when(~label.isin(SONAR_CLASSES) | label.isNull(), F.lit("unknown label"))
    )


def sonar_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "sonar_returns")
    return raw.withColumn("_reason", sonar_reason())


def sonar_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid returns: return_id, the 60 bands, normalised label and the mine flag."""
    checked = sonar_checked(spark, tables_dir).filter(F.col("_reason").isNull())
    return checked.select(
        "return_id",
        *SONAR_FEATURES,
        F.upper(strip(F.col("label"))).alias("label"),
        flag_label("label", "M").alias("is_mine"),
    )


def sonar_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with all 60 bands present, whatever their label."""
    complete = F.lit(True)
    for c in SONAR_FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return read_table(spark, tables_dir, "sonar_returns").filter(complete)


def sonar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sonar_checked(spark, tables_dir).filter(F.col("_reason").isNotNull()).select(
        "return_id", F.col("_reason").alias("reason")
    )


def flowers_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flowers with all four measurements present."""
    df = read_table(spark, tables_dir, "flowers")
    cond = F.lit(True)
    for c in FLOWER_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)
