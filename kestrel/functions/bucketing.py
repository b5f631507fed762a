"""Range buckets of a numeric column from a sorted list of cut points."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_range_bucket(df: DataFrame, value_col: str, cuts: list[float], out_col: str) -> DataFrame:
    """Bucket j holds [cut_j, cut_{j+1}) with open ends; no cuts gives bucket 0 for all.

    The lookup is a binary search inside the JVM, so many cuts cost little per row.
    """
    cuts = sorted(set(float(c) for c in cuts))
    if not cuts:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    staged = df.withColumn("_bucket_in", F.col(value_col).cast("double"))
    return Bucketizer(splits=splits, inputCol="_bucket_in", outputCol=out_col).transform(staged).drop("_bucket_in")
