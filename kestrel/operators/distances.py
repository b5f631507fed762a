"""Nearest neighbours from a ready table of distances instead of vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_distances(distances: DataFrame) -> None:
    """Raise unless every pair (``src``, ``dst``, ``distance``) has the same distance both ways, not below zero.

    The pairs are compared where they are grouped: one shuffle, and one row comes back.
    """
    pairs = distances.where("src is distinct from dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    ways = pairs.agg(F.count_distinct("src").alias("ways"), F.min("distance").alias("least"), F.max("distance").alias("most"), F.count_if(F.expr("distance is null or isnan(distance)")).alias("missing"))
    bad = ways.agg(
        F.count_if(F.expr("missing > 0")).alias("missing"), F.count_if(F.expr("least < 0")).alias("negative"), F.count_if(F.expr("ways <> 2 or least <> most")).alias("asymmetric")
    ).first()
    own = distances.where("src = dst and (distance < 0 or distance is null)").limit(1).count()
    if bad["negative"] or own:
        raise ValueError(f"{bad['negative'] + own} pairs have a negative distance")
    if bad["missing"] or bad["asymmetric"]:
        raise ValueError(f"{bad['asymmetric']} pairs have no equal distance both ways, {bad['missing']} have none")


def nearest_by_distance(distances: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of every ``src``, with ``rank`` from 1; ties go to the smaller ``dst``.

    ``distances`` lists every pair both ways. A table that is not symmetric, or that holds a negative
    distance, is an error. A row's distance to itself never counts.
    """
    check_distances(distances)
    nearest = Window.partitionBy("src").orderBy("distance", "dst")
    ranked = distances.where("src <> dst").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("src", "dst", "distance", F.col("rank").cast("int").alias("rank"))
