"""Combining member model outputs: hard, weighted and soft votes, and alignment.

Member outputs arrive in long form, one row per (member, item). Every vote is one
``groupBy`` on the item key with per-class conditional sums, so partial aggregation
collapses the members before the shuffle and ties resolve by class order in an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.arrays import argmax_index, classes_literal

# Fixed-size side tables (catalogues, weights) are broadcast only up to this many rows.
MAX_SMALL_ROWS = 100_000


def small_table(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """A side table with a broadcast hint if it is small; the planner joins a larger one."""
    return F.broadcast(df) if df.count() <= max_rows else df


def member_weights(
    outputs: DataFrame, weights: DataFrame, member_col: str = "config_id", weight_col: str = "vote_weight"
) -> DataFrame:
    """Weights of the members present in ``outputs``, normalised to sum 1.

    Negative weights, all-zero weights and members without a weight are errors.
    """
    members = outputs.select(member_col).distinct()
    w = members.join(small_table(weights.select(member_col, weight_col)), member_col, "left")
    rows = w.collect()
    if not rows:
        raise ValueError("no members to weigh")
    missing = [r[member_col] for r in rows if r[weight_col] is None]
    if missing:
        raise ValueError(f"members without a weight: {missing}")
    if any(r[weight_col] < 0 for r in rows):
        raise ValueError("member weights must be non-negative")
    total = sum(r[weight_col] for r in rows)
    if total <= 0:
        raise ValueError("member weights are all zero")
    spark = outputs.sparkSession
    return spark.createDataFrame(
        [(r[member_col], float(r[weight_col]) / total) for r in rows], f"{member_col} bigint, weight double"
    )


def majority_vote(
    outputs: DataFrame, key_cols: list[str], classes: list[str], predicted: str = "predicted",
    actual: str | None = "actual",
) -> DataFrame:
    """Most frequent valid vote per item; ties go to the lowest class index."""
    valid = outputs.filter(F.col(predicted).isin(classes))
    aggs = [F.count_if(F.col(predicted) == F.lit(c)).alias(f"_v{i}") for i, c in enumerate(classes)]
    if actual:
        aggs.append(F.min(actual).alias(actual))
    counted = valid.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n_votes"), *aggs)
    votes = F.array(*[F.col(f"_v{i}") for i in range(len(classes))])
    return counted.select(
        *key_cols,
        *([actual] if actual else []),
        F.col("n_votes").cast("int").alias("n_votes"),
        F.element_at(classes_literal(classes), F.array_position(votes, F.array_max(votes)).cast("int")).alias(
            predicted
        ),
    )


def weighted_vote(
    outputs: DataFrame, weights: DataFrame, key_cols: list[str], classes: list[str],
    predicted: str = "predicted", member_col: str = "config_id",
) -> DataFrame:
    """Class with the greatest summed member weight; NULL when every valid voter weighs 0."""
    w = member_weights(outputs, weights, member_col)
    valid = outputs.filter(F.col(predicted).isin(classes)).join(F.broadcast(w), member_col)
    sums = [
        F.sum(F.when(F.col(predicted) == F.lit(c), F.col("weight")).otherwise(F.lit(0.0))).alias(f"_s{i}")
        for i, c in enumerate(classes)
    ]
    agg = valid.groupBy(*key_cols).agg(F.sum("weight").alias("_total"), *sums)
    arr = F.array(*[F.col(f"_s{i}") for i in range(len(classes))])
    best = F.array_max(arr)
    decided = F.col("_total") > 0
    return agg.select(
        *key_cols,
        F.when(decided, F.element_at(classes_literal(classes), F.array_position(arr, best).cast("int"))).alias(
            predicted
        ),
        F.when(decided, best / F.col("_total")).alias("weight_share"),
    )


def soft_vote(
    outputs: DataFrame, weights: DataFrame, key_cols: list[str], classes: list[str],
    probs: str = "probs", predicted: str = "predicted", member_col: str = "config_id",
) -> DataFrame:
    """Weighted mean of member probability vectors, renormalised to sum 1, and its arg-max.

    A member row without probabilities but with a valid label counts as one-hot; rows
    with neither are skipped. NULL when all used weights are 0.
    """
    w = member_weights(outputs, weights, member_col)
    k = len(classes)
    usable = outputs.filter(F.col(probs).isNotNull() | F.col(predicted).isin(classes)).join(
        F.broadcast(w), member_col
    )
    comp = [
        F.when(
            F.col(probs).isNotNull(), F.element_at(F.col(probs), i + 1)
        ).otherwise(F.when(F.col(predicted) == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)))
        for i, c in enumerate(classes)
    ]
    agg = usable.groupBy(*key_cols).agg(*[F.sum(F.col("weight") * comp[i]).alias(f"_s{i}") for i in range(k)])
    total = sum((F.col(f"_s{i}") for i in range(1, k)), F.col("_s0"))
    vec = F.array(*[F.col(f"_s{i}") / total for i in range(k)])
    ok = total > 0
    return agg.select(
        *key_cols,
        F.when(ok, vec).alias(probs),
        F.when(ok, F.element_at(classes_literal(classes), argmax_index(vec))).alias(predicted),
    )


def align_members(
    outputs: DataFrame, key_cols: list[str], member_col: str = "config_id", predicted: str = "predicted",
    actual: str = "actual",
) -> DataFrame:
    """One row per item with every member's label in member order; gaps stay NULL.

    The member list is the small set of distinct member ids; items are never dropped for
    a missing member, and ``n_missing`` counts the members without a row.
    """
    members = sorted(r[0] for r in outputs.select(member_col).distinct().collect())
    agg = outputs.groupBy(*key_cols).agg(
        F.min(actual).alias(actual),
        F.count_distinct(member_col).alias("_present"),
        *[F.max(F.when(F.col(member_col) == F.lit(m), F.col(predicted))).alias(f"_m{i}") for i, m in enumerate(members)],
    )
    return agg.select(
        *key_cols,
        actual,
        F.array(*[F.col(f"_m{i}") for i in range(len(members))]).alias("predictions"),
        (F.lit(len(members)) - F.col("_present")).cast("int").alias("n_missing"),
    )
