"""Column profiles and group statistics, each one aggregate pass over the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.quantiles import quantiles_long, unpivot_numeric


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: Spark type, missing and non-NULL counts, mean, sample std, min, median, max.

    Counts and moments come from one wide aggregate; the exact medians of all columns come
    from one unpivoted distributed rank pass.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__miss"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__miss").alias("n_missing"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ]
    moments = wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    medians = quantiles_long(unpivot_numeric(df, columns), ["column_name"], "value", 0.5, "median")
    return moments.join(medians, "column_name", "left").select(
        "column_name", "data_type", "n", "n_missing", "mean", "std", "min_value", "median", "max_value"
    )


def column_range(df: DataFrame, columns: list[str]) -> DataFrame:
    wide = df.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in columns])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value_range")) for c in columns]
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def positive_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and mean of the values above zero per column; NULL mean when there is none."""
    wide = df.agg(
        *[F.count_if(F.col(c) > 0).alias(f"{c}__n") for c in columns],
        *[F.avg(F.when(F.col(c) > 0, F.col(c))).alias(f"{c}__m") for c in columns],
    )
    structs = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n_positive"), F.col(f"{c}__m").alias("positive_mean"))
        for c in columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def positive_mask(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Per row, which values count for ``positive_mean`` (NULL for a NULL value)."""
    return df.select(key, *[(F.col(c) > 0).alias(c) for c in columns])


def class_balance(df: DataFrame, label: str, group_col: str, all_name: str = "all") -> DataFrame:
    """Count and share of each label value overall and per group value."""
    per = df.groupBy(F.col(group_col).cast("string").alias("group_name"), label).agg(
        F.count(F.lit(1)).alias("n")
    )
    overall = per.groupBy(label).agg(F.sum("n").alias("n")).select(
        F.lit(all_name).alias("group_name"), label, "n"
    )
    both = per.unionByName(overall)
    # Bounded by (groups x classes): a per-group window over the aggregated counts.
    w = Window.partitionBy("group_name")
    return both.select("group_name", label, F.col("n").cast("bigint").alias("n"), (F.col("n") / F.sum("n").over(w)).alias("share"))


def gini_by_group(df: DataFrame, label: str, group_col: str) -> DataFrame:
    """Gini impurity sum p (1 - p) of the label shares within each group."""
    counts = df.groupBy(group_col, label).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group_col)
    shares = counts.withColumn("_n", F.sum("_c").over(w)).withColumn("_p", F.col("_c") / F.col("_n"))
    return shares.groupBy(group_col).agg(
        F.first("_n").cast("bigint").alias("n"), F.sum(F.col("_p") * (F.lit(1.0) - F.col("_p"))).alias("gini")
    )
