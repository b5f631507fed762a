"""Min-max and z-score scaling with fitted parameters kept as small tables.

Fitting is one wide aggregate over all feature columns; the result is a per-feature
parameter table that can be written, read back and applied to rows that arrive later.
Applying inlines the parameters as constants, so scaling is a plain projection with no
join and no shuffle. A column that was constant in training (min = max) scales to 0, and
new rows are never clipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _long(df: DataFrame, features: list[str], stats: dict[str, list]) -> DataFrame:
    """Turn one wide row of per-feature aggregates into a table with one row per feature."""
    structs = []
    for f in features:
        structs.append(F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{k}").alias(k) for k in stats]))
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def minmax_fit(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, min_value, max_value) over non-NULL values; NULL if a column has none."""
    wide = df.agg(
        *[F.min(F.col(f).cast("double")).alias(f"{f}__min_value") for f in features],
        *[F.max(F.col(f).cast("double")).alias(f"{f}__max_value") for f in features],
    )
    return _long(wide, features, {"min_value": [], "max_value": []})


def zscore_fit(df: DataFrame, features: list[str], ddof: int = 1) -> DataFrame:
    """(feature, n, mean, std, min_value, max_value); std is NULL when n - ddof <= 0."""
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 or 1")
    aggs = []
    for f in features:
        c = F.col(f).cast("double")
        aggs += [
            F.count(c).alias(f"{f}__n"),
            F.avg(c).alias(f"{f}__mean"),
            (F.stddev_samp(c) if ddof == 1 else F.stddev_pop(c)).alias(f"{f}__std"),
            F.min(c).alias(f"{f}__min_value"),
            F.max(c).alias(f"{f}__max_value"),
        ]
    wide = df.agg(*aggs)
    out = _long(wide, features, {"n": [], "mean": [], "std": [], "min_value": [], "max_value": []})
    return out.withColumn("std", F.when(F.col("n") - ddof > 0, F.col("std")))


def params_dict(params: DataFrame) -> dict[str, dict]:
    """Collect a parameter table (one row per feature, so bounded by the feature count)."""
    return {r["feature"]: r.asDict() for r in params.collect()}


def minmax_expr(col: str, p: dict, a: float = 0.0, b: float = 1.0) -> Column:
    lo, hi = p["min_value"], p["max_value"]
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(float(a)))
    return F.lit(float(a)) + (x - F.lit(lo)) * F.lit(float(b - a)) / F.lit(hi - lo)


def minmax_restore_expr(scaled: Column, p: dict, a: float = 0.0, b: float = 1.0) -> Column:
    lo, hi = p["min_value"], p["max_value"]
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.lit(lo) + (scaled - F.lit(float(a))) * F.lit(hi - lo) / F.lit(float(b - a))


def zscore_expr(col: str, p: dict) -> Column:
    x = F.col(col).cast("double")
    if p["mean"] is None:
        return F.lit(None).cast("double")
    constant = p["min_value"] == p["max_value"] or not p["std"]
    if constant:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(p["mean"])) / F.lit(p["std"])


def apply_minmax(df: DataFrame, params: DataFrame | dict, features: list[str], keep: list[str]) -> DataFrame:
    p = params if isinstance(params, dict) else params_dict(params)
    return df.select(*keep, *[minmax_expr(f, p[f]).alias(f) for f in features])


def apply_zscore(df: DataFrame, params: DataFrame | dict, features: list[str], keep: list[str]) -> DataFrame:
    p = params if isinstance(params, dict) else params_dict(params)
    return df.select(*keep, *[zscore_expr(f, p[f]).alias(f) for f in features])


def save_params(params: DataFrame, path: str) -> str:
    """Write a fitted parameter table; it is tiny, so one file is enough."""
    params.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
