"""Exact and approximate quantiles of numeric columns at any scale.

The exact quantile is linearly interpolated between order statistics at position
q * (n - 1) (from 0). It never gathers the rows: values collapse to ``(key, value, count)``
(repeated values cost one row), a bucketed running count gives each distinct value its
rank span, and only the one or two values spanning the wanted ranks are kept. Several
columns are handled at once by unpivoting them into a key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.metrics import running_sum


def quantiles_long(
    long: DataFrame, key_cols: list[str], value_col: str, q: float, out_col: str = "quantile"
) -> DataFrame:
    """Exact q quantile of ``value_col`` per key; NULL values are skipped."""
    if not (0.0 <= q <= 1.0):
        raise ValueError("q must lie in [0, 1]")
    if not key_cols:
        long = long.withColumn("_all", F.lit(0))
        return quantiles_long(long, ["_all"], value_col, q, out_col).drop("_all")
    v = F.col(value_col).cast("double")
    counts = (
        long.filter(F.col(value_col).isNotNull())
        .groupBy(*key_cols, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    sizes = counts.groupBy(*key_cols).agg(F.sum("_c").alias("_n"))
    pos = F.lit(float(q)) * (F.col("_n") - 1)
    sized = sizes.select(
        *key_cols, pos.alias("_pos"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi")
    )
    # One row per key: the sizes table is as small as the number of keys.
    cum = running_sum(counts, key_cols, "_v", "_c", "_before").join(F.broadcast(sized), key_cols)

    def spans(r):
        return (F.col("_before") <= r) & (r < F.col("_before") + F.col("_c"))

    picked = cum.filter(spans(F.col("_lo")) | spans(F.col("_hi"))).groupBy(*key_cols).agg(
        F.max(F.when(spans(F.col("_lo")), F.col("_v"))).alias("_vlo"),
        F.max(F.when(spans(F.col("_hi")), F.col("_v"))).alias("_vhi"),
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
    )
    return picked.select(
        *key_cols,
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias(out_col),
    )


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """q quantile of one column, linearly interpolated; a single value reaches the driver."""
    row = quantiles_long(df.select(col), [], col, q).first()
    return None if row is None or row[0] is None else float(row[0])


def unpivot_numeric(df: DataFrame, cols: list[str], key: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (row, column) with the value as double, for per-column aggregates."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select(F.col("_p.k").alias(key), F.col("_p.v").alias(value))


def approx_quantile(df: DataFrame, col: str, q: float, rank_error: float = 0.001) -> float | None:
    """A value of ``col`` whose rank lies within ``rank_error * n`` of ``q * n``.

    ``percentile_approx`` with accuracy A has relative rank error 1/A, so A is set from
    the bound; it is one mergeable-sketch aggregate with no shuffle of the rows.
    """
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    row = df.select(F.percentile_approx(F.col(col).cast("double"), q, accuracy)).first()
    return None if row[0] is None else float(row[0])
