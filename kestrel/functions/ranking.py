"""Seeded pseudo-random order and exact distributed ranks.

A row's place in a shuffle is ``h = md5(seed || salt || ':' || id)`` cut to 60 bits, so the
assignment depends only on the seed and the id, never on partitioning or arrival order.
Ranks are exact without a global sort on one task: rows are bucketed by the top bits of
``h``, bucket sizes per stratum are counted (a small table), their prefix sums are joined
back with a size-checked broadcast, and ``row_number`` runs inside each bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
# Rows per rank bucket; buckets are window partitions, so this bounds one task's sort.
BUCKET_ROWS = 1 << 20
# The bucket-offset table is broadcast only up to this many buckets per stratum;
# beyond it the planner picks the join from runtime sizes.
MAX_BROADCAST_BUCKETS = 1 << 14


def seeded_hash(
    id_col: str | Column, seed: int, salt: str = "", extra: list[str] | None = None
) -> Column:
    """60-bit non-negative hash of an id under a seed: the first 15 hex digits of md5.

    ``extra`` columns (for example a fold and a run) are mixed into the text, so one pass
    can draw an independent order for each of their values.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    parts = [F.col(e).cast("string") for e in (extra or [])] + [c.cast("string")]
    text = F.concat(F.lit(f"{seed}{salt}:"), F.concat_ws(":", *parts))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash_sql(id_sql: str, seed: int, salt: str = "") -> str:
    """The same hash written for DuckDB."""
    return (
        f"('0x' || substr(md5('{seed}{salt}:' || CAST({id_sql} AS VARCHAR)), 1, 15))::BIGINT"
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    for k in keys:
        joined = joined.drop(right[k])
    return joined


def seeded_rank(
    df: DataFrame,
    id_col: str,
    seed: int,
    strata: list[str] | None = None,
    salt: str = "",
    rank_col: str = "_rank",
    size_col: str = "_stratum_n",
    bucket_rows: int = BUCKET_ROWS,
    hash_extra: list[str] | None = None,
) -> DataFrame:
    """Add a 1-based rank in seeded pseudo-random order within each stratum, and its size.

    Ties in the hash are broken by the id, so the order is total. The only shuffles are
    the aggregate of bucket sizes and the bucketed window; no task sorts more than one
    bucket of one stratum.
    """
    strata = list(strata or [])
    h = "_h"
    withh = df.withColumn(h, seeded_hash(id_col, seed, salt, hash_extra))
    n = withh.count()
    bits = max(0, math.ceil(math.log2(max(n, 1) / bucket_rows))) if n > bucket_rows else 0
    bits = min(bits, HASH_BITS)
    withb = withh.withColumn("_b", F.shiftright(F.col(h), HASH_BITS - bits) if bits else F.lit(0))
    counts = withb.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(
        *strata,
        "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias(size_col),
    )
    if (1 << bits) <= MAX_BROADCAST_BUCKETS:
        # At most a few rows per stratum and bucket: small enough to ship to every task.
        offsets = F.broadcast(offsets)
    joined = _null_safe_join(withb, offsets, strata + ["_b"])
    inner = Window.partitionBy(*strata, "_b").orderBy(h, id_col)
    return joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(inner)).cast("bigint")).drop(
        h, "_b", "_off"
    )
