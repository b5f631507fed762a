"""Exact and approximate k-nearest-neighbour search as bounded block joins.

The exact search packs near rows together and compares packs by matrix products; see
:mod:`kestrel.operators.vector_packs`. A task holds up to ``PARTITION_ROWS`` references at a time. If there are no
more, it finds the result of its queries at once, and nothing found is shuffled. Otherwise the results of
several tasks are merged. Where many rows would be found, a first look into one pack near each query then gives a
distance within which k rows lie for certain, and only rows within it leave a task.

The approximate search cuts rows into stripes along one direction (the top principal axis of the
reference rows) at approximate quantiles of their projection, and every stripe is split into blocks
of at most ``BLOCK_ROWS`` rows on each side, so a stripe full of duplicate points never
lands in one task. Each query visits the stripes within a reach that covers the wanted share
of the exact neighbours of a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.bucketing import add_range_bucket
from kestrel.operators.linalg import covariance, sym_eig_desc
from kestrel.operators.vector_packs import FOUND, PACK_ROWS, Centres, compare_packs, pack, with_limits
from kestrel.session import ship_package, task_count

# Rows of one side of a block: a task holds at most BLOCK_ROWS x BLOCK_ROWS distances
# of a query slice at a time.
BLOCK_ROWS = 2048
QUERY_SLICE = 64
STRIPE_ROWS = 8192
# Queries whose exact neighbours set the reach of the approximate search.
SAMPLE_QUERIES = 1024

# References that a task of the exact search holds: 250 MB of vectors with 60 numbers.
PARTITION_ROWS = 1 << 19
# Bytes of a found pair on its way to the task that merges.
PAIR_BYTES = 24

CANDIDATES = "qid long, rid long, sq_distance double"


def squared_euclidean(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between every row of q and every row of r."""
    diff = q[:, None, :] - r[None, :, :]
    return np.einsum("ijk,ijk->ij", diff, diff)


def nearest_candidates(q: np.ndarray, r: np.ndarray, k: int, forbidden: np.ndarray) -> np.ndarray:
    """Which rows of r may be among the k nearest of each row of q, by a matrix product.

    The product rounds more than differences do, so rows within its error of the k-th are kept too.
    """
    length_q, length_r = (q * q).sum(axis=1), (r * r).sum(axis=1)
    rough = length_q[:, None] + length_r - 2 * q @ r.T
    rough[forbidden] = np.inf
    if len(r) <= k:
        return ~forbidden
    kth = np.partition(rough, k - 1, axis=1)[:, k - 1 : k]
    return (rough <= kth + 1e-12 * (length_q[:, None] + length_r.max())) & ~forbidden


def _dot(vec: str, w: np.ndarray):
    lit = F.array(*[F.lit(float(x)) for x in w])
    return F.aggregate(F.zip_with(F.col(vec), lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def _block_topk_fn(k: int, exclude_self: bool):
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({"qid": [], "rid": [], "sq_distance": []})
        rid = r["rid"].to_numpy(dtype=np.int64)
        rv = np.stack(r["rvec"].to_numpy()).astype(float)
        qid_all = q["qid"].to_numpy(dtype=np.int64)
        qv_all = np.stack(q["qvec"].to_numpy()).astype(float)
        out_q, out_r, out_d = [], [], []
        for s in range(0, len(qid_all), QUERY_SLICE):
            qid = qid_all[s : s + QUERY_SLICE]
            qv = qv_all[s : s + QUERY_SLICE]
            own = (qid[:, None] == rid[None, :]) & exclude_self
            near = nearest_candidates(qv, rv, k, own)
            d = np.full(near.shape, np.inf)
            for i in range(len(qid)):
                d[i, near[i]] = squared_euclidean(qv[i : i + 1], rv[near[i]])[0]
            for i in range(len(qid)):
                row = d[i]
                keep = min(k, int(np.isfinite(row).sum()))
                if keep == 0:
                    continue
                near = np.flatnonzero(np.isfinite(row))
                order = near[np.lexsort((rid[near], row[near]))[:keep]]
                out_q.append(np.full(keep, qid[i]))
                out_r.append(rid[order])
                out_d.append(row[order])
        if not out_q:
            return pd.DataFrame({"qid": [], "rid": [], "sq_distance": []})
        return pd.DataFrame(
            {"qid": np.concatenate(out_q), "rid": np.concatenate(out_r), "sq_distance": np.concatenate(out_d)}
        )

    return run


def _stripes(refs: DataFrame, queries: DataFrame, w: np.ndarray) -> tuple[DataFrame, DataFrame, list[float]]:
    """Project both sides on w and cut the reference projection into stripes."""
    refs = refs.withColumn("_p", _dot("vec", w))
    queries = queries.withColumn("_p", _dot("vec", w))
    n = refs.count()
    parts = max(1, math.ceil(n / STRIPE_ROWS))
    cuts: list[float] = []
    if parts > 1:
        qs = [i / parts for i in range(1, parts)]
        cuts = sorted(set(float(c) for c in refs.select(F.percentile_approx("_p", qs, 10_000)).first()[0]))
    return add_range_bucket(refs, "_p", cuts, "_stripe"), add_range_bucket(queries, "_p", cuts, "_stripe"), cuts


def _search_blocks(requests: DataFrame, refs: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """Top-k per query within each requested stripe, by bounded blocks.

    ``requests``: (qid, vec, _stripe); ``refs``: (rid, vec, _stripe).
    """
    rc = refs.groupBy("_stripe").agg(F.count(F.lit(1)).alias("_nr"))
    qc = requests.groupBy("_stripe").agg(F.count(F.lit(1)).alias("_nq"))
    sizes = rc.join(qc, "_stripe").select(
        "_stripe",
        F.greatest(F.ceil(F.col("_nr") / BLOCK_ROWS), F.lit(1)).cast("int").alias("_rchunks"),
        F.greatest(F.ceil(F.col("_nq") / BLOCK_ROWS), F.lit(1)).cast("int").alias("_qchunks"),
    )
    # One row per stripe: bounded by rows / STRIPE_ROWS.
    sizes = F.broadcast(sizes)
    q = requests.join(sizes, "_stripe").select(
        "qid", F.col("vec").alias("qvec"), "_stripe",
        F.pmod(F.xxhash64("qid"), F.col("_qchunks")).cast("int").alias("_qc"),
        F.explode(F.sequence(F.lit(0), F.col("_rchunks") - 1)).alias("_rc"),
    )
    r = refs.join(sizes, "_stripe").select(
        "rid", F.col("vec").alias("rvec"), "_stripe",
        F.pmod(F.xxhash64("rid"), F.col("_rchunks")).cast("int").alias("_rc"),
        F.explode(F.sequence(F.lit(0), F.col("_qchunks") - 1)).alias("_qc"),
    )
    fn = _block_topk_fn(k, exclude_self)
    keys = ["_stripe", "_rc", "_qc"]
    return (
        q.groupBy(*keys)
        .cogroup(r.groupBy(*keys))
        .applyInPandas(lambda a, b: fn(a[["qid", "qvec"]], b[["rid", "rvec"]]), CANDIDATES)
    )


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("sq_distance", "rid")
    return (
        cands.dropDuplicates(["qid", "rid"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def _reached_stripes(queries: DataFrame, cuts: list[float]) -> DataFrame:
    """Each query once per stripe ``_s`` that meets its projection ``_p`` plus or minus ``_rad``."""
    bounded = queries.withColumn("_lo", F.greatest(F.col("_p") - F.col("_rad"), F.lit(-1e300))).withColumn(
        "_hi", F.least(F.col("_p") + F.col("_rad"), F.lit(1e300))
    )
    ranged = add_range_bucket(add_range_bucket(bounded, "_lo", cuts, "_slo"), "_hi", cuts, "_shi")
    return ranged.select(
        "qid", "vec", "_stripe", F.explode(F.sequence(F.col("_slo").cast("int"), F.col("_shi").cast("int"))).alias("_s")
    )


def principal_directions(refs: DataFrame, dim: int, count: int = 1) -> np.ndarray:
    """Top principal axes of the reference vectors (columns), for striping."""
    cols = [F.element_at("vec", i + 1).alias(f"_x{i}") for i in range(dim)]
    flat = refs.select(*cols)
    _n, _m, cov = covariance(flat, [f"_x{i}" for i in range(dim)], 0)
    _vals, vecs = sym_eig_desc(cov)
    return vecs[:, :count]


def knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    exclude_self: bool = False,
    distance: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    exclude_same: str | None = None,
) -> DataFrame:
    """Exact k nearest references of every query: (qid, rid, sq_distance, rank).

    ``queries`` has (qid, vec) and ``refs`` (rid, vec), vec an array<double>; ids are unique. Ties are
    broken by the lowest rid. With ``exclude_self`` a reference never matches the query of
    the same id. ``distance`` replaces squared Euclidean with a vectorised user function
    of (query matrix, reference matrix); it then visits every reference. ``exclude_same`` names
    an integer column of both tables, such as a fold: a reference never matches queries with its value.
    The rows of a query follow each other in one partition, by rank.
    """
    spark = queries.sparkSession
    ship_package(spark)
    group = (F.col(exclude_same) if exclude_same else F.lit(None)).alias("group")
    asked = queries.select(F.col("qid").cast("long").alias("id"), "vec", group)
    known = refs.select(F.col("rid").cast("long").alias("id"), "vec", group)
    n_asked, own_ids = asked.agg(F.count("*"), F.count_distinct("id")).first()
    n_known = known.count()
    if not n_asked or not n_known:
        return spark.createDataFrame([], FOUND)
    centres = Centres.choose(known, n_known)
    # Small tables are cut finer, so that every core gets some of the queries.
    query_rows = max(64, min(PACK_ROWS, n_asked // task_count(spark)))
    query_parts = max(math.ceil(n_asked / (2 * PACK_ROWS)), min(task_count(spark), math.ceil(n_asked / query_rows)))
    tables = math.ceil(n_known / PARTITION_ROWS)
    packing = max(tables, min(task_count(spark), math.ceil(n_known / (4 * PACK_ROWS))))
    packs = pack(known, centres, n_known, PACK_ROWS, packing).persist(StorageLevel.MEMORY_AND_DISK)
    asking = pack(asked, centres, n_asked, query_rows, query_parts)
    # Limits take copies of the vectors of both sides; without them, each table gives k rows for each query.
    vector_bytes = 8 * centres.points.shape[1] * (2 + n_known / n_asked)
    if (tables - 1) * k * PAIR_BYTES > vector_bytes:
        asking = with_limits(asking, packs, k, exclude_self, distance).repartition(query_parts).persist(StorageLevel.MEMORY_AND_DISK)
    found = compare_packs(asking, packs.coalesce(tables), k, exclude_self, distance)
    if tables == 1 and own_ids == n_asked:
        return found
    nearest = Window.partitionBy("qid").orderBy("sq_distance", "rid")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def approximate_knn(
    queries: DataFrame, refs: DataFrame, k: int, exclude_self: bool = False, recall: float = 0.95
) -> DataFrame:
    """Approximate k nearest neighbours that find about ``recall`` of the exact ones at any size.

    The exact neighbours of a sample of the queries tell how far apart neighbours lie along the
    stripes' direction; every query then visits all stripes within the distance that covers
    ``recall`` of them. Distances are exact for the pairs returned.
    """
    ship_package(queries.sparkSession)
    dim = len(refs.select("vec").first()[0])
    w = principal_directions(refs, dim)[:, 0]
    r_s, q_s, cuts = _stripes(refs.select("rid", "vec"), queries.select("qid", "vec"), w)
    if not cuts:
        return knn(queries, refs, k, exclude_self)
    sample = queries.select("qid", "vec").orderBy(F.xxhash64("qid"), "qid").limit(SAMPLE_QUERIES)
    # At most SAMPLE_QUERIES x k rows.
    pairs = F.broadcast(knn(sample, refs, k, exclude_self).select("qid", "rid"))
    apart = r_s.select("rid", F.col("_p").alias("_rp")).join(pairs, "rid")
    apart = q_s.select("qid", "_p").join(F.broadcast(apart), "qid").select(F.abs(F.col("_p") - F.col("_rp")).alias("_gap"))
    reach = apart.select(F.percentile("_gap", F.lit(recall))).first()[0] or 0.0
    requests = _reached_stripes(q_s.withColumn("_rad", F.lit(reach * (1 + 1e-9))), cuts).select(
        "qid", "vec", F.col("_s").cast("double").alias("_stripe")
    )
    return _top_k(_search_blocks(requests, r_s.select("rid", "vec", "_stripe"), k, exclude_self), k)


def vote(
    neighbours: DataFrame, labels: DataFrame, k: int, label_col: str = "label"
) -> DataFrame:
    """Majority label among each query's neighbours; ties to the smallest label.

    ``labels`` maps rid to its label. Returns (qid, predicted, share = votes / k).
    """
    joined = neighbours.join(labels.select("rid", label_col), "rid")
    counts = joined.groupBy("qid", label_col).agg(F.count(F.lit(1)).alias("_v"))
    w = Window.partitionBy("qid").orderBy(F.desc("_v"), F.col(label_col))
    best = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("qid", F.col(label_col).alias("predicted"), (F.col("_v") / F.lit(float(k))).alias("share"))
