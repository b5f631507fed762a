"""Exact search for the greatest inner products with a pivot-distance index.

One more component gives all candidates the same length, so that the greatest inner product
is the least distance. Each candidate is kept under its nearest pivot, in order of distance
from it, in blocks that are rings around the pivot. A query first looks into the ring that it
lies in itself. The scores found there bound the distance of anything better, and by the
triangle inequality only rings within that bound of the query's own distance are looked into.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.session import ship_package

BLOCK_ROWS = 1024
PACK_ROWS = 512
MAX_PIVOTS = 128
# Pairs of a pack of queries and a block of candidates that one task compares.
TASK_PAIRS = 16
# Vectors that pivots are chosen from.
PIVOT_SAMPLE = 2048
_VECTOR = "id long, vector array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Points of the sample, each as far as possible from those before it."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` greatest inner products of each query with the candidates, its own id excepted.

    Both tables have ``id`` (long) and ``vector`` (array of doubles that are whole numbers).
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id, and a query
    with fewer candidates gets them all. Null vectors, vectors with null, NaN or infinite components
    and null ids take no part; missing components count as 0. Repeated ids stand for themselves.
    Squared lengths must stay under 2**53, so that every score is exact.
    """
    spark = candidates.sparkSession
    ship_package(spark)

    def whole(table: DataFrame) -> DataFrame:
        broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return table.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where("id is not null and vector is not null").where(~broken)

    candidates, queries = stored(whole(candidates), "vectors"), stored(whole(queries), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    limits = candidates.unionByName(queries).agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("square")).first()
    width, longest = max(1, limits.width or 0), limits.square or 0.0
    if longest >= 2**53:
        raise ValueError("vectors are too long for exact scores: a squared length reaches 2**53")
    rows, asked = candidates.count(), queries.count()
    sample = candidates.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOT_SAMPLE).toArrow()

    def lifted(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack((vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))))

    pivots = np.zeros((1, width + 1))
    if rows:
        pivots = choose_pivots(lifted(_matrix(sample.column(1).combine_chunks(), width)), min(MAX_PIVOTS, math.ceil(rows / (4 * BLOCK_ROWS))))
    told = spark.sparkContext.broadcast(pivots)

    def keyed(lift: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch.column(1), width)
                far = _distances(lifted(vectors) if lift else np.column_stack((vectors, np.zeros(len(vectors)))), told.value)
                nearest = far.argmin(axis=1)
                columns = [batch.column(0), nearest, far[np.arange(len(far)), nearest], [v.tobytes() for v in vectors]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["id", "pivot", "distance", "vector"])

        return assign

    def blocks(most: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def block(ids, pivot, far, vectors):
                columns = [[pivot], [min(far)], [max(far)], [ids], [b"".join(vectors)]]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pivot", "near", "far", "ids", "vectors"])

            ids, current, far, vectors = [], None, [], []
            for batch in batches:
                for node, pivot, distance, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if ids and (pivot != current or len(ids) == most):
                        yield block(ids, current, far, vectors)
                        ids, far, vectors = [], [], []
                    current = pivot
                    ids.append(node)
                    far.append(distance)
                    vectors.append(vector)
            if ids:
                yield block(ids, current, far, vectors)

        return cut

    def in_blocks(table: DataFrame, count: int, most: int, lift: bool) -> DataFrame:
        ordered = table.mapInArrow(keyed(lift), "id long, pivot long, distance double, vector binary")
        partitions = max(1, math.ceil(count / (32 * most)))
        ordered = ordered.repartitionByRange(partitions, "pivot", "distance", "id").coalesce(partitions).sortWithinPartitions("pivot", "distance", "id")
        cut = ordered.mapInArrow(blocks(most), "pivot long, near double, far double, ids array<long>, vectors binary")
        return stored(cut.withColumn("block", F.monotonically_increasing_id()), "blocks")

    index = in_blocks(candidates, rows, BLOCK_ROWS, True)
    packs = in_blocks(queries, asked, PACK_ROWS, False).select(F.col("block").alias("pack"), "pivot", "near", "far", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, asked_vectors, ids, vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, ids = np.array(query_ids), np.array(ids)
                scores = np.frombuffer(asked_vectors).reshape(len(query_ids), -1) @ np.frombuffer(vectors).reshape(len(ids), -1).T
                scores[query_ids[:, None] == ids] = -np.inf
                order = np.argsort(ids, kind="stable")
                ranked = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
                found = np.take_along_axis(scores, ranked, axis=1)
                query, place = np.nonzero(found > -np.inf)
                columns = [query_ids[query], ids[ranked[query, place]], found[query, place].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    def visit(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        visited = pairs.join(packs.select("pack", "query_ids", "queries"), "pack").join(index.select("block", "ids", "vectors"), "block")
        found = visited.select("query_ids", "queries", "ids", "vectors").repartition(max(1, math.ceil(pairs.count() / TASK_PAIRS))).mapInArrow(best, "query_id long, id long, score long")
        by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)

    rings = index.select("block", "pivot", "near", "far")
    own = packs.select("pack", "pivot", F.col("near").alias("low"), F.col("far").alias("high"))
    first = stored(visit(own.join(rings, "pivot").where("near <= high and far >= low").select("pack", "block")), "first")
    reached = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For every pivot, the distances between which a pack's queries may find something better.
        for batch in batches:
            for pack, vectors, least in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                vectors = np.frombuffer(vectors).reshape(len(least), -1)
                least = np.array([-np.inf if x is None else x for x in least])
                radius = np.sqrt(np.maximum((vectors**2).sum(axis=1) + longest - 2 * least, 0))[:, None] + 1e-6 * (1 + math.sqrt(longest))
                far = _distances(np.column_stack((vectors, np.zeros(len(vectors)))), told.value)
                columns = [np.full(far.shape[1], pack), np.arange(far.shape[1]), (far - radius).min(axis=0), (far + radius).max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pack", "pivot", "low", "high"])

    asked_ids = packs.select("pack", F.posexplode("query_ids").alias("place", "query_id"))
    bounds = asked_ids.join(reached.distinct(), "query_id", "left").groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("place", "least"))).alias("found"))
    bounded = packs.join(bounds, "pack").select("pack", "queries", F.transform("found", lambda x: x["least"]).alias("least"))
    ranges = bounded.mapInArrow(reach, "pack long, pivot long, low double, high double")
    return visit(ranges.join(rings, "pivot").where("near <= high and far >= low").select("pack", "block")).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the greatest inner product in 64ths."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < 2**40, F.floor(64 * x).cast("double")).otherwise(x))
    vectors = table.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_inner_products(vectors.where(F.col("id") % 20 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
