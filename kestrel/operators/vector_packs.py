"""Vectors packed into blocks of near rows, and the exact search that compares whole blocks.

Every row goes to the nearest of some centres, which are rows of a bounded sample. Rows of one centre
are packed together, up to ``PACK_ROWS`` at a time, so that a task compares two packs by one matrix
product. A pack knows its middle and how far its rows lie from it, which by the triangle inequality
bounds the distance to any row of it from below.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_ROWS = 4096
MAX_CENTRES = 2048
# Rows of the sample for each centre: they tell how many rows a centre will get.
SAMPLE_PER_CENTRE = 4
# Queries that are compared with a pack at a time, and pairs whose exact distance is computed at a time.
QUERY_SLICE = 256
PAIR_SLICE = 1 << 16
# Pairs found before they are cut down to the k best of each query.
HELD_PAIRS = 1 << 20

PACKS = "centre int, lead boolean, ids binary, vectors binary, groups binary, middle array<double>, reach double"
FOUND = "qid long, rid long, sq_distance double, rank int"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances by a matrix product, which rounds more than differences do."""
    found = points @ (-2 * others.T)
    found += (others * others).sum(axis=1)
    found += (points * points).sum(axis=1)[:, None]
    return found


@dataclass
class Centres:
    """Centres and the share of all rows that is nearest to each."""

    points: np.ndarray
    shares: np.ndarray

    @staticmethod
    def choose(rows: DataFrame, count: int) -> "Centres":
        """Centres for ``count`` rows of ``id`` and ``vec``, from a sample that depends on the ids alone."""
        wanted = min(MAX_CENTRES, math.ceil(count / PACK_ROWS))
        sample = rows.limit(1)
        if wanted > 1:
            step = max(1, count // (wanted * SAMPLE_PER_CENTRE))
            sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).limit(2 * wanted * SAMPLE_PER_CENTRE)
        found = matrix(sample.select("vec").toArrow().column(0).combine_chunks())
        points = found[:: max(1, len(found) // wanted)][:MAX_CENTRES]
        nearest = squares(found, points).argmin(axis=1) if len(found) else np.zeros(0, int)
        return Centres(points, np.bincount(nearest, minlength=len(points)) / max(1, len(found)))


def pack(rows: DataFrame, centres: Centres, count: int, pack_rows: int, partitions: int) -> DataFrame:
    """``rows`` (``id``, ``vec``, ``group``) in packs of near ones. One pack of each centre is its ``lead``.

    A centre with many rows deals them out by id, so that copies of one row never meet in one task.
    """
    parts = np.maximum(1, np.ceil(centres.shares * count / pack_rows)).astype(np.int64)
    told = rows.sparkSession.sparkContext.broadcast((centres.points, parts))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, parts = told.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column(1))
            nearest = np.concatenate([squares(vectors[i : i + 1024], points).argmin(axis=1) for i in range(0, len(vectors), 1024)])
            mixed = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            part = mixed.astype(np.int64) % parts[nearest]
            columns = [pa.array(nearest.astype(np.int32)), pa.array(part.astype(np.int32)), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["centre", "part", "id", "vec", "group"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not len(batch):
                continue
            centre, part, ids = (batch.column(i).to_numpy() for i in range(3))
            vectors, groups = matrix(batch.column(3)), batch.column(4)
            changes = np.flatnonzero((np.diff(centre) != 0) | (np.diff(part) != 0)) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                for first in range(start, end, PACK_ROWS):
                    own = slice(first, min(end, first + PACK_ROWS))
                    key = (centre[first], part[first])
                    middle = vectors[own].mean(axis=0)
                    reach = math.sqrt(((vectors[own] - middle) ** 2).sum(axis=1).max())
                    told = None if groups.null_count else groups.to_numpy()[own].tobytes()
                    columns = [[key[0]], [bool(key != before and key[1] == 0)], [ids[own].tobytes()], [vectors[own].tobytes()], pa.array([told], pa.binary()), [middle], [reach]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["centre", "lead", "ids", "vectors", "groups", "middle", "reach"])
                    before = key

    typed = rows.select("id", F.col("vec").cast("array<double>").alias("vec"), F.col("group").cast("int").alias("group"))
    dealt = typed.mapInArrow(assign, "centre int, part int, id long, vec array<double>, group int")
    ordered = dealt.repartition(partitions, "centre", "part").sortWithinPartitions("centre", "part")
    return ordered.mapInArrow(cut, PACKS)


def numbers_of(groups: bytes | None) -> np.ndarray | None:
    return None if groups is None else np.frombuffer(groups, np.int32)


class Nearest:
    """The ``k`` nearest rows found so far of every query of a pack; ties go to the lower id.

    With ``groups``, rows of a query's own group are none of its neighbours.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, limit: np.ndarray, k: int, own: bool, distance: Callable | None, groups: np.ndarray | None = None):
        self.ids, self.vectors, self.k, self.own, self.distance, self.groups = ids, vectors, k, own, distance, groups
        self.limit = limit.copy()
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.held, self.size = [], 0

    def compare(self, ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, groups: np.ndarray | None = None) -> None:
        """Look for nearer rows among ``vectors``, for the queries at the places ``asked``."""
        if self.distance is None:
            middle = vectors.mean(axis=0)
            near_rows, near_points = vectors - middle, self.vectors[asked] - middle
            lengths, squared = (near_rows**2).sum(axis=1), (near_points**2).sum(axis=1)
            widest = (math.sqrt(lengths.max()) + np.sqrt(squared)) ** 2
            # Short numbers multiply twice as fast. What they round off is allowed for, and every pair kept is computed again.
            kind = np.float32 if widest.max() < 1e30 else np.float64
            slacks = (len(middle) + 4) * np.finfo(kind).eps * widest
            near_rows = np.column_stack((-2 * near_rows, lengths)).astype(kind).T
            near_points = np.column_stack((near_points, np.ones(len(asked)))).astype(kind)
        most = self.k + self.own
        for start in range(0, len(asked), QUERY_SLICE):
            places = asked[start : start + QUERY_SLICE]
            points = self.vectors[places]
            if self.distance is None:
                own = slice(start, start + QUERY_SLICE)
                far, slack = near_points[own] @ near_rows, slacks[own]
                bound = self.limit[places] - squared[own] + slack
            else:
                far = np.asarray(self.distance(points, vectors), dtype=float)
                far = np.where(np.isfinite(far), far, np.nan)
                slack, bound = np.zeros(len(places)), self.limit[places]
            near = far <= np.nextafter(bound.astype(far.dtype), far.dtype.type(np.inf))[:, None]
            if groups is not None:
                near &= self.groups[places][:, None] != groups
            if np.count_nonzero(near) > 2 * most * len(places):
                crowded = np.flatnonzero(near.sum(axis=1) > 2 * most)
                kth = np.partition(np.where(near[crowded], far[crowded], np.inf), most - 1, axis=1)[:, most - 1]
                near[crowded] &= far[crowded] <= (kth + 2 * slack[crowded]).astype(far.dtype)[:, None]
            query, row = np.divmod(np.flatnonzero(near), len(vectors))
            if self.own:
                other = self.ids[places[query]] != ids[row]
                query, row = query[other], row[other]
            for i in range(0, len(query), PAIR_SLICE):
                q, r = query[i : i + PAIR_SLICE], row[i : i + PAIR_SLICE]
                if self.distance is None:
                    apart = points[q] - vectors[r]
                    exact = np.einsum("ij,ij->i", apart, apart)
                else:
                    exact = far[q, r]
                kept = exact <= self.limit[places[q]]
                self.held.append((places[q[kept]], ids[r[kept]], exact[kept]))
                self.size += int(kept.sum())
                if self.size > HELD_PAIRS:
                    self.settle()
        # As soon as every query can have its k rows, they bound what comes next.
        if self.size >= most * len(self.ids):
            self.settle()

    def settle(self) -> None:
        """Keep the k best of each query, which also bound what can still be better."""
        query, row, far = (np.concatenate(parts) for parts in zip(self.found, *self.held))
        order = np.lexsort((row, far, query))
        query, row, far = query[order], row[order], far[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.limit[query[last]] = np.minimum(self.limit[query[last]], far[last])
        best = rank < self.k
        self.found, self.held, self.size = (query[best], row[best], far[best]), [], 0

    def table(self) -> pa.RecordBatch:
        self.settle()
        query, row, far = self.found
        rank = (np.arange(len(query)) - np.searchsorted(query, query) + 1).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.ids[query], row, far, rank)], ["qid", "rid", "sq_distance", "rank"])


def with_limits(queries: DataFrame, refs: DataFrame, k: int, own: bool, distance: Callable | None) -> DataFrame:
    """Packs of queries with ``limits``: squared distances within which each has ``k`` rows for certain.

    They come from one pack of the queries' own centre, so this takes one comparison for each pack.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, vectors, ref_ids, ref_vectors, groups, ref_groups = (
                    batch.column(c)[i].as_py() for c in ("ids", "vectors", "ref_ids", "ref_vectors", "groups", "ref_groups")
                )
                numbers = np.frombuffer(ids, np.int64)
                limit = np.full(len(numbers), np.inf)
                if ref_ids is not None:
                    points, others = np.frombuffer(vectors).reshape(len(numbers), -1), np.frombuffer(ref_ids, np.int64)
                    nearest = Nearest(numbers, points, limit, k, own, distance, numbers_of(groups))
                    nearest.compare(others, np.frombuffer(ref_vectors).reshape(len(others), -1), np.arange(len(numbers)), numbers_of(ref_groups))
                    nearest.settle()
                    # A distance may round differently when it is computed among other rows.
                    limit = nearest.limit + 1e-9 * np.abs(nearest.limit) + 1e-12
                columns = [pa.array([value], pa.binary()) for value in (ids, vectors, groups)] + [batch.column("middle")[i : i + 1], batch.column("reach")[i : i + 1]]
                columns += [pa.array([limit.tobytes()], pa.binary()), pa.array([math.sqrt(max(0.0, limit.max()))])]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "groups", "middle", "reach", "limits", "widest"])

    leads = refs.where("lead").select("centre", *(F.col(c).alias(f"ref_{c}") for c in ("ids", "vectors", "groups")))
    told = queries.join(leads, "centre", "left").select("ids", "vectors", "groups", "middle", "reach", "ref_ids", "ref_vectors", "ref_groups")
    return told.mapInArrow(measure, "ids binary, vectors binary, groups binary, middle array<double>, reach double, limits binary, widest double")


def compare_packs(queries: DataFrame, refs: DataFrame, k: int, own: bool, distance: Callable | None) -> DataFrame:
    """The ``k`` nearest rows of each query in every partition of ``refs``: qid, rid, sq_distance, rank.

    Each pair of partitions is a task that reads the stored packs, so packs are never copied on disk.
    Queries may come without ``limits``; what is found in the first packs then bounds the search in the others.
    """
    limited = "limits" in queries.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nearest = None, None
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column("ids")[i].as_py()
                if ids != current:
                    if nearest is not None:
                        yield nearest.table()
                    current, numbers = ids, np.frombuffer(ids, np.int64)
                    points = np.frombuffer(batch.column("vectors")[i].as_py()).reshape(len(numbers), -1)
                    limits = np.frombuffer(batch.column("limits")[i].as_py()) if limited else np.full(len(numbers), np.inf)
                    groups = numbers_of(batch.column("groups")[i].as_py())
                    nearest = Nearest(numbers, points, limits, k, own, distance, groups)
                others = np.frombuffer(batch.column("ref_ids")[i].as_py(), np.int64)
                vectors = np.frombuffer(batch.column("ref_vectors")[i].as_py()).reshape(len(others), -1)
                asked = np.arange(len(nearest.ids))
                if distance is None:
                    middle = np.array(batch.column("ref_middle")[i].as_py())
                    gap = np.sqrt(((nearest.vectors - middle) ** 2).sum(axis=1)) - batch.column("ref_reach")[i].as_py()
                    asked = np.flatnonzero(gap * (1 - 1e-9) - 1e-9 <= np.sqrt(nearest.limit))
                if len(asked):
                    nearest.compare(others, vectors, asked, numbers_of(batch.column("ref_groups")[i].as_py()))
        if nearest is not None:
            yield nearest.table()

    refs = refs.select(*(F.col(c).alias(f"ref_{c}") for c in ("ids", "vectors", "groups", "middle", "reach")))
    pairs = queries.hint("shuffle_replicate_nl").crossJoin(refs)
    if distance is None and limited:
        apart = F.sqrt(F.aggregate(F.zip_with("middle", "ref_middle", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))
        pairs = pairs.where(apart * (1 - 1e-9) - 1e-9 <= F.col("reach") + F.col("ref_reach") + F.col("widest"))
    columns = ["ids", "vectors", "groups", *(["limits"] if limited else []), "ref_ids", "ref_vectors", "ref_groups", "ref_middle", "ref_reach"]
    return pairs.select(*columns).mapInArrow(search, FOUND)
