"""Hard negatives by inner product, found with an R-tree of bounding boxes.

Rows are packed by sort-tile-recursive order into leaves, leaves into trees, and trees into
directories. The box around some vectors gives, component by component, the least and the greatest
inner product that any of them can have with an anchor. A search looks into boxes from the greatest
possible score down, and leaves out those outside the wanted score windows or strictly below the
last score that still counts. Anchors go through the trees in packs: first the most promising
trees, whose results narrow the windows, then all that may still hold something.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.session import ship_package

LEAF_ROWS = 64
TREE_ROWS = 2048
PACK_ROWS = 1024
DIRECTORY_TREES = 512
SLABS = 8
# Trees that each pack looks into before its windows are narrowed.
FIRST_TREES = 2
# Pairs of pack and tree that one task searches.
TASK_PAIRS = 4
_NONE = np.iinfo(np.int64).max


def tile_order(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Rows in sort-tile-recursive order: every ``leaf_rows`` of them lie close together."""

    def tile(rows: np.ndarray) -> list[np.ndarray]:
        leaves = math.ceil(len(rows) / leaf_rows)
        if leaves <= 1:
            return [rows]
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        slab = math.ceil(leaves / SLABS) * leaf_rows
        return [leaf for start in range(0, len(rows), slab) for leaf in tile(rows[start : start + slab])]

    return np.concatenate(tile(np.arange(len(points))))


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each vector with anything in each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _label_fits(labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool) -> np.ndarray:
    """Whether a box with labels from ``low`` to ``high`` may hold the same, or another, label."""
    labels = labels[:, None]
    return (low <= labels) & (labels <= high) if same else (low != labels) | (high != labels)


def search_tree(query: dict[str, np.ndarray], tree: dict[str, np.ndarray], k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a tree in each score window of each query: scores and ids, best first.

    Places without a row have the score minus infinity. Ties go to the smaller id.
    """
    vectors, labels, floor, high = query["vector"], query["label"], query["low"].copy(), query["high"]
    starts = np.arange(0, len(tree["id"]), LEAF_ROWS)
    boxes = [f.reduceat(tree["vector"], starts, axis=0) for f in (np.minimum, np.maximum)]
    fits = _label_fits(labels, *(f.reduceat(tree["label"], starts) for f in (np.minimum, np.maximum)), same)
    least, most = score_bounds(vectors, *boxes)
    scores, ids = np.full((*floor.shape, k), -np.inf), np.full((*floor.shape, k), _NONE)
    for leaf in np.argsort(-most.max(axis=0)):
        wanted = (most[:, leaf, None] >= floor) & (least[:, leaf, None] <= high) & fits[:, leaf, None]
        asked = np.flatnonzero(wanted.any(axis=1))
        if not len(asked):
            continue
        rows = slice(starts[leaf], starts[leaf] + LEAF_ROWS)
        found = vectors[asked] @ tree["vector"][rows].T
        found[((labels[asked, None] == tree["label"][rows]) != same) | (query["id"][asked, None] == tree["id"][rows])] = -np.inf
        for window in range(floor.shape[1]):
            inside = (found >= floor[asked, window, None]) & (found <= high[asked, window, None]) & (found > -np.inf)
            hit = np.flatnonzero(inside.any(axis=1))
            if len(hit):
                at = asked[hit]
                all_scores = np.concatenate((scores[at, window], np.where(inside[hit], found[hit], -np.inf)), axis=1)
                all_ids = np.concatenate((ids[at, window], np.broadcast_to(tree["id"][rows], inside[hit].shape)), axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
                scores[at, window] = np.take_along_axis(all_scores, best, axis=1)
                ids[at, window] = np.take_along_axis(all_ids, best, axis=1)
                floor[at, window] = np.maximum(floor[at, window], scores[at, window, -1])
    return scores, ids


_TYPES = {"id": np.int64, "label": np.int64, "query": np.int64, "vector": np.int32, "low": np.float64, "high": np.float64}


def _packed(rows: DataFrame, most: int, tiled: bool) -> DataFrame:
    """Sorted rows in blocks of at most ``most``: each column as one binary, and a number for the block."""
    names = rows.columns

    def block(table: pa.Table) -> pa.RecordBatch:
        columns = {}
        for name in names:
            column = table.column(name).combine_chunks()
            values = column.flatten() if pa.types.is_list(column.type) else column
            columns[name] = values.to_numpy(zero_copy_only=False).astype(_TYPES[name]).reshape(len(table), -1)
        order = tile_order(columns["vector"]) if tiled else np.arange(len(table))
        return pa.RecordBatch.from_arrays([pa.array([columns[n][order].tobytes()], pa.binary()) for n in names], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            while count + len(batch) >= most:
                waiting.append(batch.slice(0, most - count))
                yield block(pa.Table.from_batches(waiting))
                batch, waiting, count = batch.slice(most - count), [], 0
            if len(batch):
                waiting.append(batch)
                count += len(batch)
        if count:
            yield block(pa.Table.from_batches(waiting))

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in names)).withColumn("block", F.monotonically_increasing_id())


def _unpacked(row: dict[str, bytes]) -> dict[str, np.ndarray]:
    """The arrays of a block; vectors and windows have a row for each id."""
    arrays = {name: np.frombuffer(row[name], kind) for name, kind in _TYPES.items() if name in row}
    for name in arrays.keys() & {"vector", "low", "high"}:
        arrays[name] = arrays[name].reshape(len(arrays["id"]), -1).astype(float)
    return arrays


def _in_order(rows: DataFrame, count: int, most: int) -> DataFrame:
    """Rows side by side by label, then by their first component; ids spread equal rows."""
    keys = ["label", F.col("vector")[0], "id"]
    partitions = max(1, math.ceil(count / (16 * most)))
    return rows.repartitionByRange(partitions, *keys).coalesce(partitions).sortWithinPartitions(*keys)


class VectorForest:
    """Trees of labelled vectors in a written table, and directories of the boxes around them."""

    def __init__(self, rows: DataFrame):
        self.trees = stored(_packed(_in_order(rows, rows.count(), TREE_ROWS), TREE_ROWS, tiled=True), "trees")
        directories = max(1, math.ceil(self.trees.count() / DIRECTORY_TREES))

        def enclose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    tree = _unpacked(row)
                    box = [np.concatenate(([f(tree["label"])], f(tree["vector"], axis=0))).tolist() for f in (np.min, np.max)]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (row["block"], *box)], ["tree", "least", "most"])

        boxes = self.trees.mapInArrow(enclose, "tree long, least array<double>, most array<double>")
        boxes = boxes.groupBy(F.pmod(F.xxhash64("tree"), F.lit(directories)).cast("long").alias("directory"))
        self.directories = stored(boxes.agg(F.collect_list(F.struct("tree", "least", "most")).alias("boxes")), "directories")
        self.directory_count = directories

    def _route(self, packs: DataFrame, same: bool) -> DataFrame:
        """Pairs of pack and tree that may match, with the greatest possible score."""

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    query = _unpacked(row)
                    low, high = (np.array([box[side] for box in row["boxes"]]) for side in ("least", "most"))
                    least, most = score_bounds(query["vector"], low[:, 1:], high[:, 1:])
                    fits = _label_fits(query["label"], low[:, 0], high[:, 0], same)
                    wanted = (most >= query["low"].min(axis=1)[:, None]) & (least <= query["high"].max(axis=1)[:, None]) & fits
                    bound = np.where(wanted, most, -np.inf).max(axis=0)
                    near = np.flatnonzero(bound > -np.inf)
                    columns = [np.full(len(near), row["block"]), np.array([box["tree"] for box in row["boxes"]])[near], bound[near]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pack", "tree", "bound"])

        routed = packs.withColumn("directory", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.directory_count - 1).cast("long"))))
        return routed.join(self.directories, "directory").mapInArrow(test, "pack long, tree long, bound double")

    def _visit(self, packs: DataFrame, pairs: DataFrame, k: int, same: bool) -> DataFrame:
        pairs = stored(pairs, "pairs")
        trees = self.trees.select(*(F.col(name).alias(f"tree_{name}") for name in self.trees.columns))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place in range(len(batch)):
                    row = batch.slice(place, 1).to_pylist()[0]
                    query = _unpacked(row)
                    scores, ids = search_tree(query, _unpacked({n: row[f"tree_{n}"] for n in ("id", "label", "vector")}), k, same)
                    at, window, rank = np.nonzero(scores > -np.inf)
                    columns = [query["query"][at], window, ids[at, window, rank], scores[at, window, rank].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "window", "id", "score"])

        together = pairs.join(packs, pairs["pack"] == packs["block"]).join(trees, pairs["tree"] == trees["tree_block"])
        together = together.drop("pack", "tree", "bound", "block", "tree_block").repartition(max(1, math.ceil(pairs.count() / TASK_PAIRS)))
        found = together.mapInArrow(search, "query long, window long, id long, score long")
        best = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def search(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` highest scores in each window of each query, among rows of the same or of other labels.

        ``queries`` has ``query`` (a unique number), ``id``, ``label``, ``vector``, and equally many windows in
        ``low`` and ``high``. Returns ``query``, ``window`` (from 0), ``rank`` (from 1), ``id`` and ``score``.
        """
        count = queries.count()
        packs = stored(_packed(_in_order(queries, count, PACK_ROWS), PACK_ROWS, tiled=False), "packs")
        promising = Window.partitionBy("pack").orderBy(F.desc("bound"), "tree")
        first = self._route(packs, same).withColumn("place", F.row_number().over(promising)).where(F.col("place") <= FIRST_TREES)
        reached = self._visit(packs, first.drop("place"), k, same).where(F.col("rank") == k)
        reached = reached.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
        narrowed = queries.join(reached, "query", "left").withColumn(
            "low", F.transform("low", lambda low, window: F.greatest(low, F.try_element_at("reached", window.cast("long")).cast("double")))
        )
        packs = stored(_packed(_in_order(narrowed.select(*queries.columns), count, PACK_ROWS), PACK_ROWS, tiled=False), "packs")
        return self._visit(packs, self._route(packs, same), k, same)


def mine_hard_negatives(
    rows: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its own label's best rows do.

    ``rows`` has ``id``, ``label`` (whole numbers), ``vector`` (arrays of whole numbers) and ``anchor`` (boolean). Each
    anchor's positives are the other rows of its label with the highest inner products. For each of
    them come the highest-scoring rows of other labels whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``. Ties go to the smaller id; fewer rows than asked for are all returned.

    Rows with a null id, label or vector, or a null, NaN or infinite component, take no part; missing
    components count as 0. Repeated ids stand for themselves, but a row never meets its own id.
    Squared lengths must stay under 2**53, so that every score is exact.
    """
    ship_package(rows.sparkSession)
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), "anchor")
    whole = stored(whole.where("id is not null and label is not null and vector is not null").where(~broken), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    limits = whole.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("square")).first()
    if (limits.square or 0) >= 2**53:
        raise ValueError("vectors are too long for exact scores: a squared length reaches 2**53")
    missing = F.array_repeat(F.lit(0.0), F.lit(max(1, limits.width or 0)) - F.size("vector"))
    whole = whole.withColumn("vector", F.concat("vector", missing))
    forest = VectorForest(whole.drop("anchor"))

    infinity = F.lit(float("inf"))
    anchors = stored(whole.where("anchor").drop("anchor").withColumn("query", F.monotonically_increasing_id()), "anchors")
    everything = anchors.withColumn("low", F.array(-infinity)).withColumn("high", F.array(infinity))
    best = stored(forest.search(everything, positives, same=True).drop("window"), "positives")

    # One window for each place among the positives; a place without one has an empty window.
    score = F.map_from_entries(F.collect_list(F.struct("rank", "score")))
    windows = anchors.join(best.groupBy("query").agg(score.alias("scores")), "query")
    places = F.sequence(F.lit(1), F.lit(positives))

    def limit(percent: int, rounded, absent: float):
        return F.transform(places, lambda n: F.coalesce(rounded(F.try_element_at("scores", n) * percent).cast("double"), F.lit(absent)))

    def up(x):
        return -F.floor(-x / 100)

    def down(x):
        return F.floor(x / 100)

    windows = windows.withColumn("low", limit(least_percent, up, math.inf)).withColumn("high", limit(most_percent, down, -math.inf)).drop("scores")
    found = forest.search(stored(windows, "windows"), negatives, same=False)
    found = found.select("query", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    told = best.select("query", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.join(told, ["query", "place"]).join(anchors.select("query", F.col("id").alias("anchor_id")), "query")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
