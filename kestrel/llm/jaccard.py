"""Exact Jaccard join of documents on word shingles, up to connected groups.

If two sets are similar enough, then under any one order of all shingles they share one of
their first few. So documents are candidates only if they share such a prefix shingle under
each of several orders. Rare shingles come first in every order: a passage that many documents
hold stays out of their prefixes. Candidates are then compared in full.

1. Sets that are equal form one class; only one document of a class goes on.
2. First order: shingles that no other document has come first. They are counted exactly, in a fixed
   part of all hashes. A document whose prefix holds nothing else is like no other, and is done.
3. Count the shingles of the rest in a table of fixed size, which gives their rarity.
4. Second order: documents with a common prefix shingle form lists. Lists with the same smallest
   id are merged, since near copies share many. A fixed quarter of all hashes then tells most
   pairs that differ too much, and splits the lists.
5. In each list, pairs that share prefix shingles under both orders are verified. A list gives
   a spanning forest of its links, not every pair; connected components join the forests.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bloom import BloomFilter, build_filter
from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored
from kestrel.llm.text_bytes import NOT_BLANK, TextSlice, gram_hashes, scramble, text_slices, word_hashes, word_spans
from kestrel.llm.workers import frugal
from kestrel.session import ship_package

# Counters of the rarity table. More shingles than counters only blur the order.
COUNTERS = 1 << 22
_COUNTER_BLOCKS = 256
_BLOCK_COUNTERS = COUNTERS // _COUNTER_BLOCKS
_ORDER_SEEDS = np.array([0x2545F4914F6CDD1D, 0x5851F42D4C957F2D], np.uint64)
# Shingles that are compared at once; longer lists are cut into blocks, compared two by two.
LIST_SHINGLES = 400_000
# The smallest id of a list, and the two of its blocks that are compared.
MEETING = ["leader", "low", "high"]
_SAMPLED = np.uint64(1 << 62)
# Shingles that a task sorts at a time before it sends them, and those that meet in one bucket, about.
DEALT_SHINGLES = 1 << 19
BUCKET_SHINGLES = 1 << 20


def shingle_sets(part: TextSlice, words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order; of fewer words, all make one shingle."""
    starts, ends, first_word = word_spans(part, NOT_BLANK)
    hashes = word_hashes(part, starts, ends)
    grams = gram_hashes(hashes, tuple(range(words)))
    for a, b in zip(first_word[:-1], first_word[1:], strict=True):
        if b - a >= words:
            found = np.sort(grams[a : b - words + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield gram_hashes(hashes[a:b], tuple(range(b - a))) if b > a else hashes[:0]


def prefix(shingles: np.ndarray, order: int, rarity: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set under an order, so many that similar sets must share one."""
    n = len(shingles)
    length = n - (percent * n + 99) // 100 + 1
    if n == 0 or length >= n:
        return shingles
    kind = rarity[(shingles >> np.uint64(42)).astype(np.int64)].astype(np.uint64)
    rank = (kind << np.uint64(56)) | (scramble(shingles ^ _ORDER_SEEDS[order]) >> np.uint64(8))
    return shingles[np.argpartition(rank, length - 1)[:length]]


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))


def sets_of(batches: Iterator[pa.RecordBatch], words: int, likely: BloomFilter) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and sets, slice by slice, of the documents in a filter and, harmlessly, of a few others."""
    for batch in batches:
        batch = batch.filter(pa.array(likely.may_contain(batch.column(0).to_numpy())))
        for part in text_slices(batch.column(1)):
            yield batch.column(0).slice(part.first_row, part.rows), list(shingle_sets(part, words))


def gathered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The rows of sorted batches that share their first column, without it."""
    current, rows = None, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current and rows:
                yield rows
                rows = []
            current = key
            rows.append(row)
    if rows:
        yield rows


def single_shingles(texts: DataFrame, likely: Broadcast, words: int, percent: int, total: int) -> DataFrame:
    """How many shingles each document (``id``) has that no other has, among a fixed part of all hashes.

    The part is two and a half times what a prefix takes. ``total`` is the number of all shingles.
    """
    top = int(min(1.0, 2.5 * (100 - percent) / 100) * (1 << 32))  # of the upper 32 bits
    buckets = max(1, total * top // (BUCKET_SHINGLES << 32))

    def dealt(ids: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        # What many documents hold is sent with its smallest and its largest id alone.
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
        least, most = (f.reduceat(ids[order], starts) for f in (np.minimum, np.maximum))
        sizes = np.diff(np.append(starts, len(order)))
        kept = np.empty(len(order), bool)
        kept[order] = (ids[order] == np.repeat(least, sizes)) | (ids[order] == np.repeat(most, sizes))
        ids, hashes = ids[kept], hashes[kept]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) // np.uint64(top)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ids, hashes, bucket = ids[order], hashes[order].astype(np.uint32), bucket[order]
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        for a, b in zip(cuts[:-1], cuts[1:]):
            runs = np.flatnonzero(np.concatenate(([True], ids[a + 1 : b] != ids[a : b - 1])))
            columns = [ids[a:b][runs].tobytes(), np.diff(np.append(runs, b - a)).astype(np.int32).tobytes(), hashes[a:b].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([int(bucket[a])]), *(pa.array([c], pa.binary()) for c in columns)], ["bucket", "ids", "runs", "hashes"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, count = [], [], 0
        for nodes, found in sets_of(batches, words, likely.value):
            found = [s[: np.searchsorted(s, np.uint64((top << 32) - 1))] for s in found]
            ids.append(np.repeat(nodes.to_numpy(), [len(s) for s in found]))
            hashes += found
            count += len(ids[-1])
            if count >= DEALT_SHINGLES:
                yield from dealt(np.concatenate(ids), np.concatenate(hashes))
                ids, hashes, count = [], [], 0
        if count:
            yield from dealt(np.concatenate(ids), np.concatenate(hashes))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered_rows(batches):
            yield single(rows)

    def single(rows: list[list[bytes]]) -> pa.RecordBatch:
        ids = np.concatenate([np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(runs, np.int32)) for ids, runs, _ in rows])
        hashes = np.concatenate([np.frombuffer(row[2], np.uint32) for row in rows])
        keys = np.sort((hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64))
        ids, hashes = ids[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)], keys >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        least, most = (f.reduceat(ids, starts) for f in (np.minimum, np.maximum))
        owners, counts = np.unique(least[least == most], return_counts=True)
        part = (scramble(owners.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        found = [(k, owners[part == k].tobytes(), counts[part == k].astype(np.int32).tobytes()) for k in np.unique(part).tolist()]
        return pa.RecordBatch.from_pylist([dict(zip(("part", "ids", "counts"), row)) for row in found], schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered_rows(batches):
            ids, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for more, counts in rows:
                ids, place = np.unique(np.concatenate((ids, np.frombuffer(more, np.int64))), return_inverse=True)
                sums = np.bincount(place, np.concatenate((sums, np.frombuffer(counts, np.int32))), len(ids)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums)], ["id", "single"])

    parts = buckets // 8 + 1
    schema = pa.schema({"part": pa.int64(), "ids": pa.binary(), "counts": pa.binary()})
    met = texts.mapInArrow(frugal(deal), "bucket long, ids binary, runs binary, hashes binary").repartition(buckets, "bucket")
    counted = met.sortWithinPartitions("bucket").mapInArrow(frugal(meet), "part long, ids binary, counts binary")
    return counted.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(frugal(add), "id long, single long")


def count_shingles(texts: DataFrame, likely: Broadcast, words: int) -> np.ndarray:
    """How common the shingles of each counter are, as twice the logarithm of their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for _, sets in sets_of(batches, words, likely.value):
            np.add.at(counts, (np.concatenate(sets) >> np.uint64(42)).astype(np.int64), 1)
        # Most counts of a task are tiny, so bytes do, and they shrink well.
        blocks = np.minimum(counts, 255).astype(np.uint8).reshape(_COUNTER_BLOCKS, -1)
        packed = pa.array([zlib.compress(block.tobytes(), 1) for block in blocks], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_COUNTER_BLOCKS)), packed], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = sums.setdefault(block, np.zeros(_BLOCK_COUNTERS, np.int64))
                total += np.frombuffer(zlib.decompress(counts), np.uint8)
        kinds = [(2 * np.log2(total + 1)).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(kinds, pa.binary())], ["block", "kinds"])

    counted = texts.mapInArrow(frugal(count), "block long, counts binary").repartition("block").mapInArrow(frugal(add), "block long, kinds binary")
    rarity = np.zeros((_COUNTER_BLOCKS, _BLOCK_COUNTERS), np.uint8)
    for row in counted.toLocalIterator():
        rarity[row.block] = np.frombuffer(row.kinds, np.uint8)
    return rarity.reshape(-1)


def common_elements(a: np.ndarray, b: np.ndarray) -> int:
    """The number of elements that two sets share."""
    both = np.sort(np.concatenate((a, b)))
    return int(np.count_nonzero(both[1:] == both[:-1]))


class WaitingSets:
    """Non-empty sets side by side, of which any one can be compared with all that still wait."""

    def __init__(self, sets: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.values = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        self.whole = np.split(self.values, self.starts[1:])
        self.marked = np.zeros(int(self.values.max()) + 1, bool)

    def common_with(self, one: int) -> np.ndarray:
        """How many elements each waiting set shares with set ``one``."""
        self.marked[self.whole[one]] = True
        counts = np.add.reduceat(self.marked[self.values], self.starts, dtype=np.int64)
        self.marked[self.whole[one]] = False
        return counts

    def drop_last(self) -> None:
        self.values = self.values[: self.starts[-1]]
        self.lengths, self.starts = self.lengths[:-1], self.starts[:-1]

    def keep(self, kept: np.ndarray) -> None:
        self.values = self.values[np.repeat(kept, self.lengths)]
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths


def spanning_forest(
    tables: list[list[np.ndarray]], linked: Callable[[list[WaitingSets], int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Links that connect the documents of a list as all its links do; a document is reached before it links on.

    ``linked`` tells which waiting documents link to one. Each document that is reached is compared
    only with those that no link has reached yet. So a large group of near copies takes few
    comparisons, and memory follows the size of the sets.
    """
    waiting_sets = [WaitingSets(sets) for sets in tables]
    links, reached, waiting = [], [], np.arange(len(tables[0]))
    while len(waiting):
        if not reached:
            reached.append(int(waiting[-1]))
            waiting = waiting[:-1]
            for table in waiting_sets:
                table.drop_last()
            continue
        at = reached.pop()
        found = linked(waiting_sets, at, waiting)
        if found.any():
            links += [(at, int(k)) for k in waiting[found]]
            reached += waiting[found].tolist()
            waiting = waiting[~found]
            for table in waiting_sets:
                table.keep(~found)
    return links


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], rarity: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar documents that connect a list as all links of similar pairs do."""
    prefixes = [[prefix(s, order, rarity, percent) for s in sets] for order in range(len(_ORDER_SEEDS))]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:  # most lists: no tables needed
        if not all(common_elements(*firsts) for firsts in prefixes):
            return []
        common = common_elements(*sets)
        return [(int(nodes[0]), int(nodes[1]))] if 100 * common >= percent * (sizes.sum() - common) else []

    def similar(tables: list[WaitingSets], at: int, waiting: np.ndarray) -> np.ndarray:
        *filters, full = tables
        found = np.logical_and.reduce([table.common_with(at) > 0 for table in filters])
        if found.any():
            common = full.common_with(at)
            found &= 100 * common >= percent * (sizes[at] + sizes[waiting] - common)
        return found

    return [(int(nodes[a]), int(nodes[b])) for a, b in spanning_forest([*prefixes, sets], similar)]


def sample(shingles: np.ndarray) -> np.ndarray:
    """15 bits of each hash in the lowest quarter of all hashes, and -1, so that no sample is empty."""
    return np.append((shingles[: np.searchsorted(shingles, _SAMPLED)] >> np.uint64(47)).astype(np.int16), np.int16(-1))


def possible_groups(sizes: np.ndarray, samples: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each document of a list; similar documents always get the same one.

    Sets of a and b elements that are similar enough differ in at most (a + b) (100 - percent) /
    (100 + percent) elements. Samples that differ in more rule a pair out. Equal bits of
    different hashes only make samples more alike.
    """
    lengths = np.array([len(s) for s in samples])

    def possible(common, at, others):
        differing = lengths[at] + lengths[others] - 2 * common
        return (100 + percent) * differing <= (100 - percent) * (sizes[at] + sizes[others])

    groups = np.arange(len(samples))
    if len(samples) == 2:
        return groups * (not possible(common_elements(*samples), 0, 1))
    for a, b in spanning_forest([samples], lambda tables, at, waiting: possible(tables[0].common_with(at), at, waiting)):
        groups[b] = groups[a]
    return groups


def gathered(
    batches: Iterator[pa.RecordBatch], by: list[str], values: str
) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The lists of sorted rows, one at a time: key, ids, sizes, and each document's array of ``values``."""
    current, nodes, sizes, arrays = None, [], [], []
    for batch in batches:
        column = batch.column(values)
        ends = np.cumsum(column.value_lengths().to_numpy())
        found = np.split(column.flatten().to_numpy(), ends[:-1])
        rows = zip(zip(*(batch.column(k).to_pylist() for k in by), strict=True), batch.column("id").to_pylist(), batch.column("size").to_pylist())
        for (key, node, size), array in zip(rows, found):
            if key != current:
                if len(nodes) > 1:
                    yield current, np.array(nodes), np.array(sizes), arrays
                current, nodes, sizes, arrays = key, [], [], []
            nodes.append(node)
            sizes.append(size)
            arrays.append(array)
    if len(nodes) > 1:
        yield current, np.array(nodes), np.array(sizes), arrays


def distinct_lists(members: DataFrame, keys: list[str]) -> DataFrame:
    """One of all lists with equal members, if these are two or more: its keys, and the smallest id as ``first``."""
    mark = F.xxhash64("id")
    return (
        members.groupBy(*keys)
        .agg(F.count("*").alias("n"), F.bit_xor(mark).alias("x"), F.sum(F.shiftrightunsigned(mark, 32)).alias("s"), F.min("id").alias("first"))
        .where("n > 1").groupBy("n", "x", "s").agg(F.min(F.struct(*keys, "first")).alias("one")).select("one.*")
    )


def similar_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that are linked, directly or through others, by a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a document's
    set holds its distinct runs of ``words`` words, or all its words as one if they are fewer.
    Returns one row per input row: the id, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest id of the group. A document without words has an empty set and its own group.
    Rows that repeat an id stand for one document; a row without an id takes the group of its
    equals, or null. The id must be a whole number.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    # All passes give their rows slice by slice, so that a worker never holds a whole batch's shingles.
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = list(shingle_sets(part, words))
                classes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found]
                columns = [batch.column(0).slice(part.first_row, part.rows), pa.array([len(s) for s in found], pa.int64()), pa.array(classes, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "class"])

    profiles = stored(texts.mapInArrow(frugal(profile), "id long, n_shingles long, class binary"), "profiles")
    classes = stored(
        profiles.where("class is not null and id is not null").groupBy("class").agg(F.min("id").alias("node")), "classes"
    )
    texts = texts.where("id is not null")

    # First order: documents whose prefix holds more than shingles of their own. A repeated id stays open.
    leaders = profiles.where("class is not null").join(classes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    leaders = leaders.groupBy("id").agg(F.max("n_shingles").alias("n"), F.count_distinct("class").alias("texts"))
    likely = spark.sparkContext.broadcast(build_filter(classes, "node"))
    single = single_shingles(texts, likely, words, percent, profiles.agg(F.sum("n_shingles")).first()[0] or 0)
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    shared = stored(leaders.join(single, "id", "left").where((F.coalesce("single", F.lit(0)) < needed) | (F.col("texts") > 1)).select("id"), "shared")
    likely = spark.sparkContext.broadcast(build_filter(shared, "id"))
    told = spark.sparkContext.broadcast(count_shingles(texts, likely, words))

    def profiles_of(likely: Broadcast, columns: Callable[[list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
        """What ``columns`` makes of the sets of the documents in a filter."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, sets in sets_of(batches, words, likely.value):
                yield pa.RecordBatch.from_arrays([ids, *columns(sets)], names)

        names = [column.split()[0] for column in schema.split(", ")]
        return texts.mapInArrow(frugal(read), schema)

    def second_prefixes(found: list[np.ndarray]) -> list[pa.Array]:
        samples = pa.array([sample(s) for s in found], pa.list_(pa.int16()))
        return [pa.array([len(s) for s in found], pa.int64()), _lists([prefix(s, 1, told.value, percent) for s in found]), samples]

    # Second order: one list per shingle; lists with equal members count once.
    seconds = stored(profiles_of(likely, second_prefixes, "id long, size long, firsts array<long>, sample array<smallint>"), "seconds")
    members = seconds.select("id", F.explode("firsts").alias("list"), "size")
    lists = stored(distinct_lists(members, ["list"]).withColumnRenamed("first", "leader"), "lists")
    merged = stored(members.join(lists, "list").select("leader", "id", "size").distinct(), "merged")
    blocks = merged.groupBy("leader").agg(F.ceil(F.sum("size") / LIST_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id", "leader"), F.col("blocks")).cast("int")
    meetings = (
        merged.select("leader", "id").distinct().join(blocks, "leader")
        .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, nodes, sizes, samples in gathered(batches, MEETING, "sample"):
            groups = possible_groups(sizes, samples, percent)
            kept = np.flatnonzero(np.bincount(groups)[groups] > 1)
            columns = [nodes[kept], sizes[kept], *(np.full(len(kept), k) for k in key), groups[kept]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "size", *MEETING, "part"])

    def side_by_side(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys)

    parts = [*MEETING, "part"]
    sampled = side_by_side(meetings.join(seconds.select("id", "size", "sample"), "id"), MEETING)
    close = stored(sampled.mapInArrow(frugal(split), "id long, size long, leader long, low long, high long, part long"), "close")
    meetings = stored(close.drop("size").distinct().join(distinct_lists(close, parts).select(*parts), parts, "left_semi"), "meetings")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, _, sets in gathered(batches, parts, "shingles"):
            found = spanning_links(nodes, [s.view(np.uint64) for s in sets], told.value, percent)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def whole_sets(found: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array([len(s) for s in found], pa.int64()), _lists(found)]

    # Whole sets are large: they are made again from the texts, and only for documents in a list.
    listed = spark.sparkContext.broadcast(build_filter(meetings.select("id").distinct(), "id"))
    sets = profiles_of(listed, whole_sets, "id long, size long, shingles array<long>")
    # A repeated id can have an empty text beside another one.
    together = side_by_side(sets.where("size > 0").join(meetings, "id"), parts)
    groups = connected_components(together.mapInArrow(frugal(link), "a long, b long"))

    class_groups = classes.join(stored(groups, "groups"), "node", "left").select("class", F.coalesce("component", "node").alias("component_id"))
    own_class = F.coalesce("class", F.col("id").cast("string").cast("binary"))  # spreads documents without words
    grouped = profiles.select("id", "n_shingles", own_class.alias("class")).join(class_groups, "class", "left")
    return grouped.select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
