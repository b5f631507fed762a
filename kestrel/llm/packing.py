"""Pack tokenized documents into as few sequences of a fixed length as possible.

Each partition packs its pieces best-fit decreasing and compares its bin count with lower
bounds from dual-feasible functions. A partition that meets its bound keeps its bins, except
the emptiest one; any other partition keeps only its full bins. What is left is dealt anew
over fewer partitions and packed again, until one partition holds it all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bpe import read_tokenizer
from kestrel.llm.storage import stored
from kestrel.llm.vocabulary import SPLIT_PATTERN, TextEncoder, Vocabulary
from kestrel.llm.workers import frugal

SEQUENCE_TOKENS = 2048
# Pieces that one task packs at a time: some megabytes.
PARTITION_PIECES = 100_000
MAX_ROUNDS = 8
# Token ids that one batch of pieces holds, about.
BATCH_BYTES = 4 << 20


@lru_cache(2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    vocabulary = Vocabulary(tokenizer_json)
    merger = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    return TextEncoder(lambda piece: np.array(merger.encode_ordinary(piece), "<u4").tobytes(), vocabulary.special)


def cut_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS, separator: int = 0, tokenizer_path: str | None = None, compact: bool = False,
) -> DataFrame:
    """Tokenize documents, end each with a separator, and cut those longer than ``capacity``.

    One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids``, its token ids as a binary of little-endian unsigned 32-bit integers.
    Only the first piece of a cut document may be shorter than ``capacity``. A null or empty
    text is a separator alone; repeated rows and null ids are documents of their own.
    If ``compact``, the ids of a document take two bytes each where all fit; ``whole_ids`` widens them.
    """
    tokenizer = read_tokenizer(documents.sparkSession, tokenizer_path)
    end = separator.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer.value)
        for batch in batches:
            found, size = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                total, start, piece, width = len(ids) // 4, 0, 0, 4
                if compact and (numbers := np.frombuffer(ids, "<u4")).max() < 1 << 16:
                    ids, width = numbers.astype("<u2").tobytes(), 2
                while start < total:
                    length = (total - start) % capacity or capacity
                    found.append((row, piece, start, length, ids[width * start : width * (start + length)]))
                    start, piece = start + length, piece + 1
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield as_batch(batch.column(0), found)
                    found, size = [], 0
            if found:
                yield as_batch(batch.column(0), found)

    def as_batch(document_ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        rows, *columns = zip(*found)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [document_ids.take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)]
        return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    cuts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        frugal(cut), f"id {kind}, piece int, start long, length long, ids binary"
    )
    return cuts.withColumnRenamed("id", id_column)


def whole_ids(ids: Column, length: Column) -> Column:
    """Ids of two bytes each as little-endian unsigned 32-bit integers; those of four bytes stay."""

    @F.arrow_udf("binary")
    def widen(rows: pa.Array, lengths: pa.Array) -> pa.Array:
        narrow = pc.equal(pc.binary_length(rows), pc.multiply(lengths, 2)).to_pylist()
        return pa.array([np.frombuffer(r, "<u2").astype("<u4").tobytes() if short else r for r, short in zip(rows.to_pylist(), narrow)], pa.binary())

    return widen(ids, length)


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Bins that any packing needs: the greatest sum of a dual-feasible function over the lengths."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(float)
    sizes = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    best = volume[-1] / capacity
    # Lengths over capacity - small count as whole bins, those under small as nothing.
    small = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - small]
    best = max(best, float(np.max(whole + (volume[capacity - small] - volume[small - 1]) / capacity, initial=0)))
    # Lengths round down to multiples of 1 / k, unless (k + 1) times the length is whole.
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        rounded = np.where(scaled % capacity == 0, sizes / capacity, scaled // capacity / k)
        best = max(best, float(counts @ rounded))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and the offset of each length, and the space left in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                some &= ~(1 << left)
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        bins[item], offsets[item] = chosen, capacity - left
        room[chosen] = left - length
        with_room[left - length].append(chosen)
        some |= 1 << (left - length)
    return bins, offsets, np.array(room, np.int64)


def settled_bins(lengths: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins to keep: all but the emptiest if their number meets the bound, else the full ones."""
    if len(room) == math.ceil(lower_bound(lengths, capacity) - 1e-6):
        keep = np.ones(len(room), bool)
        keep[np.argmax(room)] = room.max() == 0
        return keep
    return room == 0


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Give each row of a written table its place: ``sequence_id``, and ``offset`` from 0 without gaps.

    ``length`` must lie between 1 and ``capacity``; all other columns pass through.
    """

    def pack_partition(this_round: int, final: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if not sum(b.num_rows for b in batches):
                return
            table = pa.Table.from_batches(batches)
            lengths = table.column("length").to_numpy()
            bins, offsets, room = best_fit_decreasing(lengths, capacity)
            keep = np.ones(len(room), bool) if final else settled_bins(lengths, room, capacity)
            first = (this_round << 58) + (TaskContext.get().partitionId() << 28)
            table = table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))
            yield from table.append_column("settled", pa.array(keep[bins])).combine_chunks().to_batches()

        return place

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left, done, partitions = pieces, [], 0
    for this_round in range(MAX_ROUNDS):
        needed = max(1, math.ceil(left.count() / partition_pieces))
        partitions = needed if this_round == 0 else min(needed, math.ceil(partitions / 2))
        final = partitions == 1 or this_round == MAX_ROUNDS - 1
        partitions = needed if final else partitions
        placed = left.repartition(partitions).mapInArrow(
            frugal(pack_partition(this_round, final)), types + ", sequence_id long, offset long, settled boolean"
        )
        placed = stored(placed, "packed")
        done.append(placed.where("settled").drop("settled"))
        if final:
            break
        left = placed.where("not settled").select(*pieces.columns)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize, cut and pack ``doc_id`` and ``text`` into sequences of at most 2,048 tokens.

    One row per piece, as ``cut_documents`` makes them, with its place: a sequence is the ``ids``
    of its pieces by ``offset``. Only lengths are packed; the ids join their places at the end.
    """
    cuts = cut_documents(documents, tokenizer_path=tokenizer_path, compact=True)
    pieces = stored(cuts.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_row", "length")).drop("length")
    return pieces.join(places, "_row").drop("_row").withColumn("ids", whole_ids(F.col("ids"), F.col("length")))


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and offset, and the CRC-32 of their ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
