"""Blocked Bloom filters over 64-bit hashes, built by Spark and of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package

# Every key sets this many bits in one 64-bit word, so a test reads a single word.
BITS_PER_KEY = 6
# 32 MB. Beyond about 25 million keys more of the others pass; an exact join must follow anyway.
MAX_WORDS = 1 << 22
SEGMENTS = 64


def _place(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each hash, and the bits that it has there."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.zeros(len(mixed), np.uint64)
    for k in range(BITS_PER_KEY):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return (mixed >> np.uint64(40)).astype(np.int64) % words, bits


@dataclass
class BloomFilter:
    words: np.ndarray

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        place, bits = _place(hashes, len(self.words))
        return self.words[place] & bits == bits


def build_filter(keys: DataFrame, column: str) -> BloomFilter:
    """A filter of the non-null hashes (long) in a column, with about 10 bits for each up to the bound."""
    spark = keys.sparkSession
    ship_package(spark)
    hashes = keys.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("hash"))
    words = int(min(MAX_WORDS, max(SEGMENTS, hashes.count() // 6)))
    segment_words = -(-words // SEGMENTS)
    words = segment_words * SEGMENTS

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bits = _place(batch.column(0).to_numpy(), words)
            columns = [place // segment_words, place % segment_words, bits.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "word", "bits"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, word, bits = (c.to_numpy() for c in batch.columns)
            for k in np.unique(segment):
                own = segments.setdefault(int(k), np.zeros(segment_words, np.int64))
                np.bitwise_or.at(own, word[segment == k], bits[segment == k])
        if segments:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(segments)), pa.array([x.tobytes() for x in segments.values()], pa.binary())], ["segment", "words"]
            )

    placed = hashes.mapInArrow(locate, "segment long, word long, bits long")
    table = np.zeros((SEGMENTS, segment_words), np.uint64)
    for row in placed.repartition("segment").mapInArrow(gather, "segment long, words binary").toLocalIterator():
        table[row.segment] = np.frombuffer(row.words, np.uint64)
    return BloomFilter(table.reshape(-1))


def may_contain(frame: DataFrame, bloom: BloomFilter, hashes: Column) -> Column:
    """Whether a hash may be among the filter's keys: never false for a key; false for null."""
    told = frame.sparkSession.sparkContext.broadcast(bloom)

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        present = values.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(present & told.value.may_contain(values.fill_null(0).to_numpy()))

    return test(hashes)
