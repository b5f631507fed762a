"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding is defined by merging pairs in rank order, but its result has a local
description: a sequence of tokens is the encoding of its bytes exactly when every two
neighbours, encoded together, stay apart. So each prefix of a text has one last token, the
one that ends there and is compatible with the last token of the prefix before it. An
Aho-Corasick automaton finds the tokens that end at each byte; following the last tokens
back from the end gives the ids, in time linear in the length of the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.vocabulary import Pieces, TextEncoder, Vocabulary, default_tokenizer_path, pretokens
from kestrel.session import ship_package

MAX_CACHED_PAIRS = 400_000
BATCH_ROWS = 256


class PrefixEncoder:
    """Encodes single pretokens of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.halves = {}
        self.rank = dict.fromkeys(ids.values(), -1)
        self.merge_rank = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            token = ids[left + right]
            self.halves[token] = ids[left], ids[right]
            self.rank[token] = rank
            self.merge_rank[ids[left], ids[right]] = rank
        self.matches = ahocorasick.Automaton()
        for token, k in ids.items():
            self.matches.add_word(token.decode("latin-1"), (k, len(token)))
        self.matches.make_automaton()
        self.known_pairs: dict[int, bool] = {}  # by left * 2**32 + right
        self.pretoken_ids = Pieces(self.pretoken)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together encode to just these two."""
        if len(self.known_pairs) >= MAX_CACHED_PAIRS:
            self.known_pairs.clear()
        fits = self.known_pairs[left << 32 | right] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, left: int, right: int) -> bool:
        # Take the merges inside both tokens back, latest first. Between two of them, the parts
        # that face each other must not have had an earlier chance to merge across the border.
        # Of equal merges the leftmost comes first, so the border goes before a merge inside
        # the right token and after one inside the left.
        rank, halves = self.rank, self.halves
        before = len(self.merge_rank)
        while True:
            if self.merge_rank.get((left, right), before) < before:
                return False
            if rank[left] > rank[right]:
                before = rank[left]
                left = halves[left][1]
            elif rank[right] >= 0:
                before = rank[right] + 1
                right = halves[right][0]
            else:
                return True

    def pretoken(self, text: str) -> bytes:
        """The ids of one pretoken, as little-endian unsigned 32-bit integers."""
        data = text.encode("utf-8", "surrogatepass").decode("latin-1")
        size = len(data)
        last = [-1] * (size + 1)
        lengths = [0] * (size + 1)
        known = self.known_pairs.get
        for end, (token, length) in self.matches.iter(data):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                fits = known(last[start] << 32 | token)
                if fits is None:
                    fits = self.compatible(last[start], token)
                if not fits:
                    continue
            last[end] = token
            lengths[end] = length
        ids = array("I")
        while size:
            ids.append(last[size])
            size -= lengths[size]
        ids.reverse()
        return ids.tobytes()

    def piece(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        return b"".join(map(self.pretoken_ids.__getitem__, pretokens(text)))


@lru_cache(2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    vocabulary = Vocabulary(tokenizer_json)
    return TextEncoder(PrefixEncoder(vocabulary).piece, vocabulary.special)


@lru_cache(2)
def _token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    return Vocabulary(tokenizer_json).token_bytes


def _join(token: Callable[[int], bytes], ids: bytes) -> str:
    return b"".join(map(token, array("I", ids))).decode("utf-8", "replace")


def read_tokenizer(spark: SparkSession, path: str | None):
    """Broadcast a tokenizer file (a few megabytes), so that executors need no copy of it."""
    ship_package(spark)
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, tokenizer_path: str | None = None) -> Column:
    """The token ids of a text as a binary of little-endian unsigned 32-bit integers.

    The ids are those of the tokenizer's own encoding without added special tokens; the string
    of a special token inside a text gives that token. A null or empty text has no ids.
    """
    tokenizer = read_tokenizer(spark, tokenizer_path)

    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer.value)
        return pa.array([encoder(t.as_py()) for t in texts], pa.binary())

    return encode_texts(text)


def decode(spark: SparkSession, ids: Column, tokenizer_path: str | None = None) -> Column:
    """The text of a binary of ids; special tokens become their strings, broken UTF-8 becomes U+FFFD."""
    tokenizer = read_tokenizer(spark, tokenizer_path)

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        token = _token_bytes(tokenizer.value).__getitem__
        return pa.array([_join(token, r.as_py() or b"") for r in rows], pa.string())

    return decode_ids(ids)


def encode_and_decode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``doc_id`` and ``text``, in one pass.

    One Python worker does both steps and gives its rows in small batches, which bounds its memory.
    """
    tokenizer = read_tokenizer(documents.sparkSession, tokenizer_path)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token = _encoder(tokenizer.value), _token_bytes(tokenizer.value).__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(first, BATCH_ROWS)
                ids = [encoder(text.as_py()) for text in rows.column(1)]
                decoded = [_join(token, x) for x in ids]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(both, f"doc_id {kind}, ids binary, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    return encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
