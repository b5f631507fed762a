"""Exact encoding against the tokenizers library, and packing."""

import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe, packing
from kestrel.llm.vocabulary import default_tokenizer_path

PARTS = ["a", "the", "in", "ing", " ", "  ", "\n", "\t", " \n", "!", "...", "'s", "'ll", "1", "23", "é", "ß", "日本", "😀", "<|endoftext|>", "====", "AA", " the", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(3000)]
    return [None, "", " ", "a" * 50_000, "ab " * 20_000, *made, *made[:5]]


@pytest.fixture(scope="module")
def frame(spark, texts):
    rows = [(k if k else None, t, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(5)


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, frame, texts):
    library = Tokenizer.from_file(default_tokenizer_path())
    encoded = frame.withColumn("found", bpe.encode(spark, F.col("text")))
    for row in encoded.withColumn("back", bpe.decode(spark, F.col("found"))).collect():
        assert array("I", row.found).tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark, frame, texts):
    placed = packing.pack(packing.stored(packing.cut_documents(frame, capacity=64), "pieces"), 64, partition_pieces=700).toPandas()
    library = Tokenizer.from_file(default_tokenizer_path())
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    assert placed.length.sum() == sum(sizes)
    assert (placed.piece == 0).sum() == len(texts)
    assert (placed[placed.piece > 0].length == 64).all()
    ordered = placed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all()
    assert ends.max() <= 64
    assert placed.sequence_id.nunique() <= packing.lower_bound(placed.length.to_numpy(), 64) + 1


def test_packed_sequences_hold_the_tokens_of_every_document(frame, texts):
    placed = packing.pack_documents(frame).toPandas()
    library = Tokenizer.from_file(default_tokenizer_path())
    whole = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts)
    assert (placed.ids.map(len) == 4 * placed.length).all()
    # Only the first text has no id, so an id names one document.
    pieces = placed.fillna({"doc_id": -1}).sort_values("piece").groupby("doc_id").ids
    assert sorted(array("I", b"".join(ids)).tolist() for _, ids in pieces) == whole
    assert (placed.groupby("sequence_id").length.sum() <= packing.SEQUENCE_TOKENS).all()


def test_no_documents_need_no_sequence(frame):
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_bounds_hold_for_every_packing_and_best_fit_meets_simple_ones():
    draw = np.random.default_rng(5)
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        bins, offsets, room = packing.best_fit_decreasing(lengths, 100)
        assert np.array_equal(np.bincount(bins, lengths), 100 - room) and room.min() >= 0
        assert packing.lower_bound(lengths, 100) <= len(room) + 1e-9
    assert packing.lower_bound(np.full(9, 51), 100) == 9
    assert packing.lower_bound(np.full(9, 34), 100) == pytest.approx(4.5)
