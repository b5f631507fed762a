"""Toxicity scores by logistic regression, trained with FTRL-proximal steps.

Features are hashed words, word pairs and pairs that skip a word. Per-coordinate learning
rates and L1 shrinkage leave few weights, which fit into a small broadcast; scoring looks
them up for all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import ALPHANUMERIC, TextSlice, gram_hashes, text_slices, word_hashes, word_spans
from kestrel.llm.workers import frugal
from kestrel.session import ship_package

BUCKETS = 1 << 20
GRAMS = ((0,), (0, 1), (0, 2))
# Labelled documents that a model is fitted on, at most (in expectation).
MAX_TRAINING_DOCUMENTS = 16_000
TOXIC_SCORE = 0.7


@dataclass
class ToxicityModel:
    """The weights that are not zero, by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(BUCKETS)
        table[self.features] = self.weights
        return table


def text_features(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of gram, the row and the hashed feature of every occurrence."""
    starts, ends, first_word = word_spans(part, ALPHANUMERIC)
    words = word_hashes(part, starts, ends)
    row = np.repeat(np.arange(part.rows), np.diff(first_word))
    for gaps in GRAMS:
        grams = gram_hashes(words, gaps)
        inside = row[: len(grams)] == row[len(row) - len(grams) :]
        yield row[: len(grams)][inside], (grams[inside] % np.uint64(BUCKETS)).astype(np.int64)


def fit_ftrl(
    documents: list[np.ndarray], labels: np.ndarray,
    epochs: int = 8, rate: float = 3.0, smoothing: float = 1.0, l1: float = 8.0, l2: float = 0.1,
) -> ToxicityModel:
    """Follow the regularized leader through the documents, each a set of features."""
    shift, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    intercept_shift, intercept_squares = 0.0, 0.0

    def weight(z, n, shrink):
        return -np.sign(z) * np.maximum(np.abs(z) - shrink, 0) / ((smoothing + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(documents)):
            at = documents[k]
            z, n = shift[at], squares[at]
            w = weight(z, n, l1)
            intercept = float(weight(intercept_shift, intercept_squares, 0.0))
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -30, 30))) - labels[k]
            squares[at] = n + slope * slope
            shift[at] = z + slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / rate * w
            grown = np.sqrt(intercept_squares + slope * slope) - np.sqrt(intercept_squares)
            intercept_shift += slope - grown / rate * intercept
            intercept_squares += slope * slope
    weights = weight(shift, squares, l1)
    kept = np.flatnonzero(weights)
    return ToxicityModel(kept, weights[kept], float(weight(intercept_shift, intercept_squares, 0.0)))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``).

    Of more than ``max_documents`` labels, a sample by the hash of the id is used, so that one
    task can hold the features. Null labels, ids and texts teach nothing. Without any label
    the model gives every text the score 0.5.
    """
    spark = documents.sparkSession
    ship_package(spark)
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, max_documents / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[bytes] = []
            for part in text_slices(batch.column(1)):
                rows, codes = (np.concatenate(x) for x in zip(*text_features(part), strict=True))
                both = np.unique(rows * BUCKETS + codes)
                cuts = np.searchsorted(both, np.arange(part.rows + 1) * BUCKETS)
                codes = (both % BUCKETS).astype(np.int32)
                sets += [codes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, toxic = [], []
        for batch in batches:
            toxic += batch.column(0).to_pylist()
            sets += [np.frombuffer(x.as_py(), np.int32) for x in batch.column(1)]
        model = fit_ftrl(sets, np.array(toxic))
        columns = [pa.array([x], t) for x, t in (
            (model.features.tolist(), pa.list_(pa.int64())), (model.weights.tolist(), pa.list_(pa.float64())), (model.intercept, pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["features", "weights", "intercept"])

    sample = documents.where("text is not null").select("doc_id", "text").join(labels, "doc_id").select("toxic", "text")
    examples = sample.mapInArrow(frugal(features), "toxic double, features binary").repartition(1).sortWithinPartitions("features", "toxic")
    fitted = examples.mapInArrow(frugal(fit), "features array<long>, weights array<double>, intercept double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.array(fitted.features, np.int64), np.array(fitted.weights), fitted.intercept)


def score_texts(documents: DataFrame, model: ToxicityModel, text_column: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; a null or empty text gets that of no words at all."""
    spark = documents.sparkSession
    ship_package(spark)
    told = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = told.value.dense()
        for batch in texts:
            scores = [np.zeros(0)]
            for part in text_slices(batch):
                total = np.full(part.rows, told.value.intercept)
                hits = [(row[found], code[found]) for row, code in text_features(part) for found in [weights[code] != 0]]
                rows, codes = (np.concatenate(x) for x in zip(*hits, strict=True))
                both = np.unique(rows * BUCKETS + codes)  # a feature counts once in a text
                np.add.at(total, both // BUCKETS, weights[both % BUCKETS])
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.array(np.concatenate(scores))

    return documents.withColumn(into, score(F.col(text_column).cast("string")))


def hash_fold(folds: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of fold 1 of 3."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(hash_fold(3) != 1)
    scored = score_texts(documents, train(documents, labels))
    return scored.select(
        "doc_id", (hash_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
