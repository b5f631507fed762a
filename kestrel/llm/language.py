"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each permuted by its place; a text's profile is the sum over its trigrams,
and a language's prototype the sum of its texts' profiles. A text belongs to the language
whose prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.toxicity import hash_fold
from kestrel.session import ship_package

DIMENSIONS = 1024
# Letters have codes from 1: a to z their own, all others share the rest. 0 is any other character.
LETTER_CODES = 128
# Texts that each language's prototype is made of, at most (in expectation).
MAX_TEXTS_PER_LANGUAGE = 4_000
UNDETERMINED = "und"
_BLOCK_CHARACTERS = 1 << 18
_BLOCK_GRAMS = 4096


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """The code of every code point, capitals as their small letters."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            codes[point] = small - 96 if 97 <= small <= 122 else 27 + small * 2654435761 % 2**32 % (LETTER_CODES - 27)
    return codes


@lru_cache(1)
def placed_letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors, rolled on by 2, 1 and 0 dimensions for the places in a trigram."""
    letters = np.random.default_rng(31).choice(np.array([-1, 1], np.int8), (LETTER_CODES, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def trigram_codes(text: str) -> np.ndarray:
    """The trigrams of a text; anything between two words counts as one gap, its ends as gaps too."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.int32)
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    if len(codes) < 3:
        return np.zeros(0, np.int32)
    return (codes[:-2] * LETTER_CODES + codes[1:-1]) * LETTER_CODES + codes[2:]


def profiles(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Unit-length profiles of the texts, in blocks of rows; a text without letters has only zeros."""
    first = 0
    while first < len(texts):
        grams, size = [], 0
        while first + len(grams) < len(texts) and size < _BLOCK_CHARACTERS:
            grams.append(trigram_codes(texts[first + len(grams)] or ""))
            size += len(grams[-1])
        first += len(grams)
        rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        codes = np.sort(rows * LETTER_CODES**3 + np.concatenate(grams))
        new = np.flatnonzero(np.diff(codes, prepend=-1))
        counts = np.diff(new, append=len(codes))
        rows, codes = np.divmod(codes[new], LETTER_CODES**3)
        kinds, kind = np.unique(codes, return_inverse=True)
        total = np.zeros((len(grams), DIMENSIONS), np.float32)
        left, middle, right = placed_letters()
        for start in range(0, len(kinds), _BLOCK_GRAMS):
            part = kinds[start : start + _BLOCK_GRAMS]
            bound = left[part // LETTER_CODES**2] * middle[part // LETTER_CODES % LETTER_CODES] * right[part % LETTER_CODES]
            here = (kind >= start) & (kind < start + len(part))
            times = np.zeros((len(grams), len(part)), np.float32)
            times[rows[here], kind[here] - start] = counts[here]
            total += times @ bound.astype(np.float32)
        yield total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """The languages in alphabetical order, and their prototypes as rows of unit length."""

    languages: list[str]
    prototypes: np.ndarray


def train(documents: DataFrame, max_texts: int = MAX_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Bundle prototypes from ``text`` and ``lang``; rows where either is null teach nothing.

    Of more than ``max_texts`` texts of a language, a sample is used, drawn row by row: equal texts
    are drawn apart.
    """
    spark = documents.sparkSession
    ship_package(spark)
    known = documents.select("lang", "text", F.monotonically_increasing_id().alias("row")).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in documents.where("text is not null and lang is not null").groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / n))])
    known = known.where(F.pmod(F.xxhash64("text", "row"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, row = np.array(batch.column(0).to_pylist(), object), 0
            for block in profiles(batch.column(1).to_pylist()):
                here = langs[row : row + len(block)]
                row += len(block)
                for lang in set(here):
                    sums[lang] = sums.get(lang, 0) + block[here == lang].sum(axis=0, dtype=float)
        for lang, total in sums.items():
            columns = [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "dimension", "total"])

    sums = known.drop("row").mapInArrow(bundle, "lang string, dimension int, total double").groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    languages = sorted(sizes)
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for r in sums.collect():
        prototypes[languages.index(r.lang), r.dimension] = r.total
    return LanguageModel(languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of ``lang``, the nearest language, and ``score``, its cosine (at least 0).

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Of equally near languages, the first in the alphabet wins.
    """
    spark = documents.sparkSession
    ship_package(spark)
    told = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names = np.array([*told.value.languages, UNDETERMINED], object)
        langs, scores = [], [np.zeros(0)]
        for block in profiles(texts.to_pylist()):
            cosines = np.zeros((len(block), len(names)), np.float32)
            cosines[:, :-1] = block @ told.value.prototypes.T
            cosines[:, -1] = np.where(block.any(axis=1), -2, 2)
            best = cosines.argmax(axis=1)
            langs += names[best].tolist()
            scores.append(np.where(names[best] == UNDETERMINED, 0, np.clip(cosines.max(axis=1), 0, 1)).astype(float))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return documents.withColumn(into, nearest(F.col(text_column).cast("string")))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with prototypes that leave out fold 0 of 5."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(documents.drop("lang"), train(documents.where(hash_fold(5) != 0)))
    return found.select(
        "doc_id", (hash_fold(5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
