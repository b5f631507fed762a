"""A corpus for training language models: filter documents, remove copies, mask and pack.

``STAGES`` names the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of the tables. All but the last return the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import jaccard, language, packing, personal_data, toxicity
from kestrel.llm.storage import stored

# Texts that are less like any known language are noise, if they have letters enough to judge:
# the cosine of a short text is small in any language.
MIN_LANGUAGE_SCORE = 0.1
MIN_JUDGED_LETTERS = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labels finds toxic; empty texts stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    whole = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = toxicity.score_texts(docs, toxicity.train(whole, labels), into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_SCORE).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and long ones unlike every language of the documents.

    If no document names its language, all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, into="_language")
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    fits = (F.col("_language.score") >= MIN_LANGUAGE_SCORE) | (letters < MIN_JUDGED_LETTERS)
    known = (F.col("_language.lang") != language.UNDETERMINED) & fits
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of documents that share 80 of 100 five-word shingles.

    Rows are told apart by their place, so repeated or missing ids lose no text.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = jaccard.similar_groups(rows, id_column="_row")
    others = stored(groups.where("_row <> component_id").select("_row"), "copies")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs, into="_spans"), spans_column="_spans")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
