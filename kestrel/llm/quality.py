"""Quality rules for texts: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.expressions import let, total

_BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "das dem den der des die ein eine ist mit nicht und von zu "
    "au de des du elle en est et la le les ou par pour que qui un une "
    "como con del el las lo los para por se su una y"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure, and the least and greatest value that a good text has."""

    measure: str
    least: float | None = None
    most: float | None = None


# Judged from 20 words on; shares are of words or lines.
THRESHOLDS = (
    Threshold("mean_word_length", least=2, most=15),
    Threshold("symbol_share", most=0.1),
    Threshold("stop_word_share", least=0.03),
    Threshold("duplicate_line_share", most=0.3),
)


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in windows whose hash comes twice or more; ``hashes`` has one for each window."""

    def covered(ordered: Column) -> Column:
        def again(k: Column) -> Column:
            own = F.get(ordered, k)["hash"]
            return F.coalesce(own == F.get(ordered, k - 1)["hash"], F.lit(False)) | F.coalesce(own == F.get(ordered, k + 1)["hash"], F.lit(False))

        places = F.transform(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), again), lambda k: F.get(ordered, k)["place"])
        return let(
            F.sort_array(places),
            lambda at: total(F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))).cast("long"))),
        )

    ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, covered)).otherwise(F.lit(0).cast("long"))


def measure(texts: DataFrame, text_column: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts over the whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_stop_words``, ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in runs of
    eight words that the text holds more than once).
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    def window_hashes(words: Column) -> Column:
        return F.when(
            F.size(words) > WINDOW,
            let(
                F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda k: F.xxhash64(*[F.get(h, k + j) for j in range(WINDOW)])),
            ),
        ).otherwise(F.array().cast("array<long>"))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            let(window_hashes(words), _repeated_words).alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(text, _BLANK, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return texts.withColumn(into, let(words, lambda w: let(lines, lambda n: counts(w, n))))


def verdict(measures: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Whether a text keeps to all thresholds. A text without words keeps to none."""
    words, lines = measures["n_words"], measures["n_lines"]
    values = {
        "n_words": words,
        "mean_word_length": measures["word_chars"] / words,
        "symbol_share": measures["n_symbols"] / words,
        "stop_word_share": measures["n_stop_words"] / words,
        "repeated_word_share": measures["n_repeat_words"] / words,
        "duplicate_line_share": measures["n_dup_lines"] / lines,
    }
    tests = [values[t.measure] >= t.least for t in thresholds if t.least is not None]
    tests += [values[t.measure] <= t.most for t in thresholds if t.most is not None]
    return F.when(words > 0, reduce(lambda a, b: a & b, tests, F.lit(True))).otherwise(False)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and keep those that have 20 words, few repeats and no other fault."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return measure(documents).select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & verdict(m)).alias("kept"),
    )
