"""Parse the raw comma-separated news export into typed article rows, with quarantine.

Lines arrive as rows ``(line_id, file_name, line_no, line)``. The first non-blank line of a
file is its header; names are trimmed and lower-cased, so `` LDA_00`` is ``lda_00``.
Values are found by header name, not position, so files with reordered columns parse
the same. A data line is good when it has exactly 61 fields, a non-empty url, every other
field a finite number and shares a non-negative integer. Blank lines and later copies of
the header are skipped; every other line goes to quarantine with a reason.

Everything is column expressions: the header table has one row per file and is joined
on the file name, and parsing is a projection, so any number of files and lines spread
over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.strings import strip
from kestrel.schema import NEWS_FEATURES

N_FIELDS = 61
NUMERIC = ["timedelta", *NEWS_FEATURES]
# A plain decimal number, optionally signed and with an exponent; nothing else parses.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

GOOD_COLUMNS = [
    "line_id", "file_name", "url", "shares", "timedelta", "n_tokens_content",
    *[c for c in NEWS_FEATURES if c != "n_tokens_content"], "line_no",
]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason"]


def is_blank(line: Column) -> Column:
    return strip(line) == F.lit("")


def fields_of(line: Column) -> Column:
    """Comma-separated fields, each trimmed of white space."""
    return F.transform(F.split(line, ",", -1), lambda x: strip(x))


def header_names(header: Column) -> Column:
    return F.transform(fields_of(header), lambda x: F.lower(x))


REQUIRED = ["url", "shares", *NUMERIC]


def header_columns(header: Column) -> list[Column]:
    """Per-file values derived from the header: names, the url position (1-based, 0 if
    absent), whether every needed column is named, and the positions of the numeric ones."""
    names = header_names(header)
    return [
        names.alias("_names"),
        F.coalesce(F.array_position(names, F.lit("url")).cast("int"), F.lit(0)).alias("_url_pos"),
        F.coalesce(F.forall(F.array(*[F.lit(n) for n in REQUIRED]), lambda n: F.array_contains(names, n)), F.lit(False)).alias("_has_all"),
        F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in NUMERIC]).alias("_pos"),
    ]


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_no, header, per-file header values): the first non-blank line of each file."""
    nonblank = lines.filter(~is_blank(F.col("line")))
    first = nonblank.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("_h"))
    heads = first.select("file_name", F.col("_h.line_no").alias("header_no"), F.col("_h.line").alias("header"))
    return heads.select("*", *header_columns(F.col("header")))


def _number(x: Column) -> Column:
    return F.when(x.rlike(NUMBER_PATTERN), x.cast("double"))


def parse_with_header(lines: DataFrame) -> DataFrame:
    """Classify and parse lines that carry their file's header and per-file header values.

    Adds ``_kind`` ('skip', 'good' or 'bad'), ``reason`` and the typed columns. Lambda
    bodies refer only to their own arguments and per-file columns, never to the split
    line, so pushing a filter on ``_kind`` down cannot make the line be split per field.
    """
    f = fields_of(F.col("line"))
    url = F.when(F.col("_url_pos") > 0, F.try_element_at(f, F.col("_url_pos")))
    shares_pos = F.array_position(F.col("_names"), F.lit("shares")).cast("int")
    shares_num = _number(F.when(shares_pos > 0, F.try_element_at(f, shares_pos)))
    others = F.filter(f, lambda x, i: (i + 1) != F.col("_url_pos"))
    numeric_ok = F.forall(others, lambda x: F.coalesce(_number(x).between(-1.7976931348623157e308, 1.7976931348623157e308), F.lit(False)))
    skip = is_blank(F.col("line")) | F.coalesce(
        (F.col("line_no") == F.col("header_no")) | (strip(F.col("line")) == strip(F.col("header"))), F.lit(False)
    )
    reason = (
        F.when(~F.col("_has_all"), F.lit("header lacks a column"))
        .when(F.size(f) != N_FIELDS, F.lit("wrong number of fields"))
        .when(F.coalesce(url, F.lit("")) == F.lit(""), F.lit("empty url"))
        .when(~numeric_ok, F.lit("field is not a finite number"))
        .when(~((shares_num >= 0) & (shares_num == F.floor(shares_num))), F.lit("shares is not a non-negative integer"))
    )
    staged = lines.withColumn("_f", f)
    classified = staged.select(
        "*",
        F.when(skip, F.lit("skip")).when(reason.isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("_kind"),
        reason.alias("reason"),
        url.alias("url"),
        shares_num.cast("bigint").alias("shares"),
    )
    return classified.select(
        "*",
        *[
            _number(F.when(F.col("_pos")[i] > 0, F.try_element_at(F.col("_f"), F.col("_pos")[i]))).alias(c)
            for i, c in enumerate(NUMERIC)
        ],
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each line's file header; lines of a file with no non-blank line get none."""
    return lines.join(file_headers(lines), "file_name", "left")


def parse_news_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(articles, quarantine) from export lines."""
    parsed = parse_with_header(with_headers(lines))
    return split_parsed(parsed)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = parsed.filter(F.col("_kind") == "good").select(*GOOD_COLUMNS)
    bad = parsed.filter(F.col("_kind") == "bad").select(*QUARANTINE_COLUMNS)
    return good, bad
