"""Batch ingestion of the raw news export.

The typed rows and the quarantined lines are written as tables under the shared work
folder, so that later jobs read the parsed articles instead of parsing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.schema import NEWS_FEATURES
from kestrel.session import work_path
from kestrel.sources.news_csv import GOOD_COLUMNS, N_FIELDS, NUMBER_PATTERN, NUMERIC, parse_news_csv
from kestrel.sources.tables import read_table


def load_news_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every export line; write the typed table and the quarantine; return the typed rows."""
    good, bad = parse_news_csv(read_table(spark, tables_dir, "news_csv_lines"))
    base = out_dir or work_path(spark, "news-csv")
    good.write.mode("overwrite").parquet(f"{base}/articles")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/articles")


def _num_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{NUMBER_PATTERN[1:-1]}') THEN TRY_CAST({x} AS DOUBLE) END"


def _field_sql(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


_NUM_OK = (
    "list_bool_and(list_transform(range(1, len(f) + 1), lambda i: i = list_position(names, 'url') OR "
    "coalesce(isfinite(" + _num_sql("f[i]") + "), false)))"
)

LOAD_NEWS_CSV_SQL = (
    "WITH h AS (SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no\n"
    "           FROM news_csv_lines WHERE trim(line) <> '' GROUP BY file_name),\n"
    "d AS (SELECT l.*, list_transform(string_split(l.line, ','), lambda x: trim(x)) AS f,\n"
    "             list_transform(string_split(h.header, ','), lambda x: lower(trim(x))) AS names\n"
    "      FROM news_csv_lines l JOIN h USING (file_name)\n"
    "      WHERE trim(l.line) <> '' AND l.line_no <> h.header_no AND trim(l.line) <> trim(h.header)),\n"
    "p AS (SELECT *, " + _num_sql(_field_sql("shares")) + " AS shares_num FROM d)\n"
    "SELECT line_id, file_name, " + _field_sql("url") + " AS url, shares_num::BIGINT AS shares, "
    + ", ".join(f"{_num_sql(_field_sql(c))} AS {c}" for c in GOOD_COLUMNS if c in NUMERIC)
    + ", line_no\nFROM p WHERE len(f) = " + str(N_FIELDS)
    + " AND coalesce(" + _field_sql("url") + ", '') <> '' AND " + _NUM_OK
    + " AND shares_num >= 0 AND shares_num = floor(shares_num)"
    + " AND " + " AND ".join(f"list_contains(names, '{c}')" for c in ["url", "shares", *NEWS_FEATURES, "timedelta"])
)
