"""Structured Streaming ingestion: export lines into typed articles, and article scaling.

Both streams run to completion with ``trigger(availableNow=True)`` and keep their progress
in a checkpoint folder, so a stopped job restarts where it left off.

Export lines are keyed by file. A data line can arrive before its file's header, so a
stateful step (``applyInPandasWithState``) keeps per file only the header, once seen,
and the lines still waiting for it; every other line passes straight through. Parsing
is the same column expressions as the batch loader, applied after that step. Each
micro-batch is written under its own batch id, replacing whatever an interrupted run
left there, so a replayed batch never doubles rows.

Articles are deduplicated on article_id with one state entry per article and no watermark:
files may arrive in any order, so neither an original nor a copy is ever too late. Large
streams should use the RocksDB state store provider. Scaling uses a parameter table fitted
before the stream starts and only read afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.operators import scaling as SC
from kestrel.schema import NEWS_FEATURES
from kestrel.session import ship_package
from kestrel.sources.news_csv import GOOD_COLUMNS, QUARANTINE_COLUMNS, header_columns, parse_with_header, split_parsed

LINE_SCHEMA = "line_id long, file_name string, line_no int, line string"
HEADED_SCHEMA = "line_id long, file_name string, line_no int, line string, header_no int, header string"
HEADER_STATE = "header_no int, header string, wait_ids array<long>, wait_nos array<int>, wait_lines array<string>"


def looks_like_header(line: pd.Series) -> pd.Series:
    """A header line names its first column url (after trimming, any case)."""
    return line.str.split(",", n=1).str[0].str.strip().str.lower() == "url"


def attach_headers(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Per file: remember the lowest-numbered header line; hold data lines until it is known.

    Arrow chunks are handled one at a time, so a large file never sits in memory whole;
    only lines that came before their header are kept, in the group state.
    """
    (file_name,) = key
    if state.exists:
        header_no, header, w_ids, w_nos, w_lines = state.get
        waiting = pd.DataFrame(
            {"line_id": list(w_ids or []), "file_name": file_name, "line_no": list(w_nos or []), "line": list(w_lines or [])}
        )
    else:
        header_no, header = None, None
        waiting = pd.DataFrame(columns=["line_id", "file_name", "line_no", "line"])
    for chunk in batches:
        if chunk.empty:
            continue
        chunk = chunk[["line_id", "file_name", "line_no", "line"]]
        heads = chunk[looks_like_header(chunk["line"].fillna(""))]
        if not heads.empty:
            first = heads.sort_values("line_no").iloc[0]
            if header_no is None or int(first["line_no"]) < int(header_no):
                header_no, header = int(first["line_no"]), str(first["line"])
        if header_no is None:
            waiting = pd.concat([waiting, chunk], ignore_index=True)
            continue
        ready = pd.concat([waiting, chunk], ignore_index=True) if len(waiting) else chunk
        waiting = waiting.iloc[0:0]
        yield ready.assign(header_no=header_no, header=header).astype({"line_id": "int64", "line_no": "int32", "header_no": "int32"})
    state.update(
        (header_no, header, waiting["line_id"].astype("int64").tolist(), waiting["line_no"].astype("int32").tolist(),
         waiting["line"].tolist())
    )


def stream_source(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = 1 << 29) -> DataFrame:
    """A table of the folder read as a stream of its files.

    A micro-batch takes as many files as fit into ``batch_bytes``, and one at least. Each batch costs a task
    for every partition of the state, so batches follow the amount of data and not the number of files.
    """
    folder = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # A stream takes a path without a pattern for a folder; this one fits a single file as well.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{folder}/{name}.{{parquet}}")


def with_header_values(lines: DataFrame) -> DataFrame:
    """Add what parsing needs to know of each line's ``header``, worked out once for each distinct one."""
    headers = lines.select("header").distinct()
    return lines.join(F.broadcast(headers.select("header", *header_columns(F.col("header")))), "header")


def run_news_csv_stream(lines: DataFrame, out_dir: str) -> None:
    """Parse a stream of export lines into ``out_dir``/articles and ``out_dir``/quarantine."""
    spark = lines.sparkSession
    ship_package(spark)
    headed = lines.select("line_id", "file_name", "line_no", "line").groupBy("file_name").applyInPandasWithState(
        attach_headers, HEADED_SCHEMA, HEADER_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both are stored: headers and parsing read the lines, and two tables are written from what is parsed.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = parse_with_header(with_header_values(batch)).select("_kind", "reason", *GOOD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split_parsed(parsed)
            good.write.mode("overwrite").parquet(f"{out_dir}/articles/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()
            batch.unpersist()

    q = (
        headed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_news_csv_output(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    good = spark.read.parquet(f"{out_dir}/articles").select(*GOOD_COLUMNS)
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(*QUARANTINE_COLUMNS)
    return good, bad


# ---------------------------------------------------------------- articles

SCALED_COLUMNS = [
    "article_id", "published_at", "n_tokens_content", "kw_avg_avg", "lda_01", "num_imgs",
    *[c for c in NEWS_FEATURES if c not in ("n_tokens_content", "kw_avg_avg", "lda_01", "num_imgs")],
]


def run_article_scaling_stream(articles: DataFrame, params_path: str, out_dir: str) -> None:
    """Scale a stream of articles with a saved min-max table; copies add nothing."""
    spark = articles.sparkSession
    params = SC.params_dict(SC.load_params(spark, params_path))
    scaled = articles.dropDuplicates(["article_id"]).select(
        "article_id", "published_at", *[SC.minmax_expr(c, params[c]).alias(c) for c in NEWS_FEATURES]
    ).select(*SCALED_COLUMNS)
    q = (
        scaled.writeStream.format("parquet")
        .option("path", f"{out_dir}/scaled")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
