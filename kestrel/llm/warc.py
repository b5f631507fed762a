"""Write WARC archives and read them back in splits, whatever the payloads contain.

A payload may hold the very line that begins a record. So each task only lists candidates: the
places in its split where that line stands, each with the place where the next record would
begin by its own Content-Length. Starting from the beginning of the file, pointer jumping over
these keeps the records that are reached, and with them the place where each split's first
record begins. The second pass follows the chain from there and rejects everything else.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import fresh_path, stored
from kestrel.session import ship_package

MAGIC = b"WARC/1.0\r\n"
_ID_START, _ID_END = "<urn:record:", ">"


def write_warc(records: DataFrame, path: str) -> None:
    """Write archives, one record per row, to a new folder.

    Columns: ``id``, ``uri``, ``payload`` (string) and ``refers_to``. With ``refers_to`` a row becomes a
    revisit of that record, without a body; others become responses. Nulls leave their header
    out, a null payload is empty. Line ends in ids and URIs become spaces.
    """

    def header(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def reference(column: str) -> F.Column:
        return F.concat(F.lit(_ID_START), F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " "), F.lit(_ID_END))

    revisit = F.col("refers_to").isNotNull()
    payload = F.coalesce("payload", F.lit(""))
    body = F.when(revisit, "").otherwise(payload)
    text = F.concat(
        F.lit(MAGIC.decode()),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", reference("id")),
        header("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]+", " ")),
        header("WARC-Refers-To", reference("refers_to")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload.cast("binary")))),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _headers(chunk: bytes) -> tuple[dict[str, str], int, int] | None:
    """Headers, where the payload begins in what follows the magic, and its length; None if there are none."""
    end = chunk.find(b"\r\n\r\n")
    if end < 0:
        return None
    told = {}
    for line in chunk[:end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        told[name.strip().lower()] = value.strip()
    length = told.get("content-length", "")
    return (told, end + 4, int(length)) if length.isascii() and length.isdigit() else None


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between magics, in order within each split of a file."""
    lines = spark.read.option("lineSep", MAGIC.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("chunk"))


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, bytes]]:
    """Each chunk with its split and its place after the split's first chunk."""
    current, at = None, 0
    for batch in batches:
        for file, split, chunk in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            if (file, split) != current:
                current, at = (file, split), 0
            chunk = chunk.as_py()
            yield current, at, chunk
            at += len(chunk) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, where magics stand, where their next records would begin, and the split's length."""
    names = ["file", "split", "length", "starts", "nexts"]

    def told(split, length, starts, nexts):
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*split, length)] + [pa.array([x], pa.list_(pa.int64())) for x in (starts, nexts)], names)

    current, length, starts, nexts = None, 0, [], []
    for split, at, chunk in _by_split(batches):
        if split != current:
            if current:
                yield told(current, length, starts, nexts)
            current, starts, nexts = split, [], []
        length = at + len(chunk) + len(MAGIC)
        if found := _headers(chunk):
            starts.append(at)
            nexts.append(at + found[1] + found[2] + 4 + len(MAGIC))
    if current:
        yield told(current, length, starts, nexts)


def _leaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the chain from every candidate to the end of its split: where it leaves, and its last record."""
    for batch in batches:
        for file, base, length, starts, nexts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            leap: dict[int, tuple[int, int]] = {}
            for start, following in zip(reversed(starts), reversed(nexts), strict=True):
                # A next record within the split that is no candidate ends the chain there.
                leap[start] = leap.get(following, (following, start))
            columns = [[file] * len(leap), [base + s for s in leap], [base + leaves for leaves, _ in leap.values()], [base + last for _, last in leap.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["file", "start", "leaves", "last"])


def first_records(candidates: DataFrame) -> dict[str, list[tuple[int, int, int]]]:
    """By file, where a chain from the file's start enters splits: the place, where it leaves, its last record there.

    There is one entry for each split at most, as in the listing of the files' splits.
    """
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = candidates.withColumn("base", F.coalesce(F.sum("length").over(before), F.lit(0)))
    leaps = stored(placed.select("file", "base", "length", "starts", "nexts").mapInArrow(_leaps, "file string, start long, leaves long, last long"), "leaps")
    splits = candidates.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    # The first magic follows an empty chunk.
    reached = leaps.where(F.col("start") == len(MAGIC)).select("file", "start")
    jumps = leaps.select("file", "start", F.col("leaves").alias("to"))
    for _ in range(max(0, splits - 1).bit_length()):
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        reached = stored(reached.union(further).distinct(), "reached")
        onward = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("start2"))
        jumps = stored(jumps.join(onward, ["file", "to"]).select("file", "start", F.col("start2").alias("to")), "jumps")
    entries: dict[str, list[tuple[int, int, int]]] = {}
    for row in leaps.join(reached, ["file", "start"], "left_semi").toLocalIterator():
        entries.setdefault(row.file, []).append((row.start, row.leaves, row.last))
    return {file: sorted(found) for file, found in entries.items()}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives: ``file``, ``offset``, ``type``, ``id``, ``uri``, ``refers_to``, ``digest``, ``payload``.

    ``payload`` is binary. Ids lose the brackets that ``write_warc`` gives them. A file is read up to
    where its chain of records breaks off; a record that the file's end cuts short has what is left.
    """
    ship_package(spark)
    chunks = _chunks(spark, path)
    candidates = stored(chunks.mapInArrow(_candidates, "file string, split long, length long, starts array<long>, nexts array<long>"), "candidates")
    bases: dict[tuple[str, int], int] = {}
    at: dict[str, int] = {}
    for row in candidates.select("file", "split", "length").orderBy("file", "split").toLocalIterator():
        bases[row.file, row.split] = at.get(row.file, 0)
        at[row.file] = bases[row.file, row.split] + row.length
    told = spark.sparkContext.broadcast((bases, first_records(candidates)))
    headers = ["type", "id", "uri", "refers_to", "digest"]
    names = ["file", "offset", *headers, "place", "payload", "whole"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records, and the parts of those that hold magics or cross into another split."""
        bases, entries = told.value
        current, rows, size = None, [], 0
        for split, at, chunk in _by_split(batches):
            file = split[0]
            if split != current:
                current, base, chain = split, bases[split], entries.get(file, [])
                k = bisect_right(chain, (base, -1, -1))
                following = chain[k][0] if k < len(chain) else -1
                owner, end = (chain[k - 1][2], chain[k - 1][1]) if k else (None, -1)
            place = base + at
            if place == following and (found := _headers(chunk)):
                told_headers, start, length = found
                owner, end = place, place + start + length + 4 + len(MAGIC)
                following = end
                ids = [told_headers.get(h, "").removeprefix(_ID_START).removesuffix(_ID_END) or None for h in ("warc-record-id", "warc-refers-to")]
                own = [told_headers.get("warc-type"), ids[0], told_headers.get("warc-target-uri"), ids[1], told_headers.get("warc-payload-digest")]
                body = chunk[start : start + length]
                rows.append([file, owner - len(MAGIC), *own, place, body, len(body) == length])
            elif owner is not None and place < end:
                # Inside a payload: the magic before this chunk belongs to it too.
                body = (MAGIC + chunk)[: end - 4 - len(MAGIC) - (place - len(MAGIC))]
                rows.append([file, owner - len(MAGIC), *[None] * 5, place, body, False])
            else:
                continue
            size += len(rows[-1][8])
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.bool_()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    found = chunks.mapInArrow(parts, "file string, offset long, type string, id string, uri string, refers_to string, digest string, place long, payload binary, whole boolean")
    columns = ["file", "offset", *headers, "payload"]
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("place", "payload"))), lambda x: x["payload"])
    joined = F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b))
    mended = found.where("not whole").groupBy("file", "offset").agg(*[F.max(h).alias(h) for h in headers], joined.alias("payload"))
    return found.where("whole").select(columns).union(mended.select(columns))


def revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload, of ``least_bytes`` or more, a page with a larger id repeats.

    ``pages`` has ``page_id`` and the payload's ``digest`` and ``size``. Rows that repeat the largest id are no revisits.
    """
    digests = stored(pages.where(F.col("size") >= least_bytes).select("page_id", "digest"), "digests")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, then read the archives and describe each record.

    Pages that repeat an id are told apart by the digests of their payloads.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        "page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size")
    )
    records = pages.join(stored(revisits(pages), "revisits"), ["page_id", "digest"], "left")
    path = fresh_path(spark, "warc")
    write_warc(records.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"), "refers_to"), path)

    read = read_warc(spark, path).select(
        F.col("id").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "digest",
    )
    read = stored(read, "records")
    responses, again = read.where("record_type = 'response'"), read.where("record_type = 'revisit'")
    originals = responses.select(F.col("page_id").alias("refers_to"), F.concat(F.lit("sha1:"), "payload_digest").alias("digest"), F.col("payload_bytes").alias("bytes"))
    found = again.join(originals.distinct(), ["refers_to", "digest"]).select("page_id", "bytes", F.substring("digest", 6, 40), "record_type", "refers_to")
    return responses.drop("digest").union(found)
