"""URL rules, exact top scores and archives on small made-up rows."""

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import bloom, top_scores, url_filter, warc
from kestrel.llm.storage import fresh_path


def test_url_rules_and_list(spark):
    rules = (url_filter.Rule("allow", "org"), url_filter.Rule("block", "a.org", "/x/"))
    urls = {
        "http://B.A.org/x/1?q": ("b.a.org", "/x/1", "a.org/x/", "block"), "http://a.org/y": ("a.org", "/y", "org/", "allow"),
        "https://www.Bad.com/p/?utm_source=x#top": ("www.bad.com", "/p/", None, "block"), "http://bad.com/q": ("bad.com", "/q", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://aorg": ("aorg", "", None, "allow"),
    }
    rows = [(k, u, "x") for k, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, listed string")
    listed = spark.createDataFrame([("http://bad.com/p",), ("https://bad.com/p/",), (None,)], "url string")
    found = [(r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in url_filter.judge_urls(pages, listed, rules).collect()]
    assert sorted(found, key=str) == sorted([(k, v) for k, v in enumerate(urls.values())] * 2, key=str)
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), listed, rules).count() == 0


def test_bloom_filter_holds_every_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    made = bloom.build_filter(keys, "hash")
    tested = spark.range(40_000).withColumn("hit", bloom.may_contain(keys, made, F.xxhash64("id")))
    hits = tested.where("hit").agg(F.count_if(F.col("id") < 20_000), F.count("*")).first()
    assert hits[0] == 20_000 and hits[1] < 23_000


def test_top_scores_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in draw.integers(-9, 10, (6000, 6))]
    vectors[100:2000] = [vectors[100]] * 1900  # many equal vectors
    table = list(enumerate(vectors))
    odd = [(7000, None), (7001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (7002, [float("nan")] * 6), (7003, [float("inf")] * 6), (None, [9.0] * 6)]
    frame = spark.createDataFrame(table + odd, "id long, vector array<double>").repartition(4)
    queries = frame.where("id % 100 = 0")
    found = {}
    for r in top_scores.top_inner_products(queries, frame, 7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    matrix = np.array(vectors)
    for q in range(0, 6000, 100):
        scores = matrix @ matrix[q]
        best = [k for k in np.lexsort((np.arange(6000), -scores))[:8] if k != q][:7]
        assert found[q] == [(k, scores[k]) for k in best]
    assert len(found) == 60
    few = frame.where("id < 3")
    assert top_scores.top_inner_products(few, few, 7).count() == 6
    assert top_scores.top_inner_products(few.limit(0), few.limit(0), 7).count() == 0


def test_archives_come_back_whole_from_small_splits(spark):
    # Made-up payloads that hold whole records and the line that begins a record.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(k, f"http://x/\n{k}" if k % 3 else None, ("é" * (k % 50) + inner * (k % 4) + "z" * (k * 37 % 900)) if k % 7 else None, k - 1 if k % 5 == 1 else None) for k in range(300)]
    path = fresh_path(spark, "archives")
    warc.write_warc(spark.createDataFrame(rows, "id long, uri string, payload string, refers_to long").coalesce(2), path)
    wanted = {str(k): (b"" if refers is not None else (p or "").encode(), None if refers is None else str(refers)) for k, _, p, refers in rows}
    for size in ("64m", "7k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            found = warc.read_warc(spark, path).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert len(found) == 300 and {r.id: (bytes(r.payload), r.refers_to) for r in found} == wanted


def test_repeated_payloads_become_revisits(spark, scratch_dir):
    # One page id stands for four payloads, and rows repeat.
    long, short, other = "x" * 1000, "y" * 999, "é" * 600
    rows = [(1, long), (5, long), (3, long), (5, long), (5, other), (5, short), (4, other), (2, short), (6, None), (5, None), (1, other)]
    spark.createDataFrame([(k, f"http://x/{k}", html) for k, html in rows], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = Counter((r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(spark, scratch_dir).collect())

    def record(page, html, refers_to=None):
        payload = (html or "").encode()
        return page, hashlib.sha1(payload).hexdigest(), len(payload), "revisit" if refers_to else "response", refers_to

    assert found == Counter(record(k, html, 5 if html in (long, other) and k != 5 else None) for k, html in rows)


def test_no_pages_make_no_records(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert warc.archive_pages(spark, scratch_dir).count() == 0
