"""Benchmark passages in documents, against a search of every run of words in plain Python."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, length=10):
    phrases = {}
    for name, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - length + 1)) if words else ():
            phrases.setdefault(tuple(words[k : k + length]), set()).add(name)
    found = []
    for text in texts:
        words, hit, names = words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in phrases:
                    hit |= set(range(k, k + size))
                    names |= phrases[tuple(words[k : k + size])]
        found.append((len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return found


@pytest.mark.parametrize("pass_bytes", [32 << 20, 500])
def test_hits_equal_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    draw = random.Random(5)
    letters = ["a", "B", "é", "d1", "zz"]

    def words(n):
        return " ".join(draw.choice(letters) for _ in range(n))

    items = [(k, words(draw.choice([3, 9, 10, 11, 14]))) for k in range(30)] + [(3, words(12)), (3, words(12)), (None, words(12)), (40, None), (41, ""), (42, "?!")]
    texts = [words(draw.randrange(80)) for _ in range(150)]
    texts += [f"Foreign words. {text}, ... and others\n" for _, text in items] * 2 + [None, "", "...", items[0][1] * 3, " ".join([items[4][1]] * 2000)]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, words string").repartition(3)
    found = contamination.find_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string"))
    for row, (count, hit, names) in zip(found.orderBy("doc_id").collect(), brute_force(texts, items), strict=True):
        made = row.contamination
        assert (made.words, made.hit_words, made.items) == (count, hit, names)
        assert sum(len(words_of(row.text[s.start : s.end])) for s in made.spans) == hit
    cut = found.select("text", "contamination.*", contamination.without_spans(F.col("text"), F.col("contamination.spans")).alias("rest"))
    for row in cut.where("text is not null").collect():
        assert len(row.rest) == len(row.text) - sum(s.end - s.start for s in row.spans)


def test_long_runs_are_cut_without_losing_phrases(monkeypatch):
    monkeypatch.setattr(contamination, "SHARD_WORDS", 64)
    words, rows = np.arange(1, 501), np.array([0, 200, 200, 500])
    shards = list(contamination._shards(words, rows, 10, 9))
    runs = [set(places[:-1].tolist()) for text, at in shards for places in np.split(at, np.flatnonzero(text == 0) + 1) if len(places)]
    for start in [*range(0, 191), *range(200, 491)]:
        assert any(set(range(start, start + 10)) <= run for run in runs)


def test_suffix_order_equals_sorting():
    draw = np.random.default_rng(1)
    for n, symbols in ((1, 1), (50, 2), (300, 3), (300, 40)):
        text = np.append(draw.integers(0, symbols, n - 1), 0)
        zero = np.where(text == 0, np.arange(n) - n, text)  # every 0 is a number of its own
        assert contamination.sort_suffixes(text).tolist() == sorted(range(n), key=lambda k: zero[k:].tolist())


def test_no_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = contamination.find_benchmark_text(documents, nothing).orderBy("doc_id").collect()
    assert [(r.contamination.words, r.contamination.hit_words, r.contamination.items) for r in found] == [(2, 0, []), (0, 0, [])]
    assert contamination.find_benchmark_text(documents.limit(0), nothing).count() == 0


def test_whole_documents(spark, odd_dir):
    documents, items = (spark.read.parquet(f"{odd_dir}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    wanted = brute_force([d.text for d in documents], [(i.item_id, i.text) for i in items])
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination.find_in_documents(spark, odd_dir).collect()}
    assert found == {d.doc_id: (count, hit, len(names), hit > 0) for d, (count, hit, names) in zip(documents, wanted)}
    assert any(r[3] for r in found.values())
