"""Fill-in-the-middle forms against plain Python, and back to the texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import infilling


def brute_force(key, text, plain_percent, spm_percent):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 100 - plain_percent:
        return len(tokens), "plain", None, None, text
    a, b = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    spm = draws[3] % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("plain_percent, spm_percent", [(10, 20), (0, 50), (100, 0)])
def test_forms_equal_plain_python_and_restore(spark, plain_percent, spm_percent):
    texts = [
        None, "", "a", " ", "é", "ab cd", "<P>", "x <M", "<", "S>", "<<S", "中文 and words 12\r\n\n", "🙂" * 50, "no marks <Q> here", "holds <S> a mark", "word " * 40_000,
    ]
    rows = [(None if k == 7 else k, texts[k % len(texts)], "x") for k in range(400)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = infilling.rearrange_texts(frame, plain_percent=plain_percent, spm_percent=spm_percent)
    back = infilling.restored_text(F.col("infilling.output"), F.col("infilling.form"))
    found = made.withColumn("back", back).collect()
    assert len(found) == 800
    for row in found:
        assert tuple(row.infilling) == brute_force(row.doc_id, row.text, plain_percent, spm_percent)
        assert row.back == (row.text or "")


def test_empty_tables_and_whole_documents(spark, odd_dir):
    assert infilling.rearrange_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = infilling.rearrange_documents(spark, odd_dir).collect()
    assert {r.doc_id for r in found} == set(texts)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        wanted = brute_force(r.doc_id, texts[r.doc_id], 10, 20)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == wanted[:4]
        assert r.output_sha256 == hashlib.sha256(wanted[4].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
