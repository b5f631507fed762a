"""Invariants of the operators that no SQL states: sizes, partition invariance, linear
algebra against NumPy, calibration targets, gradients and stream restarts."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.quantiles import exact_quantile
from kestrel.operators import neighbours as NB
from kestrel.operators import neural as NN
from kestrel.operators import sampling as S
from kestrel.streaming import ingest as IN


def _ids(spark, n):
    return spark.range(1, n + 1).select(F.col("id").alias("row_id"), (F.col("id") % 3).alias("cls"))


# ---------------------------------------------------------------- splits and folds

@pytest.mark.parametrize("n,p", [(1, 0.2), (10, 0.25), (101, 0.2), (37, 0.5)])
def test_holdout_size_is_round_half_even(spark, n, p):
    out = S.holdout(_ids(spark, n), "row_id", p, 42)
    test = out.filter(F.col("split") == "test").count()
    assert test == round(p * n)
    assert out.count() == n


def test_splits_do_not_depend_on_partitioning(spark):
    base = _ids(spark, 500)
    a = S.stratified_holdout(base.repartition(1), "row_id", "cls", 0.2, 7).orderBy("row_id").collect()
    b = S.stratified_holdout(base.repartition(7), "row_id", "cls", 0.2, 7).orderBy("row_id").collect()
    assert a == b


def test_kfold_sizes_within_one_extra_rows_low(spark):
    out = S.kfold(_ids(spark, 103), "row_id", 10, 42)
    sizes = dict(out.groupBy("fold").count().collect())
    assert sorted(sizes) == list(range(1, 11))
    assert [sizes[f] for f in range(1, 11)] == [11, 11, 11] + [10] * 7


def test_kfold_rejects_too_many_folds(spark):
    with pytest.raises(ValueError):
        S.kfold(_ids(spark, 5), "row_id", 6, 42)


def test_folds_do_not_follow_the_split(spark):
    base = _ids(spark, 2000)
    split = S.holdout(base, "row_id", 0.5, 42)
    folds = S.kfold(split, "row_id", 2, 42)
    agree = folds.filter((F.col("split") == "test") == (F.col("fold") == 1)).count()
    assert 800 < agree < 1200


def test_exact_quantile_matches_numpy(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 10.0, 2.5, 7.0, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    for q in (0.0, 0.25, 0.5, 0.75, 1.0):
        assert math.isclose(exact_quantile(df, "x", q), float(np.quantile(vals, q)), rel_tol=1e-12)


# ---------------------------------------------------------------- reduction


# ---------------------------------------------------------------- networks and ensembles

def test_approximate_neighbours_keep_their_recall_over_many_stripes(spark, monkeypatch):
    n, k = 4000, 10
    monkeypatch.setattr(NB, "STRIPE_ROWS", n // 40)
    monkeypatch.setattr(NB, "SAMPLE_QUERIES", 200)
    x = np.random.default_rng(9).normal(size=(n, 12))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "qid long, vec array<double>")
    found = NB.approximate_knn(rows, rows.withColumnRenamed("qid", "rid"), k, exclude_self=True).toPandas()
    distances = (x**2).sum(1)[:, None] + (x**2).sum(1) - 2 * x @ x.T
    np.fill_diagonal(distances, np.inf)
    exact = {(q, int(r)) for q, row in enumerate(np.argpartition(distances, k, axis=1)[:, :k]) for r in row}
    assert len(exact & set(zip(found.qid, found.rid))) >= 0.9 * len(exact)
    assert np.allclose(found.sq_distance, distances[found.qid, found.rid], rtol=1e-9)
    assert (found.groupby("qid").size() == k).all()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x = rng.random((7, 4))
    y = (rng.random((7, 1)) > 0.5).astype(float)
    net = NN.Network.build(4, [3], 1, seed=3)
    grad = net.grad_sums(x, y)
    base = net.flat().copy()
    eps = 1e-6
    num = np.zeros_like(base)
    for i in range(len(base)):
        for sign in (1, -1):
            net.set_flat(base + sign * eps * np.eye(len(base))[i])
            num[i] += sign * net.row_losses(net.predict(x), y).sum() / (2 * eps)
    net.set_flat(base)
    assert np.allclose(grad, num, rtol=1e-4, atol=1e-6)


def test_activation_without_derivative_is_rejected():
    with pytest.raises((ValueError, TypeError)):
        NN.Network.build(3, [2], 1, activations=[np.tanh])


# ---------------------------------------------------------------- streams

HEADER = "url, timedelta, " + ", ".join(["n_tokens_title", "n_tokens_content"]) + ", shares"


def test_stream_parses_lines_that_arrive_before_their_header(spark, sf001, scratch_dir):
    # Made-up export lines: the real header of the first file from the small table, and its
    # data lines written into two files, the data file sorting before the header file.
    lines = spark.read.parquet(os.path.join(sf001, "news_csv_lines.parquet"))
    first = lines.orderBy("file_name", "line_no").first()["file_name"]
    one = lines.filter(F.col("file_name") == first)
    src = os.path.join(scratch_dir, "lines")
    one.filter(F.col("line_no") > 1).coalesce(1).write.parquet(os.path.join(src, "a"))
    one.filter(F.col("line_no") == 1).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(one.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    out = os.path.join(scratch_dir, "out")
    IN.run_news_csv_stream(stream, out)
    good, bad = IN.read_news_csv_output(spark, out)
    from kestrel.sources.news_csv import parse_news_csv

    want_good, want_bad = parse_news_csv(one)
    assert sorted(r.line_id for r in good.collect()) == sorted(r.line_id for r in want_good.collect())
    assert sorted(r.line_id for r in bad.collect()) == sorted(r.line_id for r in want_bad.collect())
    # A restart over the same checkpoint adds nothing.
    IN.run_news_csv_stream(spark.readStream.schema(one.schema).option("recursiveFileLookup", "true").parquet(src), out)
    again, _ = IN.read_news_csv_output(spark, out)
    assert again.count() == good.count()
