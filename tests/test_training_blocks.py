"""Network training over blocks of rows, and affinities that are computed once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.operators import neural as NN
from kestrel.operators.classifiers import fit_persisted
from kestrel.plans.news_setup import time_split
from kestrel.plans.selection_jobs import cv_rows


def test_rows_are_put_together_once_as_matrices():
    x = np.random.default_rng(1).normal(size=(5000, 3))
    columns = [pa.array(x.tolist()), pa.array([[1.0]] * 5000), pa.array([[NN.TRAIN, NN.TEST]] * 5000)]
    blocks = [b.to_pylist()[0] for b in NN._as_blocks([pa.RecordBatch.from_arrays(columns, ["features", "target", "roles"])])]
    assert [b["size"] for b in blocks] == [2048, 2048, 904]
    assert np.array_equal(np.concatenate([np.frombuffer(b["features"]).reshape(b["size"], -1) for b in blocks]), x)
    assert np.frombuffer(blocks[0]["roles"], np.int8)[:4].tolist() == [1, 3, 1, 3]


def test_training_takes_the_steps_of_one_machine(spark):
    draw = np.random.default_rng(5)
    x, y = draw.normal(size=(300, 4)), draw.integers(0, 2, (300, 1)).astype(float)
    role = np.arange(300) % 3 + 1
    rows = [([float(v) for v in a], [float(b[0])], [int(r)]) for a, b, r in zip(x, y, role)]
    net = NN.Network.build(4, [5], 1, seed=3)
    found = NN.train_replicas(spark.createDataFrame(rows, "features array<double>, target array<double>, roles array<int>"), [net], lr=0.1, max_epochs=4, optimiser_name="gd")
    train = role == NN.TRAIN
    for epoch in range(4):
        assert found.history[0][epoch][1] == pytest.approx(net.row_losses(net.predict(x[train]), y[train]).mean())
        net.set_flat(net.flat() - 0.1 * net.grad_sums(x[train], y[train]) / train.sum())
    assert found.best[0].flat() == pytest.approx(net.flat())


def test_sums_of_many_partitions_are_added_by_tasks(spark):
    length, parts = NN.PASS_VALUES // 16, 20
    partials = spark.sparkContext.range(parts, numSlices=parts).map(lambda k: (0, np.full(length, float(k))))
    assert np.array_equal(NN._sum_slices(partials, length), np.full(length, parts * (parts - 1) / 2))


@pytest.mark.parametrize("name", list(NN.ACTIVATIONS))
def test_slopes_follow_from_outputs(name):
    kind, pre = NN.Activation.of(name), np.linspace(-40, 40, 801)
    assert np.array_equal(kind.slope(pre, kind.fn(pre)), kind.grad(pre))


def test_threshold_scaler_and_rows_read_stored_articles(spark, sf001):
    split = time_split(spark, sf001)
    assert all("InMemoryTableScan" in rows._jdf.queryExecution().executedPlan().toString() for rows in (split.train, split.test))


def test_a_fit_takes_several_partitions_of_a_large_table_in_a_task(spark):
    class CountsPartitions:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    rows = spark.range(0, 400, 1, 200).select((F.col("id") % 2 == 0).alias("label"), F.col("id").alias("vec"))
    assert fit_persisted(CountsPartitions(), rows, gathered=True) == (max(25, spark.sparkContext.defaultParallelism), 400)


def test_features_are_not_stored_again_as_vectors(spark, sf001):
    rows = cv_rows(spark, sf001)
    assert rows.columns == ["id", "label", "features", "fold", "vec"]
    stored = next(line for line in rows._jdf.queryExecution().withCachedData().toString().splitlines() if "InMemoryRelation [" in line)
    assert "features" in stored and "vec" not in stored
    assert rows.where(F.size("features") == 58).select("id").distinct().count() == rows.count() > 0


def test_training_rows_of_a_network_follow_each_other():
    x = np.random.default_rng(4).normal(size=(400, 3))
    roles = np.arange(400) % 4  # none, train, validation and test in turn
    columns = [pa.array(x.tolist()), pa.array(x[:, :1].tolist()), pa.array([[int(r)] for r in roles])]
    block = next(NN._as_blocks([pa.RecordBatch.from_arrays(columns, ["features", "target", "roles"])])).to_pylist()[0]
    features, target, told = NN._matrices(block)
    assert NN._rows_of(told[:, 0] == NN.TRAIN) == slice(100, 200)
    assert np.array_equal(features[100:200], x[roles == NN.TRAIN]) and np.array_equal(target[:, 0], features[:, 0])
    assert np.array_equal(NN._rows_of(roles == NN.TRAIN), roles == NN.TRAIN)
