"""The exact neighbour search against brute force in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import neighbours as NB
from kestrel.operators import vector_packs as VP


def brute_force(points, k, distance):
    found = {}
    for i in range(len(points)):
        far = distance(points[i : i + 1], points)[0]
        far[i] = np.inf
        order = np.lexsort((np.arange(len(points)), far))[:k]
        found[i] = order.tolist()
    return found


@pytest.fixture(scope="module")
def points():
    """900 points, a third of them copies of one."""
    points = np.random.default_rng(3).normal(size=(900, 4)).round(2)
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "qid long, vec array<double>").repartition(4).persist()


@pytest.mark.parametrize("distance", [None])
def test_many_packs_find_what_brute_force_finds(table, points, monkeypatch, distance):
    monkeypatch.setattr(NB, "PACK_ROWS", 64)
    monkeypatch.setattr(VP, "PACK_ROWS", 64)
    monkeypatch.setattr(NB, "PARTITION_ROWS", 200)
    found = NB.knn(table, table.withColumnRenamed("qid", "rid"), 5, True, distance).toPandas().sort_values("rank")
    wanted = brute_force(points, 5, distance or NB.squared_euclidean)
    if distance is None:
        assert {q: own["rid"].tolist() for q, own in found.groupby("qid")} == wanted
    else:  # equal distances may round differently
        for q, own in found.groupby("qid"):
            far = distance(points[q : q + 1], points)[0]
            assert own["sq_distance"].to_numpy() == pytest.approx(far[wanted[q]], abs=1e-9)
        assert found.groupby("qid").size().eq(5).all() and found["qid"].nunique() == len(points)


def test_a_search_writes_little_more_than_its_result(table, monkeypatch):
    monkeypatch.setattr(NB, "PACK_ROWS", 64)
    monkeypatch.setattr(VP, "PACK_ROWS", 64)
    monkeypatch.setattr(NB, "PARTITION_ROWS", 100)
    counted = []

    def compare(*told):
        found = VP.compare_packs(*told).persist()
        counted.append(found.count())
        return found

    monkeypatch.setattr(NB, "compare_packs", compare)
    kept = NB.knn(table.where(F.col("qid") % 3 > 0), table.where(F.col("qid") % 3 > 0).withColumnRenamed("qid", "rid"), 5, True).count()
    assert kept == 3000 and counted[0] < 3 * kept


@pytest.mark.parametrize("distance", [None])
def test_pairs_are_not_shuffled_when_a_task_holds_all_references(table, points, monkeypatch, distance):
    monkeypatch.setattr(NB, "PACK_ROWS", 64)
    monkeypatch.setattr(VP, "PACK_ROWS", 64)
    found = NB.knn(table, table.withColumnRenamed("qid", "rid"), 5, True, distance)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.toPandas()
    assert rows.groupby("qid")["rank"].apply(list).map(lambda ranks: ranks == [1, 2, 3, 4, 5]).all()
    wanted = brute_force(points, 5, distance or NB.squared_euclidean)
    for q, own in rows.groupby("qid"):
        far = (distance or NB.squared_euclidean)(points[q : q + 1], points)[0]
        assert own["sq_distance"].to_numpy() == pytest.approx(far[wanted[q]], abs=1e-9)
        assert distance or own["rid"].tolist() == wanted[q]


def test_a_repeated_query_gets_k_neighbours(table):
    found = NB.knn(table.where("qid < 9").unionByName(table.where("qid < 3")), table.withColumnRenamed("qid", "rid"), 5, True)
    assert found.groupBy("qid").count().where("count = 5").count() == 9
