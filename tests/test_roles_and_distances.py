"""Column roles, ready distances and Gaussian classes, against small versions in plain Python and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.distances import nearest_by_distance
from kestrel.operators.gaussian import fit_gaussian_classes
from kestrel.plans import lab_prep, model_jobs
from kestrel.plans.news_setup import time_split
from kestrel.schema import FLOWER_FEATURES, SONAR_FEATURES
from kestrel.sources.lab import flowers_complete
from kestrel.sources.tables import read_table


def test_roles_keep_every_row_and_name_every_column(spark, odd_dir, scratch_dir):
    raw = read_table(spark, odd_dir, "sonar_returns")
    typed = lab_prep.coerce_roles_job(spark, odd_dir, scratch_dir)
    rows = raw.toPandas()
    targets = rows["label"].str.strip().str.upper()
    codes = {label: k + 1 for k, label in enumerate(sorted(targets.unique()))}
    wanted = {k: (t, codes[t], [None if np.isnan(x) else x for x in v]) for k, t, v in zip(rows["return_id"], targets, rows[SONAR_FEATURES].to_numpy())}
    assert {r["return_id"]: (r["target"], r["target_code"], r["features"]) for r in typed.collect()} == wanted
    told = {r["column"]: (r["type"], r["role"], r["kind"]) for r in spark.read.parquet(f"{scratch_dir}/roles").collect()}
    assert told == {"return_id": ("bigint", "key", "count"), "label": ("string", "target", "multiclass")} | {f: ("double", "feature", "continuous") for f in SONAR_FEATURES}
    assert typed.schema["features"].metadata["role"] == "feature"


def test_ready_distances_are_checked_and_ranked(spark):
    pairs = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 0.0, ("a", "d"): 0.1, ("b", "d"): 0.9, ("c", "d"): 0.9}
    both = [(*p, d) for p, d in pairs.items()] + [(b, a, d) for (a, b), d in pairs.items()]
    schema = "src string, dst string, distance double"
    found = nearest_by_distance(spark.createDataFrame([*both, ("a", "a", 0.0)], schema), 2).collect()
    assert sorted((r["src"], r["rank"], r["dst"]) for r in found) == [
        ("a", 1, "d"), ("a", 2, "b"), ("b", 1, "c"), ("b", 2, "a"), ("c", 1, "b"), ("c", 2, "a"), ("d", 1, "a"), ("d", 2, "b"),
    ]
    for wrong, message in (
        ([*both[:-1], (*both[-1][:2], 0.8)], "both ways"), (both[:-1], "both ways"),
        ([("a", "b", -1.0), ("b", "a", -1.0)], "negative"), ([("a", "b", None), ("b", "a", None)], "have none"),
    ):
        with pytest.raises(ValueError, match=message):
            nearest_by_distance(spark.createDataFrame(wrong, schema), 2)


def test_gaussian_classes_equal_numpy_on_flowers(spark, sf001):
    flowers = flowers_complete(spark, sf001).withColumn("features", F.array(*FLOWER_FEATURES, F.lit(1.0)))  # one constant feature
    model = fit_gaussian_classes(flowers, "species", ridge=0.01)
    table = flowers.select("flower_id", "species", "features").toPandas()
    x = np.stack(table["features"])
    wanted = []
    for species in sorted(table["species"].unique()):
        own = x[table["species"] == species]
        spread = np.cov(own.T, ddof=0) + 0.01 * np.eye(5)
        away = x - own.mean(axis=0)
        distance = (away @ np.linalg.inv(spread) * away).sum(axis=1)
        wanted.append(np.log(len(own) / len(x)) - 0.5 * (distance + np.linalg.slogdet(2 * np.pi * spread)[1]))
    scored = model.score(flowers, "flower_id").toPandas().set_index("flower_id").loc[table["flower_id"]]
    assert np.stack(scored["log_densities"]) == pytest.approx(np.stack(wanted, axis=1), abs=1e-6)
    assert (np.array(model.classes)[np.stack(wanted).argmax(axis=0)] == table["species"]).mean() > 0.8


def test_gaussian_odds_of_later_articles(spark, sf001):
    found = model_jobs.full_covariance_gaussian_job(spark, sf001)
    assert found.where("log_odds is null or predicted <> (log_odds >= 0)").count() == 0
    assert found.count() == time_split(spark, sf001).test.count()
