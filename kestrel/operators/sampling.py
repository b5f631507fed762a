"""Exact, repeatable splits and folds.

Every split is "shuffle, then cut by position": rows are ranked in seeded pseudo-random
order (see :mod:`kestrel.functions.ranking`) and cut at exact sizes, so the counts are
exact at any scale and membership depends only on the seed and the id. Each purpose
salts the seed, so folds do not follow the test split made with the same seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ranking import seeded_rank


def _check_share(p: float, name: str) -> None:
    if not (0.0 <= p <= 1.0):
        raise ValueError(f"{name} must lie in [0, 1], got {p}")


def holdout(
    df: DataFrame, id_col: str, p_test: float = 0.2, seed: int = 42, split_col: str = "split"
) -> DataFrame:
    """Mark exactly round(P*N) rows (half to even) 'test', the rest 'train'."""
    _check_share(p_test, "p_test")
    ranked = seeded_rank(df, id_col, seed, salt=":holdout")
    cut = F.bround(F.lit(float(p_test)) * F.col("_stratum_n"), 0)
    return ranked.withColumn(
        split_col, F.when(F.col("_rank") <= cut, "test").otherwise("train")
    ).drop("_rank", "_stratum_n")


def holdout_three_way(
    df: DataFrame,
    id_col: str,
    p_val: float = 0.2,
    p_test: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Test first (round(Ptest*N)), then min(round(Pval*N), N - test) validation, rest train."""
    _check_share(p_val, "p_val")
    _check_share(p_test, "p_test")
    if p_val + p_test > 1.0 + 1e-12:
        raise ValueError("p_val + p_test must not exceed 1")
    ranked = seeded_rank(df, id_col, seed, salt=":holdout3")
    n = F.col("_stratum_n")
    t = F.bround(F.lit(float(p_test)) * n, 0)
    v = F.least(F.bround(F.lit(float(p_val)) * n, 0), n - t)
    return ranked.withColumn(
        split_col,
        F.when(F.col("_rank") <= t, "test")
        .when(F.col("_rank") <= t + v, "validation")
        .otherwise("train"),
    ).drop("_rank", "_stratum_n")


def stratified_holdout(
    df: DataFrame,
    id_col: str,
    class_col: str,
    p_test: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Mark round(p * n_c) rows of every class 'test' (half to even); any class count."""
    _check_share(p_test, "p_test")
    ranked = seeded_rank(df, id_col, seed, strata=[class_col], salt=":stratified")
    cut = F.bround(F.lit(float(p_test)) * F.col("_stratum_n"), 0)
    return ranked.withColumn(
        split_col, F.when(F.col("_rank") <= cut, "test").otherwise("train")
    ).drop("_rank", "_stratum_n")


def kfold(
    df: DataFrame, id_col: str, k: int = 10, seed: int = 42, fold_col: str = "fold",
    strata: list[str] | None = None,
) -> DataFrame:
    """Fold 1..k dealt round robin in seeded order: sizes within one, extra rows in low folds.

    With ``strata`` the deal restarts at fold 1 in every stratum, so each fold keeps the
    class mix.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = seeded_rank(df, id_col, seed, strata=strata, salt=":kfold")
    if not strata:
        n = ranked.select(F.max("_stratum_n")).first()[0] or 0
        if k > n:
            raise ValueError(f"k = {k} exceeds the {n} rows")
    return ranked.withColumn(fold_col, (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int")).drop(
        "_rank", "_stratum_n"
    )


def inner_validation(
    folded: DataFrame,
    id_col: str,
    fold_col: str = "fold",
    runs: int = 5,
    ratio: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Per fold f and run r: fold f is 'test'; of the other rows, v are 'validation'.

    v = min(round(ratio * N), n_train - 1) with N all rows, as the network cross-validation
    takes it. Every (fold, run) draws its own order in the same pass, by mixing both into
    the seeded hash. The output has folds x runs copies of the rows, one per training task.
    """
    _check_share(ratio, "ratio")
    sizes = {r[0]: r[1] for r in folded.groupBy(fold_col).count().collect()}
    n = sum(sizes.values())
    for f, size in sizes.items():
        if size <= 0 or n - size <= 0:
            raise ValueError(f"fold {f} leaves an empty train or test side")
    grid = F.array(
        *[
            F.struct(F.lit(f).cast("int").alias("_vf"), F.lit(r).cast("int").alias("_vr"))
            for f in sorted(sizes)
            for r in range(1, runs + 1)
        ]
    )
    expanded = folded.select(id_col, F.col(fold_col).alias("_own"), F.explode(grid).alias("_g")).select(
        id_col, "_own", F.col("_g._vf").alias(fold_col), F.col("_g._vr").alias("run")
    )
    train_side = expanded.filter(F.col("_own") != F.col(fold_col))
    ranked = seeded_rank(
        train_side, id_col, seed, strata=[fold_col, "run"], salt=":inner", hash_extra=[fold_col, "run"]
    )
    v = F.least(F.lit(float(round(ratio * n))), F.col("_stratum_n") - 1)
    roles = ranked.select(
        fold_col, "run", id_col, F.when(F.col("_rank") <= v, "validation").otherwise("train").alias("role")
    )
    tests = expanded.filter(F.col("_own") == F.col(fold_col)).select(
        fold_col, "run", id_col, F.lit("test").alias("role")
    )
    return roles.unionByName(tests)
