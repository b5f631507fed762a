"""Gaussian classes with full covariance matrices.

One pass gives each class its number of rows, sums and cross products; only these d x d numbers
reach the driver. A ridge on the diagonal keeps the matrices regular when features depend on each
other. Rows are scored in Arrow batches with the Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package


@dataclass
class GaussianClasses:
    """Classes in sorted order, with the logarithm of each share, the mean and the covariance."""

    classes: list
    log_priors: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_densities(self, rows: np.ndarray) -> np.ndarray:
        """ln(prior x density) of each row in each class, as columns."""
        found = []
        for prior, mean, covariance in zip(self.log_priors, self.means, self.covariances):
            factor = np.linalg.cholesky(covariance)
            distance = np.linalg.solve(factor, (rows - mean).T)
            found.append(prior - np.log(np.diag(factor)).sum() - 0.5 * ((distance**2).sum(axis=0) + len(mean) * np.log(2 * np.pi)))
        return np.stack(found, axis=1)

    def score(self, df: DataFrame, id_col: str, features: str = "features") -> DataFrame:
        """``id_col`` and ``log_densities``, one entry for each class."""
        spark = df.sparkSession
        ship_package(spark)
        told = spark.sparkContext.broadcast(self)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                if len(part):
                    yield pd.DataFrame({id_col: part[id_col], "log_densities": list(told.value.log_densities(np.stack(part[features])))})

        kind = dict(df.dtypes)[id_col]
        return df.select(id_col, features).mapInPandas(run, f"`{id_col}` {kind}, log_densities array<double>")


def fit_gaussian_classes(df: DataFrame, label: str, features: str = "features", ridge: float = 0.01) -> GaussianClasses:
    """Fit one Gaussian per label; ``ridge`` is added to each variance.

    Features should be centred, or nearly: the cross products are taken about zero. Rows with a
    null label or null features take no part; no row at all is an error.
    """
    ship_package(df.sparkSession)
    kind = dict(df.dtypes)[label]

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for part in batches:
            for name, rows in part.groupby(label):
                x = np.stack(rows[features])
                x = np.column_stack((np.ones(len(x)), x))
                sums[name] = sums.get(name, 0) + x.T @ x
        yield pd.DataFrame({label: list(sums), "moments": [total.ravel() for total in sums.values()]})

    rows = df.where(F.col(label).isNotNull() & F.col(features).isNotNull()).select(label, features)
    partial = rows.mapInPandas(moments, f"`{label}` {kind}, moments array<double>").select(label, array_to_vector("moments").alias("moments"))
    found = partial.groupBy(label).agg(vector_to_array(Summarizer.sum(F.col("moments"))).alias("moments")).collect()
    if not found:
        raise ValueError("no rows to fit")
    found.sort(key=lambda row: row[label])
    totals = [np.array(row["moments"]) for row in found]
    totals = [total.reshape(int(len(total) ** 0.5), -1) for total in totals]
    counts = np.array([total[0, 0] for total in totals])
    means = np.stack([total[0, 1:] / total[0, 0] for total in totals])
    spread = [t[1:, 1:] / t[0, 0] - np.outer(m, m) + ridge * np.eye(len(m)) for t, m in zip(totals, means)]
    return GaussianClasses([row[label] for row in found], np.log(counts / counts.sum()), means, np.stack(spread))
