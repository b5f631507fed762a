"""Jobs that validate and prepare the sonar and flower tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.ranking import seeded_hash_sql
from kestrel.operators import sampling as S
from kestrel.operators import scaling as SC
from kestrel.operators import stats as ST
from kestrel.operators.prepare import flag_label
from kestrel.operators.roles import coerce_roles, describe_roles
from kestrel.schema import FLOWER_FEATURES, SONAR_FEATURES
from kestrel.session import work_path
from kestrel.sources.lab import sonar_quarantine, sonar_valid
from kestrel.sources.tables import read_table


def flag_mine_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "sonar_returns")
    return raw.select("return_id", flag_label("label", "M").alias("is_mine"))


FLAG_MINE_LABEL_SQL = """
SELECT return_id, coalesce(upper(trim(label)) = 'M', false) AS is_mine FROM sonar_returns
"""


def unexpected_sonar_labels(spark: SparkSession, tables_dir: str) -> int:
    """Side check: how many labels are neither M nor R after trimming and upper-casing."""
    raw = read_table(spark, tables_dir, "sonar_returns")
    return raw.filter(~F.upper(F.trim(F.col("label"))).isin("M", "R")).count()


def load_sonar_returns_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated table and the quarantine, and return the validated table."""
    base = out_dir or work_path(spark, "sonar")
    sonar_valid(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/valid")
    sonar_quarantine(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/valid").select("return_id", "label", "is_mine", *SONAR_FEATURES)


_SONAR_VALID_WHERE = (
    " AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN 0 AND 1" for c in SONAR_FEATURES)
    + " AND upper(trim(label)) IN ('M', 'R')"
)

LOAD_SONAR_RETURNS_SQL = (
    "SELECT return_id, upper(trim(label)) AS label, upper(trim(label)) = 'M' AS is_mine, "
    + ", ".join(SONAR_FEATURES)
    + " FROM sonar_returns WHERE "
    + _SONAR_VALID_WHERE
)


def column_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.column_range(read_table(spark, tables_dir, "sonar_returns"), SONAR_FEATURES)


COLUMN_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (max({c}) - min({c}))::DOUBLE AS value_range FROM sonar_returns" for c in SONAR_FEATURES
)


def stratified_kfold_assign_job(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    raw = read_table(spark, tables_dir, "sonar_returns").select(
        "return_id", F.upper(F.trim(F.col("label"))).alias("label")
    )
    return S.kfold(raw, "return_id", k, seed, strata=["label"])


def scale_to_interval_job(spark: SparkSession, tables_dir: str, a: float = -1.0, b: float = 1.0) -> DataFrame:
    """Each measurement on [a, b] with all-row min and max, and mapped back to centimetres."""
    if not b > a:
        raise ValueError("the interval needs a < b")
    flowers = read_table(spark, tables_dir, "flowers")
    params = SC.params_dict(SC.minmax_fit(flowers, FLOWER_FEATURES))
    pieces = []
    for c in FLOWER_FEATURES:
        scaled = SC.minmax_expr(c, params[c], a, b)
        pieces.append(
            F.struct(
                F.lit(c).alias("measurement"),
                F.col(c).cast("double").alias("value"),
                scaled.alias("scaled"),
                SC.minmax_restore_expr(scaled, params[c], a, b).alias("restored"),
            )
        )
    return flowers.select("flower_id", F.explode(F.array(*pieces)).alias("_m")).select("flower_id", "_m.*")


SCALE_TO_INTERVAL_SQL = " UNION ALL ".join(
    f"""SELECT flower_id, '{c}' AS measurement, {c} AS value,
  CASE WHEN mx = mn THEN (CASE WHEN {c} IS NOT NULL THEN -1.0 END) ELSE -1 + ({c} - mn) * 2 / (mx - mn) END AS scaled,
  CASE WHEN mx = mn THEN (CASE WHEN {c} IS NOT NULL THEN mn END) ELSE mn + (-1 + ({c} - mn) * 2 / (mx - mn) + 1) * (mx - mn) / 2 END AS restored
FROM flowers, (SELECT min({c}) AS mn, max({c}) AS mx FROM flowers)"""
    for c in FLOWER_FEATURES
)


STRATIFIED_KFOLD_ASSIGN_SQL = (
    "SELECT return_id, label, ((row_number() OVER (PARTITION BY label ORDER BY h, return_id) - 1) % 10 + 1)::INT AS fold "
    "FROM (SELECT return_id, upper(trim(label)) AS label, "
    + seeded_hash_sql("return_id", 42, ":kfold")
    + " AS h FROM sonar_returns)"
)


def coerce_roles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A typed training table of all sonar returns; the role and kind of every raw column are written beside it."""
    raw = read_table(spark, tables_dir, "sonar_returns")
    typed = coerce_roles(raw, "return_id", "label", SONAR_FEATURES)
    describe_roles(raw, typed).write.parquet(f"{out_dir or work_path(spark, 'roles')}/roles")
    return typed
