"""The role and the kind of every column of a training table, kept in the columns' metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.strings import strip
from kestrel.operators.voting import small_table

KEY, TARGET, FEATURE, UNUSED = "key", "target", "feature", "unused"
CONTINUOUS, MULTICLASS, COUNT, TEXT = "continuous", "multiclass", "count", "text"


def coerce_roles(df: DataFrame, id_col: str, target: str, features: list[str]) -> DataFrame:
    """Split the target off as a class, and pack every feature, as a double, in the order given.

    Returns ``id_col``, ``target`` (without white space at its ends, in upper case), ``target_code`` (its place from 1
    among all targets in code point order) and ``features``. No row is dropped: a null target has no
    code, a null feature stays a null entry. Each column's metadata names its role and kind.
    """
    missing = {id_col, target, *features} - set(df.columns)
    if missing:
        raise ValueError(f"no columns {sorted(missing)}")
    named = df.withColumn("_target", F.upper(strip(F.col(target).cast("string"))))
    # One row per distinct target: the window orders classes, not rows.
    classes = named.where("_target is not null").select("_target").distinct()
    classes = classes.withColumn("target_code", F.row_number().over(Window.orderBy("_target")).cast("int"))
    coded = named.join(small_table(classes), "_target", "left")
    packed = F.array(*(F.col(name).cast("double") for name in features))
    typed = coded.select(id_col, F.col("_target").alias("target"), "target_code", packed.alias("features"))
    return (
        typed.withMetadata(id_col, {"role": KEY, "kind": COUNT})
        .withMetadata("target", {"role": TARGET, "kind": MULTICLASS, "from": [target]})
        .withMetadata("target_code", {"role": TARGET, "kind": MULTICLASS, "from": [target]})
        .withMetadata("features", {"role": FEATURE, "kind": CONTINUOUS, "from": list(features)})
    )


def describe_roles(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """One row for each column of the raw table: its type, the role and kind it got, and the typed column that holds it."""
    found = {}
    for field in typed.schema:
        for name in field.metadata.get("from", [field.name]):
            found.setdefault(name, (field.metadata["role"], field.metadata["kind"], field.name))
    rows = [(name, kind, *found.get(name, (UNUSED, None, None))) for name, kind in raw.dtypes]
    return raw.sparkSession.createDataFrame(rows, "column string, type string, role string, kind string, held_in string")
