"""Class catalogues and label checks.

A catalogue is the small ordered table ``(class_index, label)``. It is derived with one
aggregate over the labels (lowest id per label), and only that per-label result is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_catalog(df: DataFrame, label: str, id_col: str, order: str = "first") -> DataFrame:
    """Distinct non-NULL labels with 1-based class_index in first-seen or byte order.

    First-seen means ordered by the lowest id carrying the label. Fewer than two classes
    is an error.
    """
    if order not in ("first", "sorted"):
        raise ValueError("order must be 'first' or 'sorted'")
    firsts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.min(id_col).alias("_first"))
    key = F.col("_first") if order == "first" else F.col(label)
    w = Window.orderBy(key, F.col(label))
    cat = firsts.select(F.row_number().over(w).cast("int").alias("class_index"), F.col(label).alias("label"))
    n = cat.count()
    if n < 2:
        raise ValueError(f"a catalogue needs at least two classes, found {n}")
    return cat


def label_union(
    df: DataFrame, actual: str, predicted: str, id_col: str
) -> DataFrame:
    """Catalogue of true labels (first seen) followed by predicted labels not among them."""
    a = df.filter(F.col(actual).isNotNull()).groupBy(F.col(actual).alias("label")).agg(
        F.min(id_col).alias("_first")
    ).withColumn("_grp", F.lit(0))
    p = df.filter(F.col(predicted).isNotNull()).groupBy(F.col(predicted).alias("label")).agg(
        F.min(id_col).alias("_first")
    )
    p_only = p.join(a.select("label"), "label", "left_anti").withColumn("_grp", F.lit(1))
    both = a.unionByName(p_only)
    w = Window.orderBy("_grp", "_first", "label")
    return both.select(
        F.row_number().over(w).cast("int").alias("class_index"),
        "label",
        F.when(F.col("_grp") == 0, "actual").otherwise("predicted").alias("source"),
    )


def check_catalogue(classes: list[str]) -> None:
    if not classes:
        raise ValueError("the catalogue is empty")
    if len(set(classes)) != len(classes):
        raise ValueError("the catalogue repeats an entry")


def unknown_labels(
    df: DataFrame, classes: list[str], label: str, group_cols: list[str]
) -> DataFrame:
    """Non-NULL labels that are not exactly a catalogue entry, counted per group."""
    check_catalogue(classes)
    bad = df.filter(F.col(label).isNotNull() & ~F.col(label).isin(classes))
    return bad.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("n"))
