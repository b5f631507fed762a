"""Evaluation metrics as grouped aggregates.

Every metric takes grouping columns, so a single shuffle scores every model, fold and run
together. Ratios follow one rule set: if every row is a true negative, sensitivity and PPV
are 1; if every row is a true positive, specificity and NPV are 1; any other 0/0 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "error", "sensitivity", "specificity", "ppv", "npv", "f1"]


def ratio(num: Column, den: Column) -> Column:
    """num / den with 0 for 0/0 (never raises under ANSI arithmetic)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    df: DataFrame, group_cols: list[str], actual: str | Column, predicted: str | Column
) -> DataFrame:
    """tn, fp, fn, tp per group from boolean actual and predicted columns."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return df.groupBy(*group_cols).agg(
        F.count_if(~a & ~p).alias("tn"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(a & p).alias("tp"),
    )


def binary_metric_columns(
    tn: str | Column = "tn", fp: str | Column = "fp", fn: str | Column = "fn", tp: str | Column = "tp"
) -> dict[str, Column]:
    """The seven metrics from the four cells (which may be fractional)."""
    tn, fp, fn, tp = (F.col(x) if isinstance(x, str) else x for x in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    all_tn = (tn == n) & (n > 0)
    all_tp = (tp == n) & (n > 0)
    acc = ratio(tn + tp, n)
    sens = F.when(all_tn, F.lit(1.0)).otherwise(ratio(tp, tp + fn))
    spec = F.when(all_tp, F.lit(1.0)).otherwise(ratio(tn, tn + fp))
    ppv = F.when(all_tn, F.lit(1.0)).otherwise(ratio(tp, tp + fp))
    npv = F.when(all_tp, F.lit(1.0)).otherwise(ratio(tn, tn + fn))
    f1 = ratio(F.lit(2.0) * ppv * sens, ppv + sens)
    return {
        "accuracy": acc,
        "error": F.lit(1.0) - acc,
        "sensitivity": sens,
        "specificity": spec,
        "ppv": ppv,
        "npv": npv,
        "f1": f1,
    }


def with_binary_metrics(counts: DataFrame, names: list[str] | None = None) -> DataFrame:
    cols = binary_metric_columns()
    return counts.select("*", *[cols[m].alias(m) for m in (names or METRICS)])


def binary_metrics(
    df: DataFrame, group_cols: list[str], actual: str | Column, predicted: str | Column
) -> DataFrame:
    """Confusion counts and the seven metrics per group; empty input is an error."""
    out = with_binary_metrics(confusion_counts(df, group_cols, actual, predicted))
    return out


def confusion_long(
    df: DataFrame,
    group_cols: list[str],
    classes: list[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Counts per group, actual and predicted class, with zero cells kept.

    Rows whose predicted value is NULL or outside ``classes`` are left out. The zero-filled
    grid is the groups times a fixed class-by-class literal: it is built by exploding that
    literal per group, never by joining row data.
    """
    valid = df.filter(F.col(predicted).isin(classes) & F.col(actual).isin(classes))
    counts = valid.groupBy(*group_cols, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a in classes for p in classes])
    groups = df.select(*group_cols).distinct()
    grid = groups.select(*group_cols, F.explode(pairs).alias("_c")).select(
        *group_cols, F.col("_c.a").alias(actual), F.col("_c.p").alias(predicted)
    )
    keys = group_cols + [actual, predicted]
    return grid.join(counts, keys, "left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def per_class_from_confusion(
    long: DataFrame, group_cols: list[str], actual: str = "actual", predicted: str = "predicted",
    class_col: str = "class",
) -> DataFrame:
    """One-against-rest cells and metrics for every class from a zero-filled long matrix."""
    g = Window.partitionBy(*group_cols)
    row_sum = long.groupBy(*group_cols, F.col(actual).alias(class_col)).agg(F.sum("n").alias("_row"))
    col_sum = long.groupBy(*group_cols, F.col(predicted).alias(class_col)).agg(F.sum("n").alias("_col"))
    diag = long.filter(F.col(actual) == F.col(predicted)).select(
        *group_cols, F.col(actual).alias(class_col), F.col("n").alias("_diag")
    )
    keys = group_cols + [class_col]
    joined = row_sum.join(col_sum, keys).join(diag, keys)
    joined = joined.withColumn("_total", F.sum("_row").over(g))
    tp = F.col("_diag")
    fn = F.col("_row") - tp
    fp = F.col("_col") - tp
    tn = F.col("_total") - tp - fn - fp
    cells = joined.select(
        *keys,
        F.col("_row").cast("bigint").alias("support"),
        tn.alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
    )
    m = binary_metric_columns()
    has_true = F.col("support") > 0
    return cells.select(
        *keys,
        "support",
        "tn",
        "fp",
        "fn",
        "tp",
        *[F.when(has_true, m[k]).otherwise(F.lit(0.0)).alias(k) for k in METRICS],
    )


def multiclass_from_per_class(
    per_class: DataFrame, group_cols: list[str], accuracy: DataFrame
) -> DataFrame:
    """Weighted (by support) and macro means over classes with true rows.

    ``accuracy`` holds the group's overall accuracy (share of rows on the diagonal).
    """
    present = per_class.filter(F.col("support") > 0)
    names = ["sensitivity", "specificity", "ppv", "npv", "f1"]
    weighted = present.groupBy(*group_cols).agg(
        *[
            (F.sum(F.col(k) * F.col("support")) / F.sum("support")).alias(k)
            for k in names
        ]
    ).withColumn("averaging", F.lit("weighted"))
    macro = present.groupBy(*group_cols).agg(*[F.avg(k).alias(k) for k in names]).withColumn(
        "averaging", F.lit("macro")
    )
    both = weighted.unionByName(macro).join(accuracy, group_cols)
    return both.select(
        *group_cols,
        "averaging",
        "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error"),
        *names,
    )


def grouped_auc(
    df: DataFrame, group_cols: list[str], score: str, label: str
) -> DataFrame:
    """Mann-Whitney AUC per group: P(score_pos > score_neg) + 0.5 P(equal).

    Rows collapse to (group, score) counts first; the number of negatives scored below each
    score is a running sum over that much smaller table, computed per range bucket with
    the bucket totals added back, so no single task orders a whole group.
    """
    by_score = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg")
    )
    cum = running_sum(by_score, group_cols, score, "_neg", "_neg_below")
    per_group = cum.groupBy(*group_cols).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("_u"),
    )
    return per_group.select(
        *group_cols,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
    )


def running_sum(
    df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Exclusive running sum of ``value_col`` ordered by ``order_col`` within each group.

    Rows are cut into value ranges at approximate quantiles of ``order_col`` (one sketch
    aggregate); each range adds its local running sum to the totals of the earlier ranges
    of the same group, which come from a small per-range summary joined back. No task
    orders more than one range of one group.
    """
    from kestrel.functions.bucketing import add_range_bucket

    parts = n_buckets or max(2, df.sparkSession.sparkContext.defaultParallelism)
    qs = [i / parts for i in range(1, parts)]
    cuts = df.select(F.percentile_approx(F.col(order_col).cast("double"), qs, 10_000)).first()[0] or []
    bucketed = add_range_bucket(df, order_col, cuts, "_part")
    summary = bucketed.groupBy(*group_cols, "_part").agg(F.sum(value_col).alias("_ptot"))
    prior = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *group_cols, "_part", F.coalesce(F.sum("_ptot").over(prior), F.lit(0)).alias("_poff")
    )
    local = Window.partitionBy(*group_cols, "_part").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The summary has at most (groups x ranges) rows.
    joined = bucketed.join(F.broadcast(offsets), group_cols + ["_part"])
    return joined.withColumn(
        out_col, F.col("_poff") + F.coalesce(F.sum(value_col).over(local), F.lit(0))
    ).drop("_part", "_poff")
