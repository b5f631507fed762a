"""Array-column functions: arg-max, thresholds, activations and one-hot flags.

All are built-in higher-order expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def classes_literal(classes: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in classes])


def argmax_index(scores: str | Column) -> Column:
    """1-based position of the largest element; the first wins a tie. NaN is an error."""
    s = _c(scores)
    return F.when(
        F.exists(s, lambda x: F.isnan(x)),
        F.raise_error(F.lit("NaN score in arg-max")),
    ).otherwise(F.array_position(s, F.array_max(s)).cast("int"))


def argmax_label(scores: str | Column, classes: list[str]) -> Column:
    return F.element_at(classes_literal(classes), argmax_index(scores))


def threshold_score(score: str | Column, threshold: float = 0.5) -> Column:
    """A single score becomes true at or above the threshold (>=, not >)."""
    return _c(score) >= F.lit(float(threshold))


def labels_at_or_above(probs: str | Column, classes: list[str], threshold: float = 0.5) -> Column:
    """The classes, in catalogue order, whose probability is at least the threshold."""
    p = _c(probs)
    cls = classes_literal(classes)
    picked = F.transform(
        F.sequence(F.lit(1), F.size(p)),
        lambda i: F.when(F.element_at(p, i) >= F.lit(float(threshold)), F.element_at(cls, i)),
    )
    return F.filter(picked, lambda x: x.isNotNull())


def sigmoid(z: str | Column) -> Column:
    return F.transform(_c(z), lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def tanh(z: str | Column) -> Column:
    return F.transform(_c(z), lambda x: F.tanh(x))


def relu(z: str | Column) -> Column:
    return F.transform(_c(z), lambda x: F.greatest(x, F.lit(0.0)))


def softmax(z: str | Column) -> Column:
    """exp(z_i - max z) / sum_j exp(z_j - max z): shifted so large scores never overflow."""
    s = _c(z)
    m = F.array_max(s)
    e = F.transform(s, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def one_hot(label: str | Column, classes: list[str]) -> Column:
    """One boolean per class; a two-class catalogue gives one flag, true for the first.

    A NULL label or one outside the catalogue is an error, as is a catalogue with fewer
    than two classes.
    """
    if len(classes) < 2:
        raise ValueError("a catalogue needs at least two classes")
    if len(set(classes)) != len(classes):
        raise ValueError("the catalogue repeats a class")
    lab = _c(label)
    flags = [lab == F.lit(c) for c in classes]
    arr = F.array(flags[0]) if len(classes) == 2 else F.array(*flags)
    return F.when(
        lab.isNull() | ~lab.isin(classes), F.raise_error(F.concat(F.lit("label outside the catalogue: "), F.coalesce(lab.cast("string"), F.lit("NULL"))))
    ).otherwise(arr)


def boolean_one_hot(flag: str | Column) -> Column:
    """A boolean label passes through as a one-element array."""
    return F.array(_c(flag))


def first_true_label(flags: str | Column, classes: list[str]) -> Column:
    """Class of the first true flag, NULL when none is true."""
    pos = F.array_position(_c(flags), F.lit(True))
    return F.when(pos > 0, F.element_at(classes_literal(classes), pos.cast("int")))


def ordinal_code(label: str | Column, levels: list[str]) -> Column:
    """(position from 0) / (L - 1) for an ordered level; NULL for a label not among them."""
    if len(levels) < 2:
        raise ValueError("ordinal encoding needs at least two levels")
    pos = F.array_position(classes_literal(levels), _c(label))
    return F.when(pos > 0, (pos - 1).cast("double") / F.lit(float(len(levels) - 1)))
