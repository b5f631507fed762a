"""Feature selection, assembly and label derivation.

Column names are matched after trimming white space and ignoring case, and only whole
names match, so ``self_reference_avg_sharess`` is never mistaken for the target ``shares``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.quantiles import exact_quantile, approx_quantile
from kestrel.functions.strings import strip


def _norm(name: str) -> str:
    return name.strip().lower()


def select_features(
    df: DataFrame, target: str = "shares", exclude: list[str] | None = None, key: str | None = None
) -> DataFrame:
    """Every column except the exclusions and the target, under its trimmed name.

    A target that matches no column is an error.
    """
    excluded = {_norm(e) for e in (exclude or [])}
    names = {_norm(c): c for c in df.columns}
    if _norm(target) not in names:
        raise ValueError(f"target {target!r} matches no column")
    excluded.add(_norm(target))
    kept = [c for c in df.columns if _norm(c) not in excluded]
    if key is not None:
        kept = [c for c in kept if _norm(c) != _norm(key)]
        kept = [names[_norm(key)]] + kept
    return df.select(*[F.col(f"`{c}`").alias(c.strip()) for c in kept])


def match_named(df: DataFrame, entries: list[str], target: str = "shares") -> tuple[list[str], list[str]]:
    """Columns matching a hand-typed list, in list order, and the entries that matched nothing.

    A name listed twice is kept once at its first position; the target is never kept.
    """
    names = {_norm(c): c for c in df.columns}
    kept: list[str] = []
    skipped: list[str] = []
    for e in entries:
        n = _norm(e)
        if n in names and n != _norm(target):
            if names[n] not in kept:
                kept.append(names[n])
        elif n != _norm(target):
            skipped.append(e)
    return kept, skipped


def select_named(df: DataFrame, entries: list[str], key: str, target: str = "shares") -> tuple[DataFrame, list[str]]:
    kept, skipped = match_named(df, entries, target)
    return df.select(key, *[F.col(c).alias(c.strip()) for c in kept]), skipped


def assemble(df: DataFrame, features: list[str], out_col: str = "features") -> Column:
    """The listed columns packed into one array of doubles, NULLs kept in place."""
    return F.array(*[F.col(c).cast("double") for c in features]).alias(out_col)


def complete_flag(arr: str | Column) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return ~F.exists(a, lambda x: x.isNull() | F.isnan(x))


def flag_label(col: str, positive: str, normalise: bool = True) -> Column:
    """Boolean label true where the (trimmed, upper-cased) value equals ``positive``."""
    c = F.upper(strip(F.col(col))) if normalise else F.col(col)
    return F.coalesce(c == F.lit(positive.upper() if normalise else positive), F.lit(False))


def quantile_threshold(df: DataFrame, col: str, q: float, approximate: bool = False, rank_error: float = 0.001) -> float:
    """The q quantile of a column: exact by default, or within a rank error for speed."""
    value = approx_quantile(df, col, q, rank_error) if approximate else exact_quantile(df, col, q)
    if value is None:
        raise ValueError(f"no values in {col} to take a quantile of")
    return value


def with_quantile_label(
    df: DataFrame, col: str, q: float, label_col: str = "popular", approximate: bool = False,
    threshold_col: str | None = "threshold",
) -> DataFrame:
    """``label = col > threshold`` strictly, with the threshold inlined as a constant."""
    t = quantile_threshold(df, col, q, approximate)
    out = df.withColumn(label_col, F.col(col) > F.lit(t))
    if threshold_col:
        out = out.withColumn(threshold_col, F.lit(t).cast("double"))
    return out


def head_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the lowest key (a top-n, merged from per-partition top-n lists)."""
    return df.orderBy(key).limit(n)
