"""Run reference SQL in DuckDB over the parquet tables of a folder and compare results."""

from __future__ import annotations

import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, duck_rows_, tol: float = 1e-6) -> None:
    """Assert two row sets are equal up to order and float tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda t: repr(tuple(_norm(x) for x in t)))
    b = sorted((tuple(r) for r in duck_rows_), key=lambda t: repr(tuple(_norm(x) for x in t)))
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            _close(x, y, tol, ra, rb)


def _close(x, y, tol, ra, rb):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, (ra, rb)
            return
        if math.isnan(x) or math.isnan(y):
            assert math.isnan(x) and math.isnan(y), (ra, rb)
            return
        assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
    elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        assert len(x) == len(y), (ra, rb)
        for p, q in zip(x, y):
            _close(p, q, tol, ra, rb)
    else:
        assert x == y, (ra, rb)
