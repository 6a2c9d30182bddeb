"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables=("portfolio_snapshot", "run_scores")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else round(v, 2)
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(spark_rows, duck_rows, ordered=False):
    a = [tuple(r) for r in spark_rows]
    b = list(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            u = float(u) if hasattr(v, "is_integer") and isinstance(u, (int, float)) and not isinstance(u, bool) else u
            v = float(v) if isinstance(u, float) and isinstance(v, (int, float)) and not isinstance(v, bool) else v
            if isinstance(v, dt.datetime):
                v = v.date()
            assert close(u, v), f"{x} != {y}"
