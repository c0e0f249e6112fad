"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df):
    return list(df.columns), [r.asDict(recursive=True) for r in df.collect()]


def assert_matches(df, sql: str, base_dir: str, key: list[str], tol: float = 1e-9):
    """Same columns, same key set and equal values (floats within a relative tolerance)."""
    gcols, got = spark_rows(df)
    ecols, exp = duck_rows(sql, base_dir)
    assert gcols == ecols, (gcols, ecols)
    g = {tuple(str(_norm(r[k])) for k in key): r for r in got}
    e = {tuple(str(_norm(r[k])) for k in key): r for r in exp}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(e), (sorted(set(g) - set(e))[:5], sorted(set(e) - set(g))[:5])
    bad = [(k, c, _norm(row[c]), _norm(e[k][c])) for k, row in g.items() for c in gcols
           if not _close(_norm(row[c]), _norm(e[k][c]), tol)]
    assert not bad, bad[:5]
    return len(got)
