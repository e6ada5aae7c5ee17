"""Helpers that compare a Spark result with a DuckDB statement as bags of
rows, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duckdb(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(left, right, label=""):
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        if x != y:
            close = all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9))
                for p, q in zip(x, y))
            assert close, f"{label}: first difference {x} != {y}"
