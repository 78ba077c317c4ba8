"""Run reference SQL in DuckDB over the same tables and compare multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from corpusmill.schemas import TABLES


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ("t", ts.isoformat())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return ("t", ts.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return ("i", int(v))
    return ("s", str(v))


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((t[0], round(t[1], 6)) if t[0] == "f" else t for t in row)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=1e-9)
    if b[0] == "f" and a[0] == "i":
        return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = sorted(_rows(got), key=_key)
    e = sorted(_rows(expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b, rel) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
