"""Order-insensitive comparison of a Spark result with reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 1e15 else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_text(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return str(tuple(_sort_text(y) for y in x))
    return str(x)


def _key(row):
    return tuple((x is None, type(x).__name__, _sort_text(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    got_rows = spark_df.collect()
    cols = columns or spark_df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = exp.fetchall()
    assert [c.lower() for c in exp_cols] == [c.lower() for c in cols], (exp_cols, cols)
    got = normalized([tuple(r[c] for c in cols) for r in got_rows])
    want = normalized(exp_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mism = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"


def assert_rows_equal(got_rows, want_rows) -> None:
    got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mism = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
