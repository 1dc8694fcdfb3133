"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["store_products", "store_users", "cart_polls", "fx_quotes", "order_messages",
          "raw_orders", "raw_order_items", "cart_feed", "cart_feed_orders"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    def k(x):
        if x is None:
            return (0, "")
        return (1, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b, tol):
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    if a[0] == "d" and b[0] == "d" and len(a[1]) == len(b[1]):
        return all(x[0] == y[0] and _close(x[1], y[1], tol) for x, y in zip(a[1], b[1]))
    return False


def rows_match(spark_rows, duck_rows, tol=1e-9, ordered=False):
    """Return a list of mismatch descriptions (empty when the results agree)."""
    s = [tuple(None if v is None else _norm(v) for v in r) for r in spark_rows]
    d = [tuple(None if v is None else _norm(v) for v in r) for r in duck_rows]
    if len(s) != len(d):
        return [f"row counts differ: spark {len(s)} duckdb {len(d)}"]
    if not ordered:
        s.sort(key=_key)
        d.sort(key=_key)
    problems = []
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} duckdb {b}")
            if len(problems) > 5:
                break
    return problems
