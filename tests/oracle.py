"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Rows are compared as Python values, so null and NaN stay distinct; doubles
are compared to nine significant digits; timestamps as UTC microseconds.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("funding", "feed_ticks", "markets", "venues", "collector_polls")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connection(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("f", v)
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1e6))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x, digits)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return norm(a) == norm(b)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return sdf.columns, [tuple(r) for r in sdf.collect()]


def assert_same_bag(sdf, data_dir: str, sql: str) -> int:
    """Assert equal column names and an equal bag of rows; return the row count.

    Rows are paired by a key rounded to six significant digits and then
    compared value by value, doubles to a relative tolerance of 1e-9.
    """
    lcols, lrows = spark_rows(sdf)
    rcols, rrows = duck_rows(data_dir, sql)
    assert lcols == rcols, (lcols, rcols)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))

    def key(r):
        return repr(tuple(norm(x, 6) for x in r))

    left, right = sorted(lrows, key=key), sorted(rrows, key=key)
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(left)
