"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("purchases", "till_drops", "purchase_feed")

# Columns displayed after rounding to 3 places may differ by one in the last
# place when the unrounded value sits on a rounding boundary.
LOOSE = {"z": 0.0011, "category_z": 0.0011, "category_mean": 0.011, "category_stddev": 0.011}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((2, "") if math.isnan(v) else (1, ""))
        else:
            key.append((1, str(v)))
    coarse = [round(v, 1) if isinstance(v, float) else 0.0 for v in row]
    fine = [round(v, 6) if isinstance(v, float) else 0.0 for v in row]
    return key, coarse, fine


def assert_same_rows(spark_names, spark_rows, sql_names, sql_rows, context=""):
    assert list(spark_names) == list(sql_names), f"{context}: columns {spark_names} != {sql_names}"
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        for name, x, y in zip(spark_names, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{context} {name}: {ra} vs {rb}"
                    continue
                tol = LOOSE.get(name, 1e-9 * max(1.0, abs(x), abs(y)))
                assert abs(float(x) - float(y)) <= tol, f"{context} {name}: {ra} vs {rb}"
            else:
                assert x == y, f"{context} {name}: {ra} vs {rb}"
