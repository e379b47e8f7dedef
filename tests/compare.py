"""Order-insensitive comparison of Spark results with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("region_urls", "snapshots", "messages", "incident_log", "jam_log")


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in actual)
    e = Counter(tuple(_norm(x) for x in r) for r in expected)
    if a == e:
        return True, ""
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(e.values())} rows; missing {missing}; extra {extra}"
