"""Bag comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LANDED = ["shop_events", "product_catalog", "landed_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return round(f, 6) if abs(f) < 1e15 else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"


def close_enough(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Bag equality, allowing float columns to differ in the last digits."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    def key(r):
        return tuple((0, "") if v is None else (2, f"{v:.3e}") if isinstance(v, float) else (1, repr(v)) for v in r)
    ra, rb = sorted(a.elements(), key=key), sorted(b.elements(), key=key)

    def same(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return abs(x - y) <= max(2e-6, rel * max(abs(x), abs(y)))
        if isinstance(x, tuple) and isinstance(y, tuple):
            return len(x) == len(y) and all(same(p, q) for p, q in zip(x, y))
        return x == y

    return all(same(x, y) for x, y in zip(ra, rb))
