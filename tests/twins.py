"""Helpers to run a DuckDB twin and compare it with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["customer_rows", "order_records", "landed_files"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.quantize(Decimal("0.0001"))))
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", "")
    if isinstance(v, int):
        return ("n", str(Decimal(v).quantize(Decimal("0.0001"))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    """Rows as a multiset, with doubles masked (they are compared by ``same_rows``)."""
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _floats(r) -> list[float]:
    return [v for v in r if isinstance(v, float) and not math.isnan(v)]


def same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9) -> bool:
    """Equal as multisets; doubles equal within a relative tolerance."""
    if multiset(spark_rows) != multiset(duck_rows):
        return False
    key = lambda r: (tuple(repr(norm(v)) for v in r), _floats(r))
    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    for x, y in zip(a, b):
        for u, v in zip(_floats(x), _floats(y)):
            if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9):
                return False
    return True


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
