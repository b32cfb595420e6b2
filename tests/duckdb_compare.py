"""Compare a Spark result with the rows DuckDB returns for the same question."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("bronze_customers", "bronze_products", "bronze_products_v2", "bronze_orders")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, want) -> None:
    """Order-insensitive equality; numbers agree to a relative 1e-6."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(a) == len(b), f"row count {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"{ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y)), f"{ra} vs {rb}"
            else:
                assert x == y, f"{ra} vs {rb}"
