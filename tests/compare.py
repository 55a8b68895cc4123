"""Order-insensitive comparison of a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ["feeds", "watchlist", "rounds", "raw_rounds", "ticks", "snapshots"]


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _sort_key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:+.8e}")
        return (1, str(v))

    return tuple(part(v) for v in row)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(a_cols, a_rows, b_cols, b_rows, rel: float = 1e-9) -> str | None:
    """None when both hold the same multiset of rows (doubles within ``rel``)."""
    if list(a_cols) != list(b_cols):
        return f"columns differ: {list(a_cols)} vs {list(b_cols)}"
    if len(a_rows) != len(b_rows):
        return f"row counts differ: {len(a_rows)} vs {len(b_rows)}"
    a = sorted(a_rows, key=_sort_key)
    b = sorted(b_rows, key=_sort_key)
    bad, first = 0, None
    for x, y in zip(a, b):
        if not all(close(u, v, rel) for u, v in zip(x, y)):
            bad += 1
            first = first or (x, y)
    if bad:
        return f"{bad} rows differ, first: {first[0]} vs {first[1]}"
    return None


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> str | None:
    a_cols, a_rows = spark_rows(df)
    b_cols, b_rows = duck_rows(con, sql)
    return diff_rows(a_cols, a_rows, b_cols, b_rows, rel)
