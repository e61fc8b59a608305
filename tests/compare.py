"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row

TABLES = ("passes", "roster", "areas", "tasks", "feed", "watchlist", "range_time_cars")


def normalize(value):
    """Turn a result value into a comparable, hashable form (maps and structs by sorted fields)."""
    if isinstance(value, Row):
        return normalize(value.asDict(recursive=False))
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((normalize(tuple(r)) for r in cur.fetchall()), key=repr)
    con.close()
    return cols, rows


def assert_same(df, base_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} DuckDB rows; only Spark: {only_s}; only DuckDB: {only_d}"
        )
