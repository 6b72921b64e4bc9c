"""Comparison helpers: run a job in Spark and a statement in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from layerhouse.schemas import TABLE_ORDER

TABLES = (*TABLE_ORDER, "feed_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, list):
        return tuple(map(_norm, value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows(df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows(con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return f"only in Spark: {only_l}\nonly in DuckDB: {only_r}"
