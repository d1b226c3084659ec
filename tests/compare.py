"""Helpers that compare a Spark report with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("brand_raw", "category_raw", "goods_received_raw", "pos_raw", "product_raw", "stock_raw", "transaction_pos_raw", "transaction_raw")


def duck_connection(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).elements())[:limit]
    only_duck = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in Spark {sum((spark_rows - duck_rows).values())}: {only_spark}\nonly in DuckDB {sum((duck_rows - spark_rows).values())}: {only_duck}"
