"""Compare DataFrames and DuckDB results as bags of rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return Counter(tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall())
