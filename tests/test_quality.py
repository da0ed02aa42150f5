"""Profiles and audits against brute-force DuckDB statements."""

from __future__ import annotations

import duckdb
import pytest

from bizframe.plans import profiling


def brute_force_profile(data_dir: str, table: str) -> set:
    con = duckdb.connect()
    path = f"{data_dir}/{table}.parquet"
    cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    out = set()
    for c in cols:
        n, nulls, distinct = con.execute(
            f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM \'{path}\'').fetchone()
        out.add((table, c, n, nulls, distinct))
    n, distinct = con.execute(f"SELECT (SELECT count(*) FROM '{path}'), "
                              f"(SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}'))").fetchone()
    out.add((table, "*", n, 0, distinct))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_table_profile_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {tuple(r) for r in profiling.profile_job(spark, data_dir).collect()}
    expected = set()
    for table in profiling.RAW_TABLES:
        expected |= brute_force_profile(data_dir, table)
    assert got == expected


def test_row_counts(spark, odd_dir):
    got = {r.table_name: r.row_count for r in profiling.row_counts_job(spark, odd_dir).collect()}
    con = duckdb.connect()
    for table in profiling.RAW_TABLES:
        assert got[table] == con.execute(f"SELECT count(*) FROM '{odd_dir}/{table}.parquet'").fetchone()[0]
