"""Runs reference SQL in DuckDB over a folder of Parquet tables."""

import os

import duckdb

from zonedispatch.schemas import TABLES


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]
