"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

WAREHOUSE_TABLES = ("teams", "players", "match_info", "match_innings", "powerplay_defaults")


def norm(value):
    if value is None:
        return None
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        return None if math.isnan(v) else round(v, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duckdb(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
