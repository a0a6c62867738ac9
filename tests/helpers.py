"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from paintflow.sources.tables import SCHEMAS

TABLES = tuple(SCHEMAS)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values) -> list:
    return sorted((tuple(norm(v) for v in r) for r in values), key=_key)


def spark_rows(df) -> list:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list:
    return rows_of(con.execute(sql).fetchall())


def assert_same(got: list, want: list, label: str = ""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{label}: row {i} differs\n got  {g}\n want {w}"
