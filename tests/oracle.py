"""Run reference SQL on DuckDB over the same tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("archive_files", "archive_lines", "mirror_lines", "file_manifests", "bronze_events", "warehouse_events",
          "staged_events", "known_actors", "known_repos")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, places: int = 9) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
