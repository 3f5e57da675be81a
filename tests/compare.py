"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("edge_events", "edge_lines", "edge_changes", "sample_settings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, name=""):
    assert list(spark_cols) == list(duck_cols), f"{name}: columns {spark_cols} != {duck_cols}"
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} rows != {len(b)} rows"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{name}: first differences {diff[:3]}"
