"""Comparison of a Spark result with a DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, base: str, sql: str) -> int:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    columns = spark_df.columns
    got = _sorted([tuple(r) for r in spark_df.collect()])
    names, want_rows = duckdb_rows(base, sql)
    assert sorted(columns) == sorted(names), (columns, names)
    order = [names.index(c) for c in columns]
    want = _sorted([tuple(r[i] for i in order) for r in want_rows])
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    mismatched = [(x, y) for x, y in zip(got, want) if x != y]
    assert not mismatched, mismatched[:5]
    return len(got)
