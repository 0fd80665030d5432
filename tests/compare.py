"""Helpers that compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("feed_lines", "chat_messages", "order_cities")


def duck_rows(folder: str, sql: str, tables: dict[str, str] | None = None) -> list[tuple]:
    """Run ``sql`` in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, path in (tables or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def canon(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("struct", tuple((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("struct", tuple((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    return ("str", str(v))


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = ""):
    a, e = canon_rows(actual), canon_rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:5]
        extra = [r for r in a if r not in se][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n missing: {missing}\n extra: {extra}"
        )
