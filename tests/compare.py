"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("run_scopes", "feed_pages", "quake_features", "event_store", "mag_rollup", "later_pages")


def data_dir(name: str) -> str:
    """A test data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    """Collect a Spark frame as normalized tuples. Timestamps are read as UTC instants."""
    out = []
    for r in df.toArrow().to_pylist():
        out.append(tuple(_norm(v, places) for v in r.values()))
    return out


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    out = []
    for r in con.sql(sql).to_arrow_table().to_pylist():
        out.append(tuple(_norm(v, places) for v in r.values()))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if len(sa) != len(sb):
        return False, f"row counts differ: {len(sa)} vs {len(sb)}"
    for x, y in zip(sa, sb):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""
