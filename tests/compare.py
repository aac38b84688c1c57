"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "trade_messages",
    "feed_events",
    "symbols",
    "volume_bars",
    "price_bars",
    "volatility_bars",
    "vwap_bars",
)


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_micros(v) for v in r) for r in cur.fetchall()]


def _micros(v):
    """Instants as epoch microseconds; naive values are UTC wall-clock time."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return v


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-9, 6) if v == v else v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    """Collected rows, with timestamps as epoch microseconds (zone-free)."""
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)
