"""Comparison helpers: run DuckDB SQL over the source tables and compare row sets."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    return duck(source_dir).execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (tuple(r) if not isinstance(r, tuple) else r)) for r in rows]
    def key(t):
        return tuple(
            (v is None, str(type(v)), round(v, 4) if isinstance(v, float) else (v if v is not None else 0)) for v in t
        )

    return sorted(out, key=key)


def assert_same_rows(actual, expected, tolerance: float = 1e-6) -> None:
    a = normalise(actual)
    e = normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for left, right in zip(a, e):
        assert len(left) == len(right)
        for x, y in zip(left, right):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance), (left, right)
            else:
                assert x == y, (left, right)
