"""Compare a Spark result with a DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

FLOAT_ABS_TOL = 1e-6


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan", 0)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if v is None:
        return ("null", 0)
    return ("str", str(v))


def _key(row):
    return tuple(
        (k, round(x, 4)) if k == "num" else (k, x) for k, x in (_norm(v) for v in row)
    )


def _same(a, b) -> bool:
    ka, xa = _norm(a)
    kb, xb = _norm(b)
    if ka != kb:
        return False
    if ka == "num":
        return math.isclose(xa, xb, rel_tol=1e-9, abs_tol=FLOAT_ABS_TOL)
    return xa == xb


def rows_match(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> str | None:
    """None when equal as multisets (or lists when `ordered`), else a short reason."""
    if len(actual) != len(expected):
        return f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if len(a) != len(e) or not all(_same(x, y) for x, y in zip(a, e)):
            return f"row {i}: {a} != {e}"
    return None


def assert_matches_sql(df, sql: str, sf_dir: str, ordered: bool = False, columns=None):
    """The Spark DataFrame `df` holds exactly the rows of `sql` (same columns)."""
    con = duck(sf_dir)
    rel = con.sql(sql)
    if columns is not None:
        assert df.columns == columns
    assert df.columns == rel.columns, (df.columns, rel.columns)
    actual = [tuple(r) for r in df.collect()]
    expected = rel.fetchall()
    problem = rows_match(actual, expected, ordered=ordered)
    assert problem is None, problem
