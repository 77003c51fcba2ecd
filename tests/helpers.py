"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def as_bag(rows, columns=None):
    """Rows (Spark Rows or dicts) as a multiset of normalised tuples."""
    out = Counter()
    for r in rows:
        d = r.asDict(recursive=False) if hasattr(r, "asDict") else dict(r)
        cols = columns or sorted(d)
        out[tuple(_norm(d[c]) for c in cols)] += 1
    return out


def assert_same_bag(actual, expected, columns=None):
    a, e = as_bag(actual, columns), as_bag(expected, columns)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


def duckdb_rows(tables: str, sql: str, names) -> list[dict]:
    """Run ``sql`` in DuckDB over the given landed tables (views named as the tables)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]
