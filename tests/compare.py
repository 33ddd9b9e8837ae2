"""Order-insensitive comparison of a Spark result with a DuckDB cross-check query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" and not math.isnan(x[1]) else x for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if {a[0], b[0]} == {"f", "i"}:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    """Spark rows equal the SQL rows as multisets, with doubles equal to 1e-9."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=lambda r: repr(_key(r)))
    want.sort(key=lambda r: repr(_key(r)))
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
