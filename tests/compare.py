"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", repr(float(v)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", repr(float(v))) if abs(v) < 2**53 else ("int", v)
    return ("v", v)


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    a = rows_of_spark(df, columns)
    b = rows_of_duck(con, sql, columns)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} only in SQL, e.g. {list(only_b)[:3]}")
