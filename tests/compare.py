"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from tests.conftest import duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the DuckDB statement give the same rows and columns."""
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got = df.collect()
    assert list(df.columns) == names, (df.columns, names)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [
            tuple(_norm(x) for x in r) for r in expected
        ]
    a, b = bag(got), bag(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(got)} vs {len(expected)} rows; only in Spark {only_spark}; only in DuckDB {only_duck}"
        )
    return len(got)
