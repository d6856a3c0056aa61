"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, places: int = 6):
    return Counter(tuple(_norm(x, places) for x in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 6):
    return Counter(tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, places: int = 6):
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    cols = con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description
    assert [c[0] for c in cols] == df.columns, (df.columns, [c[0] for c in cols])
    got, want = spark_rows(df, places), duck_rows(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
