"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `source_dir` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, places: int = 6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(norm(x, places) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(df, sql: str, con, places: int = 6) -> None:
    names, expected = duck_rows(con, sql, places)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df, places)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"first differing row:\n spark {g}\n sql   {e}"
