"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every parquet table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records, columns, digits):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 6):
    columns = df.columns
    return columns, rows_of([r.asDict() for r in df.collect()], columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return names, rows_of(records, columns, digits)


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    """Same column names, same rows as a multiset (floats rounded to ``digits``)."""
    columns, got = spark_rows(df, digits)
    names, want = duck_rows(con, sql, columns, digits)
    assert names == columns, f"columns differ: spark {columns} vs sql {names}"
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing from spark {missing}; unexpected in spark {extra}"
        )
