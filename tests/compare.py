"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["topics", "symbols", "topic_log", "outbox", "trade_prints", "consumer_commits", "dead_letters",
          "group_members"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dt.date):
        return v
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when equal as multisets of rows)."""
    res = con.sql(sql)
    cols = res.columns
    expected = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    got_df = spark_df.toPandas()
    missing = [c for c in cols if c not in got_df.columns]
    if missing:
        return [f"missing columns {missing}; spark has {list(got_df.columns)}"]
    got = rows_of(got_df.to_dict("records"), cols)
    if len(got) != len(expected):
        return [f"row count {len(got)} != expected {len(expected)}"]
    got.sort(key=_key)
    expected.sort(key=_key)
    diffs = []
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_close(a, b, rel) for a, b in zip(g, e)):
            diffs.append(f"got {g} expected {e}")
            if len(diffs) > 5:
                break
    return diffs
