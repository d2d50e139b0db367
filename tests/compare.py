"""Compare a Spark result with reference SQL run by DuckDB on the raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

RAW_TABLES = ("offer_catalog", "customer_profiles", "offer_events")


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def run_sql(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, source_dir: str, digits: int = 6, columns=None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = run_sql(sql, source_dir)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    if columns is not None:
        idx = [s_cols.index(c) for c in columns]
        s_rows = [tuple(r[i] for i in idx) for r in s_rows]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
