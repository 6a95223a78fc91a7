"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os


import duckdb

TABLES = ["accounts", "fetch_requests", "api_responses", "activity_store"]


def duckdb_result(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", float(f"{v:.3g}")))
        elif v is None:
            out.append((0, "", 0.0))
        else:
            out.append((2, repr(v), 0.0))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, folder: str):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_result(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows in Spark, {len(b)} in DuckDB"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs DuckDB {bad[0][1]}"
