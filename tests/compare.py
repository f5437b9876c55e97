"""Row-multiset comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "task_info"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(df, sql: str, tables_dir: str) -> str | None:
    """None when both sides hold the same columns and the same multiset of rows, else a description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
