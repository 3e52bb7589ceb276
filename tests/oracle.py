"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("visit_lines", "profile_lines", "profile_changes", "lookups", "stats_snapshot")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=True).values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree (column names too), else a report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}): only spark {only_s}; only sql {only_d}"
