"""Helpers to compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["log_messages", "access_lines", "ip_range_lines", "partition_end_offsets", "offset_commits"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalized(rows, cols_order, cols):
    idx = [cols.index(c) for c in cols_order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_vs_sql(df, tables_dir: str, sql: str, columns: list[str] | None = None):
    """Sorted, normalized rows of both sides over the shared columns (or ``columns``)."""
    dcols, drows = duck_rows(tables_dir, sql)
    cols = columns or dcols
    srows = [tuple(r) for r in df.select(*cols).collect()]
    return normalized(srows, cols, cols), normalized(drows, cols, dcols)
