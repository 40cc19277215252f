"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sites weather_payloads weather_staging weather_fact fx_payloads source_systems "
    "calendar_days load_log contract_columns catalog_columns weather_archive fx_archive request_log"
).split()


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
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
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols, keep):
    idx = [cols.index(c) for c in keep]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, base_dir: str, sql: str) -> None:
    """Assert the Spark frame and the SQL result hold the same rows (as multisets)."""
    sql_cols, sql_rows = duckdb_rows(base_dir, sql)
    spark_cols = spark_df.columns
    missing = [c for c in sql_cols if c not in spark_cols]
    assert not missing, f"columns missing from the Spark result: {missing}"
    got = normalized([tuple(r) for r in spark_df.collect()], spark_cols, sql_cols)
    want = normalized(sql_rows, sql_cols, sql_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
