"""Helpers that run a query's expected-result SQL in DuckDB and compare it with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["trip_records", "zone_lookup", "queue_messages", "bronze_lines", "publish_log", "green_trip_records",
          "fhv_trip_records", "fhvhv_trip_records"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str) -> tuple[list[str], list[str], Counter, Counter]:
    """Column names of both sides and the rows only Spark / only DuckDB returned."""
    ocols, orows = duckdb_rows(sql, data_dir)
    srows = [tuple(r) for r in spark_df.collect()]
    s, o = multiset(srows), multiset(orows)
    return list(spark_df.columns), ocols, s - o, o - s
