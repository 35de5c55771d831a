"""Helpers to check a job's rows against SQL run by DuckDB over the same tables.

Every Parquet table of the folder is registered as a DuckDB view under its
name, so reference SQL reads the same data the Spark job reads. Rows are
compared as multisets; order is checked separately where it matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def duckdb_connection(tables_dir: str, extra_views: dict[str, str] | None = None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    for name, sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW \"{name}\" AS {sql}")
    return con


def sql_rows(sql: str, tables_dir: str, extra_views: dict[str, str] | None = None) -> tuple[list[str], list]:
    con = duckdb_connection(tables_dir, extra_views)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> list:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare_with_sql(spark: SparkSession, df: DataFrame, sql: str, tables_dir: str,
                     extra_views: dict[str, str] | None = None) -> tuple[bool, str]:
    """(ok, message): same columns and the same multiset of rows."""
    cols, expected = sql_rows(sql, tables_dir, extra_views)
    got = spark_rows(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return True, f"{len(got)} rows"
    missing = list((ce - cg).elements())[:3]
    extra = list((cg - ce).elements())[:3]
    return False, f"rows spark={len(got)} sql={len(expected)}; only in sql: {missing}; only in spark: {extra}"
