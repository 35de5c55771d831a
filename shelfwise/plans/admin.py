"""Tenant administration jobs over a table folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import admin as ops
from shelfwise.plans.clock import run_time
from shelfwise.sources.tables import Tables


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.access_audit(t.users, t.tenants)


def tenant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.tenant_directory(t.tenants, t.users)


def connection_health(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.connection_health(t.tenants, t.connections, run_time(now))


def last_successful_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.last_successful_runs(Tables(spark, tables_dir).runs)


def run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.run_results(Tables(spark, tables_dir).runs)


def tenant_readiness(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.tenant_readiness(t.tenants, t.users, t.connections, t.runs, run_time(now))
