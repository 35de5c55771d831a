"""Stock jobs over a table folder: each query takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import stock as ops
from shelfwise.plans.clock import run_time
from shelfwise.sources.tables import Tables


def flatten_stock_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_stock_locations(Tables(spark, tables_dir).stock_docs)


def warehouse_stock_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.warehouse_stock_by_sku(t.skus, t.warehouse_stock, t.warehouses)


def fulfillment_stock_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fulfillment_stock_by_sku(Tables(spark, tables_dir).fulfillment_stock)


def unknown_store_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.unknown_store_stock(t.warehouse_stock, t.warehouses)


def bootstrap_warehouse_stock(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.bootstrap_warehouse_stock(t.tenants, t.listings, t.stock_docs, t.warehouse_stock,
                                         run_time(now)).inserted


def seed_empty_tenants(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.seed_empty_tenants(t.listings, t.stock_docs, t.warehouse_stock, run_time(now))


def reconciliation(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> ops.Reconciliation:
    t = Tables(spark, tables_dir)
    return ops.reconcile_stock(t.tenants, t.warehouse_stock, t.listings, t.stock_docs, run_time(now))


def reconcile_stock(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Differences logged by a reconciliation run."""
    return reconciliation(spark, tables_dir, now).log


def reconciled_stock(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return reconciliation(spark, tables_dir, now).stock


def reconcile_summary(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return reconciliation(spark, tables_dir, now).summary


def sync_warehouses(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sync_warehouses(t.warehouses, t.marketplace_calls, run_time(now))


def closed_store_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.closed_store_stock(t.tenants, t.warehouse_stock, t.marketplace_calls)
