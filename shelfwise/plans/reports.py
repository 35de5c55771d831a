"""Report jobs over a table folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, reports, sales
from shelfwise.plans.clock import run_time
from shelfwise.sources.tables import Tables


def replenishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder report for all tenants (the flagship report)."""
    t = Tables(spark, tables_dir)
    return reports.replenishment(t.skus, t.links, t.sales_ledger, t.tenants, t.warehouse_stock, t.listings)


def sku_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.sku_sales_totals(t.skus, t.links, t.sales_ledger)


def active_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.active_skus(Tables(spark, tables_dir).skus)


def stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.stock_position(t.skus, t.links, t.warehouse_stock, t.fulfillment_stock, t.sales_ledger)


def listing_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.listing_stock_report(t.listings, t.fulfillment_stock, t.links, t.skus, t.warehouse_stock)


def reorder_quantities(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """How much to reorder, from the sales of the 30 days before the run."""
    t = Tables(spark, tables_dir)
    now = run_time(now)
    daily = sales.daily_item_sales(t.order_docs, now)
    today = now.astimezone(dt.timezone.utc).date()
    return reports.reorder_quantities(replenishment(spark, tables_dir), t.links, daily, today)
