"""Sales jobs over a table folder.

Query helpers take ``(spark, tables_dir)`` plus optional run parameters; the
per-tenant sales cursor is read from the folder's ``sales_cursor`` table
(absent means no tenant has run yet) unless a cursor DataFrame is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catchup
from shelfwise.operators import forecast
from shelfwise.operators import sales as ops
from shelfwise.plans.clock import run_time
from shelfwise.sources.tables import Tables


def _cursor(t: Tables, cursor: DataFrame | None) -> DataFrame:
    return cursor if cursor is not None else t.optional("sales_cursor")


def _window(t: Tables, now: dt.datetime, cursor: DataFrame | None, lookback_minutes: int) -> DataFrame:
    return ops.sales_window(t.tenants, _cursor(t, cursor), now, lookback_minutes)


def sales_window(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                 cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _window(t, run_time(now), cursor, lookback_minutes)


def paid_orders_since(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                      cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    now = run_time(now)
    return ops.paid_orders_since(t.order_docs, _window(t, now, cursor, lookback_minutes), now)


def flatten_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_order_lines(Tables(spark, tables_dir).order_docs)


def new_sale_lines(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                   cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    now = run_time(now)
    return ops.new_sale_lines(t.order_docs, t.sales_ledger, _window(t, now, cursor, lookback_minutes), now)


def attribute_sales(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                    cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = new_sale_lines(spark, tables_dir, now, cursor, lookback_minutes)
    return ops.attribute_sales(lines, t.links, t.skus, t.listings)


def pending_sale_lines(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                       cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = new_sale_lines(spark, tables_dir, now, cursor, lookback_minutes)
    return ops.pending_sale_lines(lines, ops.attribute_sales(lines, t.links, t.skus, t.listings))


def allocate_sales(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                   cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    t = Tables(spark, tables_dir)
    attributed = attribute_sales(spark, tables_dir, now, cursor, lookback_minutes)
    return ops.allocate_sales(attributed, t.tenants, t.warehouse_stock)


def sales_run(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
              cursor: DataFrame | None = None, lookback_minutes: int = 120) -> ops.SalesRun:
    t = Tables(spark, tables_dir)
    return ops.process_sales(t.order_docs, t.sales_ledger, t.tenants, _cursor(t, cursor), t.links, t.skus,
                             t.listings, t.warehouse_stock, run_time(now), lookback_minutes)


def process_sales(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                  cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    """Lines a sales run records (one per attributed new line)."""
    return sales_run(spark, tables_dir, now, cursor, lookback_minutes).lines


def deplete_stock_by_sales(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                           cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    return sales_run(spark, tables_dir, now, cursor, lookback_minutes).stock


def sales_run_report(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                     cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    return sales_run(spark, tables_dir, now, cursor, lookback_minutes).report


def late_paid_orders(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                     cursor: DataFrame | None = None, lookback_minutes: int = 120) -> DataFrame:
    return sales_run(spark, tables_dir, now, cursor, lookback_minutes).late_orders


def daily_item_sales(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return ops.daily_item_sales(Tables(spark, tables_dir).order_docs, run_time(now))


def demand_forecast(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Expected units of each listing in a month, beside those of the month before and of the month itself."""
    return forecast.demand_forecast(daily_item_sales(spark, tables_dir), month)


def cancelled_recorded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cancelled_recorded_orders(t.sales_ledger, t.order_docs)


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_orders(Tables(spark, tables_dir).order_docs)


def top_selling_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_selling_items(Tables(spark, tables_dir).sales_ledger)


def quarantine_order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantine_order_docs(Tables(spark, tables_dir).order_docs)


# Runs that are made up for: one a day at midnight UTC.
MISSED_RUNS = [dt.datetime(2026, 12, 8, tzinfo=dt.timezone.utc) + dt.timedelta(days=k) for k in range(34)]


def daily_sales_runs(spark: SparkSession, tables_dir: str, run_times: list[dt.datetime] | None = None) -> DataFrame:
    """Lines that missed daily sales runs record, each with its run and the stock left after it."""
    t = Tables(spark, tables_dir)
    return catchup.missed_sales(t.order_docs, t.sales_ledger, t.tenants, t.links, t.skus, t.listings,
                                t.warehouse_stock, run_times or MISSED_RUNS).lines
