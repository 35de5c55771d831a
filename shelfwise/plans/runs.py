"""Jobs that change state: each acts at `now`, writes its tables as one run and returns the run's folder.

All take ``(spark, tables_dir, runs_dir, now)``. They read the tables as earlier runs under ``runs_dir`` left them.
A run repeated for the same time changes nothing once it completed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.rank import of_tenants
from shelfwise.operators import catchup, imports, links, listings, replay, reports, requests, sales, stock
from shelfwise.session import checkpoint_root
from shelfwise.sources.runs import Run, RunTables


def _start(spark: SparkSession, tables_dir: str, runs_dir: str, job: str, now: dt.datetime) -> tuple[RunTables, Run]:
    checkpoint_root(spark)  # some steps store their results there
    tables = RunTables(spark, tables_dir, runs_dir)
    return tables, Run(tables, job, now)


def _stamp(df: DataFrame, now: dt.datetime) -> DataFrame:
    return df.withColumn("created_at", F.lit(now).cast("timestamp"))


def _sales(t: RunTables, run: Run, now: dt.datetime, lookback_minutes: int) -> None:
    window = sales.sales_window(t.tenants, t.sales_cursor, now, lookback_minutes)
    new = run.write(sales.new_sale_lines(t.order_docs, t.sales_ledger, window, now), "new_lines")
    attributed = sales.attribute_sales(new, t.links, t.skus, t.listings)
    lines = run.write(sales.allocate_sales(attributed, t.tenants, t.warehouse_stock), "sales_lines")
    run.write(sales.sales_run_report(lines, t.tenants, window), "sales_run_report")
    run.write(sales.late_paid_orders(t.order_docs, t.sales_ledger, window, now), "late_orders")
    run.write(sales.pending_sale_lines(new, lines), "pending_lines")
    run.write(sales.deplete_stock_by_sales(t.warehouse_stock, lines, now), "warehouse_stock", "replaced")
    run.write(lines, "sales_ledger", "appended")
    run.write(_cursor(t, now), "sales_cursor", "replaced")


def _cursor(t: RunTables, now: dt.datetime) -> DataFrame:
    return t.tenants.select("tenant_id", F.lit(now).cast("timestamp").alias("last_run"))


def run_sales(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime,
              lookback_minutes: int = 120) -> str:
    """Record new paid lines: ledger, warehouse stock and every tenant's cursor change together."""
    t, run = _start(spark, tables_dir, runs_dir, "sales", now)
    if run.done:
        return run.folder
    _sales(t, run, now, lookback_minutes)
    return run.finish()


def run_missed_sales(spark: SparkSession, tables_dir: str, runs_dir: str, run_times: Sequence[dt.datetime],
                     lookback_minutes: int = 120) -> str:
    """Make up for the sales runs of past times: ledger, stock and cursor end as if each had run in its turn."""
    t, run = _start(spark, tables_dir, runs_dir, "missed-sales", run_times[-1])
    if run.done:
        return run.folder
    result = catchup.missed_sales(t.order_docs, t.sales_ledger, t.tenants, t.links, t.skus, t.listings,
                                  t.warehouse_stock, run_times, lookback_minutes)
    lines = run.write(result.lines, "sales_lines")
    run.write(result.stock, "warehouse_stock", "replaced")
    run.write(lines, "sales_ledger", "appended")
    run.write(_cursor(t, run_times[-1]), "sales_cursor", "replaced")
    return run.finish()


def _reconciliation(t: RunTables, run: Run, now: dt.datetime) -> None:
    result = stock.reconcile_stock(t.tenants, t.warehouse_stock, t.listings, t.stock_docs, now)
    run.write(_stamp(result.log, now), "reconciliation_log", "appended")
    run.write(result.summary, "reconcile_summary")
    run.write(result.stock, "warehouse_stock", "replaced")


def run_reconciliation(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Correct warehouse stock to the remote quantities and append the differences to the log."""
    t, run = _start(spark, tables_dir, runs_dir, "reconciliation", now)
    if run.done:
        return run.folder
    _reconciliation(t, run, now)
    return run.finish()


def run_night(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime,
              cursor: DataFrame | None = None, lookback_minutes: int = 120) -> str:
    """The whole night as one run: refresh listings, reconcile stock, apply sales, report what to reorder.

    Each step reads what the ones before it wrote. All of it becomes current state together, so a night that breaks
    off changes nothing and can be repeated. cursor (tenant_id, last_run) replaces the stored times of the last sales
    runs. The report is the run's table `replenishment`.
    """
    t, run = _start(spark, tables_dir, runs_dir, "night", now)
    if run.done:
        return run.folder
    if cursor is not None:
        t.set("sales_cursor", cursor)
    refresh = listings.sync_listings(t.listings, t.listing_envelopes, now)
    run.write(refresh.report, "listing_sync_report")
    run.write(refresh.listings, "listings", "replaced")
    _reconciliation(t, run, now)
    # Sales replace the stock again, under the same name: keep what they read apart.
    t.set("warehouse_stock", run.write(t.warehouse_stock, "reconciled_stock"))
    _sales(t, run, now, lookback_minutes)
    report = reports.replenishment(t.skus, t.links, t.sales_ledger, t.tenants, t.warehouse_stock, t.listings)
    run.write(report, "replenishment")
    return run.finish()


def run_requests(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Apply the request log in order: SKUs, links and warehouse stock change together.

    Also writes the outcome of each request and one outbound message for each accepted stock setting.
    """
    t, run = _start(spark, tables_dir, runs_dir, "requests", now)
    if run.done:
        return run.folder
    result = replay.replay_requests(requests.parsed_requests(t.requests), t.skus, t.links, t.listings,
                                    t.warehouse_stock, t.warehouses)
    run.write(result.outcomes, "request_outcomes")
    run.write(result.outbox, "stock_outbox")
    run.write(result.skus, "skus", "replaced")
    run.write(result.links, "links", "replaced")
    run.write(result.stock, "warehouse_stock", "replaced")
    return run.finish()


def run_bootstrap(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Add missing warehouse stock rows from remote documents, with a report per tenant."""
    t, run = _start(spark, tables_dir, runs_dir, "bootstrap", now)
    if run.done:
        return run.folder
    result = stock.bootstrap_warehouse_stock(t.tenants, t.listings, t.stock_docs, t.warehouse_stock, now)
    run.write(result.inserted, "warehouse_stock", "appended")
    run.write(result.report, "bootstrap_report")
    return run.finish()


def run_listing_refresh(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime,
                        only_complete: bool = False) -> str:
    """Refresh the listing cache and marketplace-held stock, with reports per tenant.

    only_complete: leave tenants as they are whose fetch missed a listing that the marketplace's search names.
    """
    t, run = _start(spark, tables_dir, runs_dir, "listing-refresh", now)
    if run.done:
        return run.folder
    fetched = t.listing_envelopes
    gaps = listings.listing_fetch_gaps(t.marketplace_calls, fetched, t.listings, t.links)
    incomplete = run.write(gaps.tenants, "listing_fetch_report").where("not complete")
    if only_complete:
        fetched = of_tenants(fetched, incomplete, "seq", "left_anti")
    refresh = listings.sync_listings(t.listings, fetched, now)
    held = listings.sync_fulfillment_stock(t.fulfillment_stock, t.listings, fetched, now)
    run.write(refresh.listings, "listings", "replaced")
    run.write(refresh.report, "listing_sync_report")
    run.write(held.fulfillment_stock, "fulfillment_stock", "replaced")
    run.write(held.report, "fulfillment_sync_report")
    return run.finish()


def run_auto_link(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Link listings to the SKUs their seller SKU names, with the number of new links per SKU."""
    t, run = _start(spark, tables_dir, runs_dir, "auto-link", now)
    if run.done:
        return run.folder
    result = links.auto_link(t.skus, t.listings, t.links)
    run.write(result.links, "links", "replaced")
    run.write(result.summary, "auto_link_summary")
    return run.finish()


def run_quarantine(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Write order documents that a sales run cannot use fully apart from the clean feed."""
    t, run = _start(spark, tables_dir, runs_dir, "quarantine", now)
    if run.done:
        return run.folder
    found = run.write(sales.quarantine_order_docs(t.order_docs), "quarantined_order_docs")
    run.write(t.order_docs.join(found.select("seq"), "seq", "left_anti"), "clean_order_docs")
    return run.finish()


def run_imports(spark: SparkSession, tables_dir: str, runs_dir: str, now: dt.datetime) -> str:
    """Apply every confirmed SKU upload, with a report per upload."""
    t, run = _start(spark, tables_dir, runs_dir, "imports", now)
    if run.done:
        return run.folder
    commands = requests.parsed_requests(t.requests)
    result = imports.import_skus(commands, t.skus)
    run.write(result.skus, "skus", "replaced")
    run.write(result.report, "import_run_report")
    run.write(imports.preview_counts(imports.preview_import(commands, t.skus)), "import_preview_counts")
    return run.finish()
