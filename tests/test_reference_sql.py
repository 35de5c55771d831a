"""Each job equals its reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from shelfwise.operators import (
    admin,
    catalog,
    groups,
    links,
    listings,
    quality,
    reports,
    requests,
    sales,
    status,
    stock,
)
from shelfwise.plans import admin as admin_jobs
from shelfwise.plans import catalog as catalog_jobs
from shelfwise.plans import listings as listing_jobs
from shelfwise.plans import reports as report_jobs
from shelfwise.plans import sales as sales_jobs
from shelfwise.plans import stock as stock_jobs
from shelfwise.streaming import jobs as stream_jobs
from shelfwise.testing import compare_with_sql

CASES = [
    (report_jobs.replenishment, reports.REPLENISHMENT_SQL),
    (report_jobs.reorder_quantities, reports.REORDER_QUANTITIES_SQL),
    (admin_jobs.tenant_readiness, admin.TENANT_READINESS_SQL),
    (listing_jobs.listing_fetch_gaps, listings.LISTING_FETCH_GAPS_SQL),
    (stock_jobs.closed_store_stock, stock.CLOSED_STORE_STOCK_SQL),
    (catalog_jobs.spelling_conflicts, quality.SPELLING_CONFLICTS_SQL),
    (catalog_jobs.shared_product_groups, groups.SHARED_PRODUCT_GROUPS_SQL),
    (catalog_jobs.receipts, status.SETTLED_STATUS_UPDATES_SQL),
    (report_jobs.sku_sales_totals, catalog.SKU_SALES_TOTALS_SQL),
    (report_jobs.active_skus, catalog.ACTIVE_SKUS_SQL),
    (report_jobs.stock_position, reports.STOCK_POSITION_SQL),
    (report_jobs.listing_stock_report, reports.LISTING_STOCK_REPORT_SQL),
    (listing_jobs.unwrap_items, listings.UNWRAP_ITEMS_SQL),
    (listing_jobs.extract_listing_skus, listings.EXTRACT_LISTING_SKUS_SQL),
    (listing_jobs.classify_logistics, listings.CLASSIFY_LOGISTICS_SQL),
    (listing_jobs.normalize_listings, listings.NORMALIZE_LISTINGS_SQL),
    (listing_jobs.sync_listings, listings.SYNC_LISTINGS_SQL),
    (listing_jobs.listing_cache_diff, listings.LISTING_CACHE_DIFF_SQL),
    (listing_jobs.sync_fulfillment_stock, listings.SYNC_FULFILLMENT_STOCK_SQL),
    (sales_jobs.flatten_order_lines, sales.FLATTEN_ORDER_LINES_SQL),
    (sales_jobs.daily_item_sales, sales.DAILY_ITEM_SALES_SQL),
    (sales_jobs.cancelled_recorded_orders, sales.CANCELLED_RECORDED_ORDERS_SQL),
    (sales_jobs.top_selling_items, sales.TOP_SELLING_ITEMS_SQL),
    (sales_jobs.quarantine_order_docs, sales.QUARANTINE_ORDER_DOCS_SQL),
    (stock_jobs.flatten_stock_locations, stock.FLATTEN_STOCK_LOCATIONS_SQL),
    (stock_jobs.warehouse_stock_by_sku, stock.WAREHOUSE_STOCK_BY_SKU_SQL),
    (stock_jobs.fulfillment_stock_by_sku, stock.FULFILLMENT_STOCK_BY_SKU_SQL),
    (stock_jobs.unknown_store_stock, stock.UNKNOWN_STORE_STOCK_SQL),
    (stock_jobs.bootstrap_warehouse_stock, stock.BOOTSTRAP_WAREHOUSE_STOCK_SQL),
    (stock_jobs.seed_empty_tenants, stock.SEED_EMPTY_TENANTS_SQL),
    (stock_jobs.reconcile_stock, stock.RECONCILE_STOCK_SQL),
    (stock_jobs.reconciled_stock, stock.RECONCILED_STOCK_SQL),
    (stock_jobs.reconcile_summary, stock.RECONCILE_SUMMARY_SQL),
    (catalog_jobs.parse_requests, requests.PARSE_REQUESTS_SQL),
    (catalog_jobs.auto_link, links.AUTO_LINK_SQL),
    (catalog_jobs.sku_links, links.SKU_LINKS_SQL),
    (catalog_jobs.dangling_links, links.DANGLING_LINKS_SQL),
    (catalog_jobs.unlinked_listing_candidates, links.UNLINKED_LISTING_CANDIDATES_SQL),
    (catalog_jobs.state_key_check, quality.STATE_KEY_CHECK_SQL),
    (stream_jobs.stream_new_sale_lines, stream_jobs.STREAM_NEW_SALE_LINES_SQL),
    (stream_jobs.stream_listing_cache, stream_jobs.STREAM_LISTING_CACHE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare_with_sql(spark, job(spark, sf001), sql, sf001)
    assert ok, msg


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    ok, msg = compare_with_sql(spark, job(spark, odd), sql, odd)
    assert ok, msg


def test_sorted_reports_keep_their_order(spark, sf001):
    rows = report_jobs.replenishment(spark, sf001).collect()
    keys = [(r.balance, r.sku_id) for r in rows]
    assert keys == sorted(keys)
