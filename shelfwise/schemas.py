"""Typed schemas of the state tables, raw feeds and command outputs.

Tables are read with these schemas so that every job sees the same types
whatever the writer inferred, and so that scans only read the columns a
plan asks for.
"""

from __future__ import annotations

TABLE_DDL = {
    "tenants": "tenant_id BIGINT, name STRING, active BOOLEAN, created_at TIMESTAMP, multi_warehouse BOOLEAN",
    "warehouses": ("tenant_id BIGINT, store_id STRING, network_node_id STRING, description STRING, "
                   "status STRING, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "skus": ("sku_id BIGINT, tenant_id BIGINT, code STRING, name STRING, central_stock BIGINT, "
             "min_stock BIGINT, active BOOLEAN, updated_at TIMESTAMP"),
    "links": "item_id STRING, tenant_id BIGINT, sku_id BIGINT, variation_id STRING, origin STRING",
    "listings": ("item_id STRING, tenant_id BIGINT, user_product_id STRING, inventory_id STRING, "
                 "title STRING, seller_sku STRING, is_catalog BOOLEAN, listing_type STRING, status STRING, "
                 "status_raw STRING, price DECIMAL(18,2), available_quantity BIGINT, logistic_type STRING, "
                 "is_fulfillment BOOLEAN, updated_at TIMESTAMP"),
    "listing_envelopes": (
        "seq BIGINT, tenant_id BIGINT, code INT, fetched_at TIMESTAMP, body STRUCT<id: STRING, "
        "title: STRING, status: STRING, price: DECIMAL(18,2), available_quantity: STRING, "
        "user_product_id: STRING, catalog_product_id: STRING, tags: ARRAY<STRING>, "
        "shipping: STRUCT<logistic_type: STRING>, variations: ARRAY<STRUCT<seller_custom_field: STRING>>, "
        "attributes: ARRAY<STRUCT<id: STRING, value_name: STRING>>>"),
    "warehouse_stock": (
        "tenant_id BIGINT, seller_sku STRING, store_id STRING, item_id STRING, user_product_id STRING, "
        "inventory_id STRING, network_node_id STRING, quantity BIGINT, synced_at TIMESTAMP, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"),
    "fulfillment_stock": (
        "item_id STRING, tenant_id BIGINT, seller_sku STRING, quantity BIGINT, logistic_type STRING, "
        "synced_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "stock_docs": (
        "seq BIGINT, tenant_id BIGINT, user_product_id STRING, fetched_at TIMESTAMP, "
        "locations ARRAY<STRUCT<type: STRING, store_id: STRING, network_node_id: STRING, quantity: STRING>>"),
    "order_docs": (
        "seq BIGINT, tenant_id BIGINT, id STRING, status STRING, date_created STRING, landed_at TIMESTAMP, "
        "order_items ARRAY<STRUCT<item: STRUCT<id: STRING>, quantity: STRING>>"),
    "sales_ledger": "tenant_id BIGINT, order_id STRING, item_id STRING, quantity BIGINT",
    "requests": ("seq BIGINT, tenant_id BIGINT, method STRING, path STRING, received_at TIMESTAMP, "
                 "body STRING, file_name STRING, content BINARY"),
    "users": ("user_id BIGINT, tenant_id BIGINT, name STRING, email STRING, role STRING, active BOOLEAN, "
              "created_at TIMESTAMP"),
    "connections": ("connection_id BIGINT, tenant_id BIGINT, account_id STRING, nickname STRING, "
                    "expires_at TIMESTAMP, has_refresh_token BOOLEAN, updated_at TIMESTAMP"),
    "runs": ("run_id BIGINT, tenant_id BIGINT, type STRING, status STRING, created_at TIMESTAMP, "
             "started_at TIMESTAMP, finished_at TIMESTAMP, result_json STRING, error STRING"),
    "marketplace_calls": (
        "call_id BIGINT, tenant_id BIGINT, kind STRING, received_at TIMESTAMP, stores ARRAY<STRUCT<id: STRING, "
        "network_node_id: STRING, description: STRING, status: STRING>>, page_offset INT, items ARRAY<STRING>, "
        "request_seq BIGINT, item_id STRING, http_status INT, error STRING"),
    # State the jobs write themselves.
    "sales_cursor": "tenant_id BIGINT, last_run TIMESTAMP",
    "reconciliation_log": (
        "tenant_id BIGINT, seller_sku STRING, store_id STRING, position INT, item_id STRING, "
        "user_product_id STRING, remote_quantity BIGINT, local_quantity BIGINT, difference BIGINT, "
        "created_at TIMESTAMP"),
}


def schema(name: str) -> str:
    """DDL schema string of a known table (accepted by readers and createDataFrame)."""
    return TABLE_DDL[name]


WAREHOUSE_STOCK_COLUMNS = [
    "tenant_id", "seller_sku", "store_id", "item_id", "user_product_id", "inventory_id",
    "network_node_id", "quantity", "synced_at", "created_at", "updated_at",
]
LISTING_COLUMNS = [
    "tenant_id", "item_id", "user_product_id", "inventory_id", "title", "seller_sku", "is_catalog",
    "listing_type", "status", "status_raw", "price", "available_quantity", "logistic_type",
    "is_fulfillment", "updated_at",
]
