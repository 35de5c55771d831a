"""Warehouse and marketplace stock: breakdowns, seeding, reconciliation, depletion.

Remote stock documents are exploded into one row per location and matched
to local rows with equi-joins on (tenant, user product, store), replacing
the per-row remote lookups of an interactive service with one join.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rank import first_per, last_per, of_tenants
from shelfwise.functions.sqltext import truncated_sql, ts_sql
from shelfwise.functions.text import truncated_number
from shelfwise.plans.clock import DEFAULT_RUN_TIME
from shelfwise.schemas import WAREHOUSE_STOCK_COLUMNS

STOCK_KEY = ["tenant_id", "seller_sku", "store_id"]


def _ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


def flatten_stock_locations(docs: DataFrame) -> DataFrame:
    """One row per location of every remote stock document, with position and integer quantity."""
    flat = docs.select("seq", "tenant_id", "user_product_id", F.posexplode("locations").alias("position", "loc"))
    return flat.select("seq", "position", "tenant_id", "user_product_id",
                       F.col("loc.type").alias("type"), F.col("loc.store_id").alias("store_id"),
                       F.col("loc.network_node_id").alias("network_node_id"),
                       F.coalesce(truncated_number(F.col("loc.quantity")), F.lit(0)).cast("bigint").alias("quantity"))


def latest_stock_docs(docs: DataFrame) -> DataFrame:
    """The greatest-seq document per (tenant, user product)."""
    return last_per(docs, ["tenant_id", "user_product_id"], ["seq"])


def latest_locations(docs: DataFrame) -> DataFrame:
    """Locations of each product's latest document."""
    return flatten_stock_locations(latest_stock_docs(docs))


def known_warehouses(warehouses: DataFrame) -> DataFrame:
    """One row per (tenant, store); repeated copies of a warehouse row collapse."""
    return warehouses.groupBy("tenant_id", "store_id").agg(
        F.min("network_node_id").alias("network_node_id"), F.min("description").alias("description"),
        F.min("status").alias("status"))


def warehouse_stock_by_sku(skus: DataFrame, stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per active SKU code: total stock in known warehouses and a per-store breakdown."""
    wh = known_warehouses(warehouses).select("tenant_id", "store_id", "description", "network_node_id")
    rows = (stock.where(F.col("seller_sku").isNotNull())
            .select("tenant_id", F.col("seller_sku").alias("code"), "store_id", "quantity", "synced_at")
            .join(wh, ["tenant_id", "store_id"]))
    per = (rows.groupBy("tenant_id", "code")
           .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("total"),
                F.sort_array(F.collect_list(F.struct(
                    F.col("description"), F.col("store_id"), F.col("network_node_id"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    F.col("synced_at")))).alias("_stores")))
    stores = F.transform("_stores", lambda s: F.struct(
        s["store_id"].alias("store_id"), s["description"].alias("description"),
        s["network_node_id"].alias("network_node_id"), s["quantity"].alias("quantity"),
        s["synced_at"].alias("synced_at")))
    empty = F.array().cast("array<struct<store_id:string,description:string,network_node_id:string,"
                           "quantity:bigint,synced_at:timestamp>>")
    return (skus.where(F.col("active")).select("tenant_id", "code").distinct()
            .join(per, ["tenant_id", "code"], "left")
            .select("tenant_id", "code", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce(stores, empty).alias("stores")))


def fulfillment_stock_by_sku(fulfillment: DataFrame) -> DataFrame:
    """Per (tenant, seller SKU): quantity and sync time of the row with the smallest item id."""
    rep = F.min_by(F.struct("item_id", "quantity", "synced_at"), F.col("item_id"))
    return (fulfillment.where(F.col("seller_sku").isNotNull())
            .groupBy("tenant_id", "seller_sku").agg(rep.alias("r"))
            .select("tenant_id", "seller_sku", "r.item_id", "r.quantity", "r.synced_at"))


def unknown_store_stock(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock rows at stores missing from the tenant's warehouse list, per store."""
    known = warehouses.select("tenant_id", "store_id")
    return (stock.join(known, ["tenant_id", "store_id"], "left_anti")
            .groupBy("tenant_id", "store_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
                 F.countDistinct("seller_sku").cast("bigint").alias("skus")))


class Bootstrap(NamedTuple):
    inserted: DataFrame
    report: DataFrame


def bootstrap_warehouse_stock(tenants: DataFrame, listings: DataFrame, docs: DataFrame, stock: DataFrame,
                              now: dt.datetime) -> Bootstrap:
    """Multi-warehouse tenants: add missing stock rows from remote seller-warehouse locations."""
    multi = tenants.where(F.coalesce("multi_warehouse", F.lit(False))).select("tenant_id")
    products = (listings.join(multi, "tenant_id", "left_semi")
                .where(F.col("seller_sku").isNotNull() & F.col("user_product_id").isNotNull())
                .select("tenant_id", "seller_sku", "user_product_id").distinct())
    locs = products.join(latest_locations(docs), ["tenant_id", "user_product_id"])
    cand = locs.where((F.col("type") == "seller_warehouse") & F.col("store_id").isNotNull() & (F.col("store_id") != ""))
    fresh = (first_per(cand, STOCK_KEY, ["user_product_id", "position"])
             .join(stock.select(*STOCK_KEY), STOCK_KEY, "left_anti"))
    nowc = _ts(now)
    inserted = fresh.select("tenant_id", "seller_sku", "store_id", F.lit(None).cast("string").alias("item_id"),
                            "user_product_id", F.col("user_product_id").alias("inventory_id"), "network_node_id",
                            "quantity", nowc.alias("synced_at"), nowc.alias("created_at"), nowc.alias("updated_at"))
    with_doc = products.join(latest_stock_docs(docs).select("tenant_id", "user_product_id"),
                             ["tenant_id", "user_product_id"], "left_semi")
    n_products = with_doc.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("products"))
    n_locs = locs.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("locations"))
    n_ins = inserted.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("inserted"))
    report = (multi.join(n_products, "tenant_id", "left").join(n_locs, "tenant_id", "left")
              .join(n_ins, "tenant_id", "left")
              .select("tenant_id", F.coalesce("products", F.lit(0)).cast("bigint").alias("products_processed"),
                      F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                      (F.coalesce("locations", F.lit(0)) - F.coalesce("inserted", F.lit(0)))
                      .cast("bigint").alias("ignored")))
    return Bootstrap(inserted, report)


def seed_products(listings: DataFrame, stock: DataFrame) -> DataFrame:
    """Products of tenants with listings but no stock row: distinct (seller SKU, item, user product)."""
    return (of_tenants(listings, stock, "item_id", "left_anti")
            .where(F.col("user_product_id").isNotNull() & F.col("seller_sku").isNotNull())
            .select("tenant_id", "seller_sku", "item_id", "user_product_id").distinct())


def seed_empty_tenants(listings: DataFrame, docs: DataFrame, stock: DataFrame, now: dt.datetime) -> DataFrame:
    """Stock rows for tenants that have none, from every remote location that names a store."""
    products = seed_products(listings, stock)
    cand = (products.join(latest_locations(docs), ["tenant_id", "user_product_id"])
            .where(F.col("store_id").isNotNull() & (F.col("store_id") != "")))
    first = first_per(cand, STOCK_KEY, ["item_id", "position"])
    nowc = _ts(now)
    return first.select("tenant_id", "seller_sku", "store_id", "item_id", "user_product_id",
                        F.lit(None).cast("string").alias("inventory_id"), "network_node_id", "quantity",
                        nowc.alias("synced_at"), nowc.alias("created_at"), nowc.alias("updated_at"))


class Reconciliation(NamedTuple):
    log: DataFrame        # one row per differing remote location
    stock: DataFrame      # warehouse stock after the run
    summary: DataFrame    # per tenant counters


def compare_with_remote(local: DataFrame, docs: DataFrame) -> DataFrame:
    """Differences between local rows and the locations of their product's latest document."""
    locs = latest_locations(docs).select("tenant_id", "user_product_id", "store_id", "position",
                                         F.col("quantity").alias("remote_quantity"))
    rows = local.where(F.col("seller_sku").isNotNull()).select(
        "tenant_id", "seller_sku", "store_id", "item_id", "user_product_id",
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("local_quantity"))
    return (rows.join(locs, ["tenant_id", "user_product_id", "store_id"])
            .where(F.col("remote_quantity") != F.col("local_quantity"))
            .select("tenant_id", "seller_sku", "store_id", "position", "item_id", "user_product_id",
                    "remote_quantity", "local_quantity",
                    (F.col("remote_quantity") - F.col("local_quantity")).alias("difference")))


def apply_corrections(local: DataFrame, log: DataFrame, now: dt.datetime) -> DataFrame:
    """Each row with logged differences takes the remote value of its highest-position one."""
    fix = log.groupBy(*STOCK_KEY).agg(F.max_by("remote_quantity", "position").alias("_new"))
    j = local.join(fix, STOCK_KEY, "left")
    hit = F.col("_new").isNotNull()
    nowc = _ts(now)
    return j.select(*[
        F.when(hit, F.col("_new")).otherwise(F.col("quantity")).cast("bigint").alias("quantity") if c == "quantity"
        else F.when(hit, nowc).otherwise(F.col(c)).alias(c) if c in ("synced_at", "updated_at")
        else F.col(c)
        for c in WAREHOUSE_STOCK_COLUMNS])


def reconcile_stock(tenants: DataFrame, stock: DataFrame, listings: DataFrame, docs: DataFrame,
                    now: dt.datetime) -> Reconciliation:
    """Seed empty tenants, then correct local stock to the remote quantity per store."""
    seeded = seed_empty_tenants(listings, docs, stock, now)
    local = stock.select(*WAREHOUSE_STOCK_COLUMNS).unionByName(seeded.select(*WAREHOUSE_STOCK_COLUMNS))
    log = compare_with_remote(local, docs)
    new_stock = apply_corrections(local, log, now)
    had_stock = stock.select("tenant_id").distinct().withColumn("_had", F.lit(True))
    seed_n = seed_products(listings, stock).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_seed"))
    local_n = (local.where(F.col("seller_sku").isNotNull()).select("tenant_id", "seller_sku", "store_id").distinct()
               .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_local")))
    div = log.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_div"))
    seeded_flag = F.col("_had").isNull()
    summary = (tenants.select("tenant_id").join(had_stock, "tenant_id", "left")
               .join(seed_n, "tenant_id", "left").join(local_n, "tenant_id", "left").join(div, "tenant_id", "left")
               .select("tenant_id", seeded_flag.alias("seeded"),
                       (F.when(seeded_flag, F.coalesce("_seed", F.lit(0))).otherwise(0)
                        + F.coalesce("_local", F.lit(0))).cast("bigint").alias("analysed"),
                       F.coalesce("_div", F.lit(0)).cast("bigint").alias("divergences"),
                       F.coalesce("_div", F.lit(0)).cast("bigint").alias("adjustments")))
    return Reconciliation(log, new_stock, summary)


def deplete_by_node(stock: DataFrame, warehouses: DataFrame, demand: DataFrame, now: dt.datetime):
    """Subtract demand addressed by network node from the matching active warehouse, floored at 0.

    ``demand`` holds (tenant_id, seller_sku, network_node_id, quantity). A
    node resolves to the smallest store id of an ``active`` warehouse of the
    tenant with that node. Returns (new stock, outcome per demand key) where
    the outcome is ``DEPLETED``, ``NO_WAREHOUSE`` or ``NO_STOCK_ROW``.
    """
    from shelfwise.operators.sales import deplete_by_store

    nodes = (warehouses.where(F.col("status") == "active")
             .groupBy("tenant_id", "network_node_id").agg(F.min("store_id").alias("store_id")))
    d = (demand.groupBy("tenant_id", "seller_sku", "network_node_id").agg(F.sum("quantity").alias("quantity"))
         .join(nodes, ["tenant_id", "network_node_id"], "left"))
    has_row = stock.select(*STOCK_KEY).distinct().withColumn("_row", F.lit(True))
    d = d.join(has_row, STOCK_KEY, "left")
    outcome = (F.when(F.col("store_id").isNull(), "NO_WAREHOUSE").when(F.col("_row").isNull(), "NO_STOCK_ROW")
               .otherwise("DEPLETED"))
    outcomes = d.select("tenant_id", "seller_sku", "network_node_id", "store_id", "quantity",
                        outcome.alias("outcome"))
    applied = outcomes.where(F.col("outcome") == "DEPLETED").select("tenant_id", "seller_sku", "store_id", "quantity")
    return deplete_by_store(stock, applied, now), outcomes


def sync_warehouses(warehouses: DataFrame, calls: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert the warehouse list from the fetched store lists; never deletes.

    The last occurrence of a store across calls (call_id, position) wins.
    Updates set node, description, status and ``updated_at``; inserts set
    ``created_at``.
    """
    fetched = calls.where(F.col("kind") == "stores")
    flat = fetched.select("call_id", "tenant_id", F.posexplode("stores").alias("pos", "s"))
    latest = last_per(flat.where(F.col("s.id").isNotNull()).select(
        "tenant_id", "call_id", "pos", F.col("s.id").alias("store_id"), F.col("s.network_node_id").alias("network_node_id"),
        F.col("s.description").alias("description"), F.col("s.status").alias("status")),
        ["tenant_id", "store_id"], ["call_id", "pos"])
    nowc = _ts(now)
    src = latest.select("tenant_id", "store_id", "network_node_id", "description", "status")
    known = warehouses.select("tenant_id", "store_id").distinct().withColumn("_known", F.lit(True))
    upd = src.join(known, ["tenant_id", "store_id"], "left")
    cols = ["tenant_id", "store_id", "network_node_id", "description", "status", "created_at", "updated_at"]
    kept = warehouses.join(src.select("tenant_id", "store_id"), ["tenant_id", "store_id"], "left_anti").select(*cols)
    updated = (warehouses.join(src, ["tenant_id", "store_id"])
               .select("tenant_id", "store_id", src["network_node_id"], src["description"], src["status"],
                       warehouses["created_at"], nowc.alias("updated_at")))
    inserted = (upd.where(F.col("_known").isNull())
                .select("tenant_id", "store_id", "network_node_id", "description", "status",
                        nowc.alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at")))
    return kept.unionByName(updated.select(*cols)).unionByName(inserted)


def closed_store_stock(tenants: DataFrame, stock: DataFrame, calls: DataFrame) -> DataFrame:
    """Stock at stores that the tenant's latest store list doesn't show as active, and the SKUs that sell from them.

    Sales draw from a SKU's first store in text order, whatever its status. Tenants without a store list are left out.
    """
    store = ["tenant_id", "store_id"]
    latest = (calls.where(F.col("kind") == "stores").groupBy("tenant_id")
              .agg(F.max_by(F.struct("stores"), "call_id")["stores"].alias("stores")))
    listed = (latest.select("tenant_id", F.posexplode("stores").alias("pos", "s"))
              .groupBy("tenant_id", F.col("s.id").alias("store_id")).agg(F.max_by(F.struct("s.status"), "pos").alias("_last")))
    first = (stock.where(F.col("seller_sku").isNotNull()).groupBy("tenant_id", "seller_sku")
             .agg(F.min("store_id").alias("store_id")).groupBy(*store).agg(F.count(F.lit(1)).alias("_selling")))
    multi = F.coalesce("multi_warehouse", F.lit(False))
    held = (stock.groupBy(*store).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
            .join(latest.select("tenant_id"), "tenant_id", "left_semi")
            .join(listed, store, "left").join(first, store, "left")
            .join(tenants.select("tenant_id", "multi_warehouse"), "tenant_id", "left"))
    return held.where(~F.coalesce(F.col("_last.status") == "active", F.lit(False))).select(
        *store, F.col("_last").isNotNull().alias("listed"), F.col("_last.status").alias("remote_status"), "units",
        F.when(multi, F.coalesce("_selling", F.lit(0))).otherwise(0).cast("bigint").alias("selling_skus"))


CLOSED_STORE_STOCK_SQL = """
WITH list AS (
    SELECT tenant_id, stores FROM marketplace_calls c WHERE kind = 'stores'
      AND call_id = (SELECT max(call_id) FROM marketplace_calls x WHERE x.kind = 'stores' AND x.tenant_id = c.tenant_id)
),
listed AS (
    SELECT l.tenant_id, t.u.id AS store_id, t.u.status AS status,
           row_number() OVER (PARTITION BY l.tenant_id, t.u.id ORDER BY t.ord DESC) AS rn
    FROM list l, unnest(l.stores) WITH ORDINALITY AS t(u, ord)
),
selling AS (
    SELECT tenant_id, store_id, COUNT(*) AS n FROM (
        SELECT tenant_id, seller_sku, min(store_id) AS store_id FROM warehouse_stock
        WHERE seller_sku IS NOT NULL GROUP BY 1, 2
    ) GROUP BY 1, 2
),
held AS (
    SELECT tenant_id, store_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units FROM warehouse_stock GROUP BY 1, 2
)
SELECT h.tenant_id, h.store_id, r.rn IS NOT NULL AS listed, r.status AS remote_status, h.units,
       CAST(CASE WHEN t.multi_warehouse THEN COALESCE(s.n, 0) ELSE 0 END AS BIGINT) AS selling_skus
FROM held h
JOIN list l ON l.tenant_id = h.tenant_id
LEFT JOIN listed r ON r.tenant_id = h.tenant_id AND r.store_id = h.store_id AND r.rn = 1
LEFT JOIN selling s ON s.tenant_id = h.tenant_id AND s.store_id = h.store_id
LEFT JOIN tenants t ON t.tenant_id = h.tenant_id
WHERE r.status IS DISTINCT FROM 'active'
"""


_NOW_SQL = ts_sql(DEFAULT_RUN_TIME)


def _locations_sql(docs: str) -> str:
    return f"""
    SELECT d.seq, CAST(t.ord - 1 AS INTEGER) AS position, d.tenant_id, d.user_product_id,
           t.u."type" AS "type", t.u.store_id AS store_id, t.u.network_node_id AS network_node_id,
           CAST(COALESCE({truncated_sql('t.u.quantity')}, 0) AS BIGINT) AS quantity
    FROM {docs} d, unnest(d.locations) WITH ORDINALITY AS t(u, ord)"""


FLATTEN_STOCK_LOCATIONS_SQL = _locations_sql("stock_docs")

_LATEST_DOCS_SQL = """
    SELECT * FROM stock_docs d
    WHERE d.seq = (SELECT max(seq) FROM stock_docs x
                   WHERE x.tenant_id = d.tenant_id AND x.user_product_id = d.user_product_id)"""

_LATEST_LOCATIONS_SQL = _locations_sql(f"({_LATEST_DOCS_SQL})")

SEED_EMPTY_TENANTS_SQL = f"""
WITH prod AS (
    SELECT DISTINCT tenant_id, seller_sku, item_id, user_product_id FROM listings
    WHERE user_product_id IS NOT NULL AND seller_sku IS NOT NULL
      AND tenant_id NOT IN (SELECT tenant_id FROM warehouse_stock)
),
cand AS (
    SELECT p.tenant_id, p.seller_sku, l.store_id, p.item_id, p.user_product_id, l.network_node_id, l.quantity,
           row_number() OVER (PARTITION BY p.tenant_id, p.seller_sku, l.store_id ORDER BY p.item_id, l.position) AS rn
    FROM prod p JOIN ({_LATEST_LOCATIONS_SQL}) l
      ON l.tenant_id = p.tenant_id AND l.user_product_id = p.user_product_id
    WHERE l.store_id IS NOT NULL AND l.store_id <> ''
)
SELECT tenant_id, seller_sku, store_id, item_id, user_product_id, CAST(NULL AS VARCHAR) AS inventory_id,
       network_node_id, quantity, {_NOW_SQL} AS synced_at, {_NOW_SQL} AS created_at, {_NOW_SQL} AS updated_at
FROM cand WHERE rn = 1
"""

BOOTSTRAP_WAREHOUSE_STOCK_SQL = f"""
WITH prod AS (
    SELECT DISTINCT c.tenant_id, c.seller_sku, c.user_product_id FROM listings c
    JOIN tenants t ON t.tenant_id = c.tenant_id AND t.multi_warehouse
    WHERE c.user_product_id IS NOT NULL AND c.seller_sku IS NOT NULL
),
cand AS (
    SELECT p.tenant_id, p.seller_sku, l.store_id, p.user_product_id, l.network_node_id, l.quantity,
           row_number() OVER (PARTITION BY p.tenant_id, p.seller_sku, l.store_id
                              ORDER BY p.user_product_id, l.position) AS rn
    FROM prod p JOIN ({_LATEST_LOCATIONS_SQL}) l
      ON l.tenant_id = p.tenant_id AND l.user_product_id = p.user_product_id
    WHERE l."type" = 'seller_warehouse' AND l.store_id IS NOT NULL AND l.store_id <> ''
)
SELECT tenant_id, seller_sku, store_id, CAST(NULL AS VARCHAR) AS item_id, user_product_id,
       user_product_id AS inventory_id, network_node_id, quantity,
       {_NOW_SQL} AS synced_at, {_NOW_SQL} AS created_at, {_NOW_SQL} AS updated_at
FROM cand c WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM warehouse_stock w WHERE w.tenant_id = c.tenant_id AND w.seller_sku = c.seller_sku
                  AND w.store_id = c.store_id)
"""

_LOCAL_SQL = f"""
    SELECT tenant_id, seller_sku, store_id, item_id, user_product_id, inventory_id, network_node_id, quantity,
           synced_at, created_at, updated_at FROM warehouse_stock
    UNION ALL SELECT * FROM ({SEED_EMPTY_TENANTS_SQL})"""

RECONCILE_STOCK_SQL = f"""
SELECT l.tenant_id, l.seller_sku, l.store_id, r.position, l.item_id, l.user_product_id,
       r.quantity AS remote_quantity, CAST(COALESCE(l.quantity, 0) AS BIGINT) AS local_quantity,
       CAST(r.quantity - COALESCE(l.quantity, 0) AS BIGINT) AS difference
FROM ({_LOCAL_SQL}) l
JOIN ({_LATEST_LOCATIONS_SQL}) r
  ON r.tenant_id = l.tenant_id AND r.user_product_id = l.user_product_id AND r.store_id = l.store_id
WHERE l.seller_sku IS NOT NULL AND r.quantity <> COALESCE(l.quantity, 0)
"""

RECONCILED_STOCK_SQL = f"""
WITH fix AS (
    SELECT tenant_id, seller_sku, store_id, arg_max(remote_quantity, position) AS q
    FROM ({RECONCILE_STOCK_SQL}) GROUP BY 1, 2, 3
)
SELECT l.tenant_id, l.seller_sku, l.store_id, l.item_id, l.user_product_id, l.inventory_id, l.network_node_id,
       CAST(CASE WHEN f.q IS NULL THEN l.quantity ELSE f.q END AS BIGINT) AS quantity,
       CASE WHEN f.q IS NULL THEN l.synced_at ELSE {_NOW_SQL} END AS synced_at,
       l.created_at,
       CASE WHEN f.q IS NULL THEN l.updated_at ELSE {_NOW_SQL} END AS updated_at
FROM ({_LOCAL_SQL}) l
LEFT JOIN fix f ON f.tenant_id = l.tenant_id AND f.seller_sku = l.seller_sku AND f.store_id = l.store_id
"""

RECONCILE_SUMMARY_SQL = f"""
WITH had AS (SELECT DISTINCT tenant_id FROM warehouse_stock),
seedp AS (
    SELECT tenant_id, COUNT(*) AS n FROM (
        SELECT DISTINCT tenant_id, seller_sku, item_id, user_product_id FROM listings
        WHERE user_product_id IS NOT NULL AND seller_sku IS NOT NULL
    ) GROUP BY 1
),
loc AS (
    SELECT tenant_id, COUNT(*) AS n FROM (
        SELECT DISTINCT tenant_id, seller_sku, store_id FROM ({_LOCAL_SQL}) WHERE seller_sku IS NOT NULL
    ) GROUP BY 1
),
dv AS (SELECT tenant_id, COUNT(*) AS n FROM ({RECONCILE_STOCK_SQL}) GROUP BY 1)
SELECT t.tenant_id, h.tenant_id IS NULL AS seeded,
       CAST(CASE WHEN h.tenant_id IS NULL THEN COALESCE(s.n, 0) ELSE 0 END + COALESCE(l.n, 0) AS BIGINT) AS analysed,
       CAST(COALESCE(dv.n, 0) AS BIGINT) AS divergences, CAST(COALESCE(dv.n, 0) AS BIGINT) AS adjustments
FROM tenants t
LEFT JOIN had h ON h.tenant_id = t.tenant_id
LEFT JOIN seedp s ON s.tenant_id = t.tenant_id
LEFT JOIN loc l ON l.tenant_id = t.tenant_id
LEFT JOIN dv ON dv.tenant_id = t.tenant_id
"""

WAREHOUSE_STOCK_BY_SKU_SQL = """
WITH wh AS (SELECT DISTINCT tenant_id, store_id, description, network_node_id FROM warehouses),
per AS (
    SELECT w.tenant_id, w.seller_sku AS code, CAST(SUM(COALESCE(w.quantity, 0)) AS BIGINT) AS total,
           list({'store_id': w.store_id, 'description': h.description, 'network_node_id': h.network_node_id,
                 'quantity': CAST(COALESCE(w.quantity, 0) AS BIGINT), 'synced_at': w.synced_at}
                ORDER BY h.description ASC NULLS FIRST, w.store_id, w.quantity, w.synced_at) AS stores
    FROM warehouse_stock w JOIN wh h ON h.tenant_id = w.tenant_id AND h.store_id = w.store_id
    WHERE w.seller_sku IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.tenant_id, s.code, COALESCE(p.total, 0) AS total, COALESCE(p.stores, []) AS stores
FROM (SELECT DISTINCT tenant_id, code FROM skus WHERE active) s
LEFT JOIN per p ON p.tenant_id = s.tenant_id AND p.code = s.code
"""

FULFILLMENT_STOCK_BY_SKU_SQL = """
SELECT tenant_id, seller_sku, item_id, quantity, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, seller_sku ORDER BY item_id) AS rn
    FROM fulfillment_stock WHERE seller_sku IS NOT NULL
) WHERE rn = 1
"""

UNKNOWN_STORE_STOCK_SQL = """
SELECT w.tenant_id, w.store_id, COUNT(*) AS rows, CAST(SUM(COALESCE(w.quantity, 0)) AS BIGINT) AS units,
       COUNT(DISTINCT w.seller_sku) AS skus
FROM warehouse_stock w
WHERE NOT EXISTS (SELECT 1 FROM warehouses h WHERE h.tenant_id = w.tenant_id AND h.store_id = w.store_id)
GROUP BY 1, 2
"""
