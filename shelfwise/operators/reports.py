"""Stock reports: what to reorder, stock per listing, every pool per SKU.

Correlated sums of the original report are computed once per key and
joined back (Catalyst does not share a repeated subquery), and every join
carries the tenant so equal codes of different sellers never meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.catalog import SKU_SALES_TOTALS_SQL, sku_sales_totals
from shelfwise.operators.sales import DAILY_ITEM_SALES_SQL

REPLENISHMENT_SQL = f"""
WITH totals AS ({SKU_SALES_TOTALS_SQL}),
flags AS (
    SELECT l.tenant_id, l.sku_id, bool_or(c.item_id IS NOT NULL) AS any_cached
    FROM links l
    LEFT JOIN listings c ON c.tenant_id = l.tenant_id AND c.item_id = l.item_id
    GROUP BY l.tenant_id, l.sku_id
),
wh AS (
    SELECT tenant_id, seller_sku, SUM(quantity) AS units
    FROM warehouse_stock GROUP BY tenant_id, seller_sku
),
r AS (
    SELECT t.tenant_id, t.sku_id, t.code, t.name,
           CAST(CASE WHEN COALESCE(tn.multi_warehouse, false) THEN COALESCE(wh.units, 0)
                     ELSE COALESCE(t.central_stock, 0) END AS BIGINT) AS stock,
           t.total_sold AS sold,
           CAST(COALESCE(t.min_stock, 0) AS BIGINT) AS min_stock
    FROM totals t
    LEFT JOIN flags f ON f.tenant_id = t.tenant_id AND f.sku_id = t.sku_id
    LEFT JOIN tenants tn ON tn.tenant_id = t.tenant_id
    LEFT JOIN wh ON wh.tenant_id = t.tenant_id AND wh.seller_sku = t.code
    WHERE f.any_cached IS NULL OR f.any_cached
)
SELECT tenant_id, sku_id, code, name, stock, sold, CAST(stock - sold AS BIGINT) AS balance, min_stock,
       CASE WHEN stock - sold <= min_stock THEN 'REPOR' ELSE 'OK' END AS status
FROM r
ORDER BY balance, sku_id
"""

STOCK_POSITION_SQL = f"""
WITH totals AS ({SKU_SALES_TOTALS_SQL}),
wh AS (SELECT tenant_id, seller_sku, SUM(quantity) AS units FROM warehouse_stock GROUP BY 1, 2),
ful AS (
    SELECT l.tenant_id, l.sku_id, SUM(f.quantity) AS units
    FROM links l JOIN fulfillment_stock f ON f.tenant_id = l.tenant_id AND f.item_id = l.item_id
    GROUP BY 1, 2
),
lk AS (SELECT tenant_id, sku_id, COUNT(*) AS n FROM links GROUP BY 1, 2)
SELECT t.tenant_id, t.sku_id, t.code,
       CAST(COALESCE(t.central_stock, 0) AS BIGINT) AS central,
       CAST(COALESCE(wh.units, 0) AS BIGINT) AS warehouse,
       CAST(COALESCE(ful.units, 0) AS BIGINT) AS fulfillment,
       t.total_sold AS sold,
       CAST(COALESCE(lk.n, 0) AS BIGINT) AS linked_items
FROM totals t
LEFT JOIN wh ON wh.tenant_id = t.tenant_id AND wh.seller_sku = t.code
LEFT JOIN ful ON ful.tenant_id = t.tenant_id AND ful.sku_id = t.sku_id
LEFT JOIN lk ON lk.tenant_id = t.tenant_id AND lk.sku_id = t.sku_id
"""

LISTING_STOCK_REPORT_SQL = """
WITH wh AS (SELECT tenant_id, seller_sku, SUM(quantity) AS units FROM warehouse_stock GROUP BY 1, 2),
sk AS (
    SELECT l.tenant_id, l.item_id, s.code, s.name,
           CAST(COALESCE(wh.units, 0) AS BIGINT) AS warehouse_stock,
           CAST(COALESCE(s.central_stock, 0) AS BIGINT) AS central_stock
    FROM links l
    JOIN skus s ON s.tenant_id = l.tenant_id AND s.sku_id = l.sku_id AND s.active
    LEFT JOIN wh ON wh.tenant_id = s.tenant_id AND wh.seller_sku = s.code
)
SELECT c.tenant_id, c.item_id, c.title, c.seller_sku, c.listing_type, c.is_catalog, c.status, c.price,
       c.is_fulfillment, c.logistic_type,
       CAST(COALESCE(f.quantity, 0) AS BIGINT) AS fulfillment_stock,
       CAST(COALESCE(sk.warehouse_stock, 0) AS BIGINT) AS warehouse_stock,
       CAST(COALESCE(f.quantity, 0) + COALESCE(sk.warehouse_stock, 0) AS BIGINT) AS total_stock,
       CASE WHEN sk.item_id IS NULL THEN NULL
            ELSE {'code': sk.code, 'name': sk.name, 'warehouse_stock': sk.warehouse_stock,
                  'central_stock': sk.central_stock} END AS sku,
       CASE WHEN sk.item_id IS NULL THEN 'VINCULAR' ELSE 'DESVINCULAR' END AS action
FROM listings c
LEFT JOIN fulfillment_stock f ON f.tenant_id = c.tenant_id AND f.item_id = c.item_id
LEFT JOIN sk ON sk.tenant_id = c.tenant_id AND sk.item_id = c.item_id
ORDER BY c.title, c.item_id
"""


def warehouse_units_per_code(stock: DataFrame) -> DataFrame:
    """Warehouse units per (tenant, seller SKU) over all stores; NULL quantities ignored."""
    return (stock.groupBy("tenant_id", "seller_sku")
            .agg(F.sum("quantity").alias("warehouse_units"))
            .withColumnRenamed("seller_sku", "code"))


def sku_link_flags(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (tenant, sku_id) with links: whether any linked item is in the listing cache."""
    cached = listings.select("tenant_id", "item_id").withColumn("_cached", F.lit(True))
    return (links.select("tenant_id", "item_id", "sku_id")
            .join(cached, ["tenant_id", "item_id"], "left")
            .groupBy("tenant_id", "sku_id")
            .agg(F.bool_or(F.coalesce("_cached", F.lit(False))).alias("any_cached")))


def replenishment_from_totals(totals: DataFrame, tenants: DataFrame, stock: DataFrame,
                              links: DataFrame, listings: DataFrame) -> DataFrame:
    """Reorder report from per-SKU sales totals.

    Stock is the warehouse sum for multi-warehouse tenants, else central
    stock. ``balance = stock - sold``; ``REPOR`` when balance <= minimum.
    SKUs whose links all dangle (no linked item is cached) are left out;
    SKUs without links are kept.
    """
    mode = tenants.select("tenant_id", F.coalesce("multi_warehouse", F.lit(False)).alias("multi_warehouse"))
    flags = sku_link_flags(links, listings)
    wh = warehouse_units_per_code(stock)
    r = (totals
         .join(flags, ["tenant_id", "sku_id"], "left")
         .where(F.col("any_cached").isNull() | F.col("any_cached"))
         .join(mode, "tenant_id", "left")
         .join(wh, ["tenant_id", "code"], "left"))
    stock_col = F.when(F.coalesce("multi_warehouse", F.lit(False)), F.coalesce("warehouse_units", F.lit(0))) \
        .otherwise(F.coalesce("central_stock", F.lit(0))).cast("bigint")
    r = r.select("tenant_id", "sku_id", "code", "name", stock_col.alias("stock"),
                 F.col("total_sold").alias("sold"),
                 F.coalesce("min_stock", F.lit(0)).cast("bigint").alias("min_stock"))
    r = r.withColumn("balance", (F.col("stock") - F.col("sold")).cast("bigint"))
    return (r.select("tenant_id", "sku_id", "code", "name", "stock", "sold", "balance", "min_stock",
                     F.when(F.col("balance") <= F.col("min_stock"), "REPOR").otherwise("OK").alias("status"))
            .orderBy("balance", "sku_id"))


def replenishment(skus: DataFrame, links: DataFrame, ledger: DataFrame, tenants: DataFrame,
                  stock: DataFrame, listings: DataFrame) -> DataFrame:
    """Which SKUs need reordering, for all tenants."""
    totals = sku_sales_totals(skus, links, ledger)
    return replenishment_from_totals(totals, tenants, stock, links, listings)


def stock_position(skus: DataFrame, links: DataFrame, stock: DataFrame,
                   fulfillment: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per active SKU: central, own-warehouse and marketplace-held stock, units sold, linked items."""
    totals = sku_sales_totals(skus, links, ledger)
    wh = warehouse_units_per_code(stock)
    lk = links.select("tenant_id", "item_id", "sku_id")
    ful = (fulfillment.select("tenant_id", "item_id", "quantity")
           .join(lk, ["tenant_id", "item_id"])
           .groupBy("tenant_id", "sku_id").agg(F.sum("quantity").alias("ful_units")))
    counts = lk.groupBy("tenant_id", "sku_id").agg(F.count(F.lit(1)).alias("linked_items"))
    return (totals.join(wh, ["tenant_id", "code"], "left")
            .join(ful, ["tenant_id", "sku_id"], "left")
            .join(counts, ["tenant_id", "sku_id"], "left")
            .select("tenant_id", "sku_id", "code",
                    F.coalesce("central_stock", F.lit(0)).cast("bigint").alias("central"),
                    F.coalesce("warehouse_units", F.lit(0)).cast("bigint").alias("warehouse"),
                    F.coalesce("ful_units", F.lit(0)).cast("bigint").alias("fulfillment"),
                    F.col("total_sold").alias("sold"),
                    F.coalesce("linked_items", F.lit(0)).cast("bigint").alias("linked_items")))


def listing_stock_report(listings: DataFrame, fulfillment: DataFrame, links: DataFrame,
                         skus: DataFrame, stock: DataFrame) -> DataFrame:
    """Per cached listing: fulfillment and warehouse stock, SKU summary and link action."""
    wh = warehouse_units_per_code(stock)
    linked = (links.select("tenant_id", "item_id", "sku_id")
              .join(skus.where(F.col("active")).select("tenant_id", "sku_id", "code", "name", "central_stock"),
                    ["tenant_id", "sku_id"])
              .join(wh, ["tenant_id", "code"], "left")
              .select("tenant_id", "item_id",
                      F.struct(F.col("code"), F.col("name"),
                               F.coalesce("warehouse_units", F.lit(0)).cast("bigint").alias("warehouse_stock"),
                               F.coalesce("central_stock", F.lit(0)).cast("bigint").alias("central_stock"))
                      .alias("sku")))
    ful = fulfillment.select("tenant_id", "item_id", F.col("quantity").alias("_ful"))
    r = (listings.join(ful, ["tenant_id", "item_id"], "left")
         .join(linked, ["tenant_id", "item_id"], "left"))
    fs = F.coalesce("_ful", F.lit(0)).cast("bigint")
    ws = F.coalesce(F.col("sku.warehouse_stock"), F.lit(0)).cast("bigint")
    return (r.select("tenant_id", "item_id", "title", "seller_sku", "listing_type", "is_catalog", "status",
                     "price", "is_fulfillment", "logistic_type",
                     fs.alias("fulfillment_stock"), ws.alias("warehouse_stock"),
                     (fs + ws).alias("total_stock"), "sku",
                     F.when(F.col("sku").isNotNull(), "DESVINCULAR").otherwise("VINCULAR").alias("action"))
            .orderBy("title", "item_id"))


# Days of past sales that a reorder is to last for.
REORDER_DAYS = 30


def reorder_quantities(report: DataFrame, links: DataFrame, daily_sales: DataFrame, today: dt.date) -> DataFrame:
    """How much of each SKU to reorder, and how many days its balance lasts at the pace of the last 30 days.

    report: the reorder report. daily_sales: units per listing and day; the days before `today` count, those without
    sales included. An order lifts the balance to the minimum stock plus another 30 days of such sales.
    """
    day = F.col("day")
    recent = daily_sales.where((day >= F.lit(today - dt.timedelta(days=REORDER_DAYS))) & (day < F.lit(today)))
    units = (recent.groupBy("tenant_id", "item_id").agg(F.sum("units").alias("units"))
             .join(links.select("tenant_id", "item_id", "sku_id"), ["tenant_id", "item_id"])
             .groupBy("tenant_id", "sku_id").agg(F.sum("units").alias("_sold")))
    sold = F.col("sold_30_days")
    pace = sold / F.lit(float(REORDER_DAYS))
    return (report.join(units, ["tenant_id", "sku_id"], "left")
            .withColumn("sold_30_days", F.coalesce("_sold", F.lit(0)).cast("bigint"))
            .select("tenant_id", "sku_id", "code", "balance", "min_stock", "status", "sold_30_days",
                    F.when(sold > 0, F.greatest("balance", F.lit(0)) / pace).alias("days_left"),
                    F.greatest(F.col("min_stock") + sold - F.col("balance"), F.lit(0)).alias("order_units")))


REORDER_QUANTITIES_SQL = f"""
WITH recent AS (
    SELECT l.tenant_id, l.sku_id, SUM(d.units) AS units
    FROM ({DAILY_ITEM_SALES_SQL}) d JOIN links l ON l.tenant_id = d.tenant_id AND l.item_id = d.item_id
    WHERE d.day BETWEEN DATE '2026-12-02' AND DATE '2026-12-31' GROUP BY 1, 2
),
r AS (
    SELECT p.*, CAST(COALESCE(s.units, 0) AS BIGINT) AS n
    FROM ({REPLENISHMENT_SQL}) p LEFT JOIN recent s ON s.tenant_id = p.tenant_id AND s.sku_id = p.sku_id
)
SELECT tenant_id, sku_id, code, balance, min_stock, status, n AS sold_30_days,
       CASE WHEN n > 0 THEN greatest(balance, 0) / (n / 30.0::DOUBLE) END AS days_left,
       greatest(min_stock + n - balance, 0) AS order_units
FROM r
"""
