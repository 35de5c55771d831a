"""SKU catalog: listing, sales totals and the catalog change requests.

Change requests are applied "one at a time in seq order" in meaning, but
never in execution: each operator works out, per key, which command wins
and what state it saw, with windows and joins over all tenants at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ACTIVE_SKUS_SQL = """
SELECT tenant_id, sku_id, code, name,
       CAST(COALESCE(central_stock, 0) AS BIGINT) AS central_stock,
       CAST(COALESCE(min_stock, 0) AS BIGINT) AS min_stock,
       updated_at
FROM skus
WHERE active
ORDER BY tenant_id, code
"""

SKU_SALES_TOTALS_SQL = """
SELECT s.tenant_id, s.sku_id, s.code, s.name, s.central_stock, s.min_stock,
       CAST(COALESCE(t.sold, 0) AS BIGINT) AS total_sold
FROM skus s
LEFT JOIN (
    SELECT l.tenant_id, l.sku_id, SUM(g.quantity) AS sold
    FROM links l
    JOIN sales_ledger g ON g.tenant_id = l.tenant_id AND g.item_id = l.item_id
    GROUP BY l.tenant_id, l.sku_id
) t ON t.tenant_id = s.tenant_id AND t.sku_id = s.sku_id
WHERE s.active
"""


def active_skus(skus: DataFrame) -> DataFrame:
    """Active SKUs of every tenant by code; missing stock figures show as 0."""
    return (skus.where(F.col("active"))
            .select("tenant_id", "sku_id", "code", "name",
                    F.coalesce("central_stock", F.lit(0)).cast("bigint").alias("central_stock"),
                    F.coalesce("min_stock", F.lit(0)).cast("bigint").alias("min_stock"),
                    "updated_at")
            .orderBy("tenant_id", "code"))


def units_sold_per_item(ledger: DataFrame) -> DataFrame:
    """All-time ledger units per (tenant, item); aggregated map-side before any join."""
    return ledger.groupBy("tenant_id", "item_id").agg(F.sum("quantity").alias("units"))


def sku_sales_totals(skus: DataFrame, links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each active SKU with the all-time units sold by the listings currently linked to it."""
    per_sku = (units_sold_per_item(ledger)
               .join(links.select("tenant_id", "item_id", "sku_id"), ["tenant_id", "item_id"])
               .groupBy("tenant_id", "sku_id").agg(F.sum("units").alias("sold")))
    return (skus.where(F.col("active"))
            .select("tenant_id", "sku_id", "code", "name", "central_stock", "min_stock")
            .join(per_sku, ["tenant_id", "sku_id"], "left")
            .select("tenant_id", "sku_id", "code", "name", "central_stock", "min_stock",
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("total_sold")))
