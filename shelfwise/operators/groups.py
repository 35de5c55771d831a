"""SKUs that stand for the same goods, found through the marketplace products that they sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKU = ["tenant_id", "sku_id"]


def _is_settled(edges: DataFrame) -> bool:
    """Whether each SKU points at one other SKU only, which points at none itself."""
    several = edges.groupBy(*SKU).count().where("count > 1")
    pointed_at = edges.select("tenant_id", F.col("lower").alias("sku_id"))
    return several.isEmpty() and edges.join(pointed_at, SKU, "left_semi").isEmpty()


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Point each SKU at the lowest one that a chain of edges (tenant_id, sku_id, lower) joins it with.

    Each pass links first the higher and then the lower neighbours of every SKU to the lowest SKU next to it. Chains
    shrink by a factor in each pass, so their length hardly matters, and no group has to fit in one task.
    """
    edges = edges.distinct().checkpoint()
    while not _is_settled(edges):
        both = edges.unionByName(edges.select("tenant_id", F.col("lower").alias("sku_id"), F.col("sku_id").alias("lower")))
        lowest = both.groupBy(*SKU).agg(F.min("lower").alias("_low")).select(*SKU, F.least("sku_id", "_low").alias("_low"))
        higher = (both.where(F.col("lower") > F.col("sku_id")).join(lowest, SKU)
                  .select("tenant_id", F.col("lower").alias("sku_id"), F.col("_low").alias("lower")).distinct())
        lowest = higher.groupBy(*SKU).agg(F.min("lower").alias("_low"))
        siblings = (higher.join(lowest, SKU).where(F.col("lower") != F.col("_low"))
                    .select("tenant_id", F.col("lower").alias("sku_id"), F.col("_low").alias("lower")))
        edges = lowest.withColumnRenamed("_low", "lower").unionByName(siblings).distinct().checkpoint()
    return edges


def shared_product_groups(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Groups of a tenant's SKUs that sell the same products, directly or through a chain of other SKUs.

    Such SKUs share one stock, which is then counted and reordered once for each. Listings without a product don't
    connect anything. Each SKU of a group has its row, with the lowest SKU id as the group's name.
    """
    products = (listings.where(F.col("user_product_id") != "")
                .select("tenant_id", "item_id", F.col("user_product_id").alias("product")))
    uses = links.join(products, ["tenant_id", "item_id"]).select(*SKU, "product").distinct()
    lowest = uses.groupBy("tenant_id", "product").agg(F.min("sku_id").alias("lower"))
    edges = uses.join(lowest, ["tenant_id", "product"]).where("sku_id > lower").select(*SKU, "lower")
    members = lowest_connected(edges).withColumnRenamed("lower", "group_id")
    heads = members.select("tenant_id", F.col("group_id").alias("sku_id"), "group_id").distinct()
    members = members.unionByName(heads)
    group = ["tenant_id", "group_id"]
    skus = members.groupBy(*group).agg(F.count(F.lit(1)).alias("skus"))
    used = (uses.join(members, SKU).select(*group, "product").distinct()
            .groupBy(*group).agg(F.count(F.lit(1)).alias("products")))
    return members.join(skus, group).join(used, group).select(*SKU, "group_id", "skus", "products")


SHARED_PRODUCT_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT k.tenant_id, k.sku_id, l.user_product_id AS product
    FROM links k JOIN listings l ON l.tenant_id = k.tenant_id AND l.item_id = k.item_id
    WHERE l.user_product_id <> '' AND k.sku_id IS NOT NULL
),
pair AS (
    SELECT DISTINCT a.tenant_id, a.sku_id, b.sku_id AS other
    FROM uses a JOIN uses b ON b.tenant_id = a.tenant_id AND b.product = a.product
),
reached AS (
    SELECT * FROM pair
    UNION
    SELECT r.tenant_id, r.sku_id, p.other FROM reached r JOIN pair p ON p.tenant_id = r.tenant_id AND p.sku_id = r.other
),
member AS (
    SELECT tenant_id, sku_id, min(other) AS group_id, COUNT(*) AS skus FROM reached GROUP BY 1, 2 HAVING COUNT(*) > 1
)
SELECT m.tenant_id, m.sku_id, m.group_id, m.skus, COUNT(DISTINCT u.product) AS products
FROM member m
JOIN member other ON other.tenant_id = m.tenant_id AND other.group_id = m.group_id
JOIN uses u ON u.tenant_id = other.tenant_id AND u.sku_id = other.sku_id
GROUP BY ALL
"""
