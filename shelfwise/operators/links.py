"""Links between listings and SKUs: auto-linking, listings and link health."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import strip_sql
from shelfwise.functions.text import strip


class AutoLink(NamedTuple):
    summary: DataFrame     # per SKU that gained links: linked count and sorted item ids
    links: DataFrame       # links after appending the new AUTO links


def auto_link(skus: DataFrame, listings: DataFrame, links: DataFrame) -> AutoLink:
    """Link each unlinked listing to the active SKU whose code equals its seller SKU exactly."""
    active = skus.where(F.col("active")).select("tenant_id", "sku_id", F.col("code").alias("seller_sku"))
    new = (listings.select("tenant_id", "item_id", "seller_sku")
           .join(active, ["tenant_id", "seller_sku"])
           .join(links.select("tenant_id", "item_id"), ["tenant_id", "item_id"], "left_anti")
           .select("item_id", "tenant_id", "sku_id", F.lit(None).cast("string").alias("variation_id"),
                   F.lit("AUTO").alias("origin")))
    summary = (new.groupBy("tenant_id", "sku_id")
               .agg(F.count(F.lit(1)).alias("linked"), F.sort_array(F.collect_list("item_id")).alias("item_ids")))
    cols = ["item_id", "tenant_id", "sku_id", "variation_id", "origin"]
    return AutoLink(summary, links.select(*cols).unionByName(new))


def sku_links(skus: DataFrame, links: DataFrame) -> DataFrame:
    """Listing ids and variations linked to each active SKU, by SKU then item."""
    active = skus.where(F.col("active")).select("tenant_id", "sku_id")
    return (links.join(active, ["tenant_id", "sku_id"], "left_semi")
            .select("tenant_id", "sku_id", "item_id", "variation_id")
            .orderBy("sku_id", "item_id"))


def dangling_links(links: DataFrame, listings: DataFrame, skus: DataFrame) -> DataFrame:
    """Links whose listing is not cached, with the linked SKU's active flag."""
    flag = skus.select("tenant_id", "sku_id", F.col("active").alias("sku_active"))
    return (links.join(listings.select("tenant_id", "item_id"), ["tenant_id", "item_id"], "left_anti")
            .join(flag, ["tenant_id", "sku_id"], "left")
            .select("tenant_id", "item_id", "sku_id", "origin", "sku_active"))


def unlinked_listing_candidates(listings: DataFrame, links: DataFrame, skus: DataFrame) -> DataFrame:
    """Unlinked listings with the active SKU their seller SKU names exactly, or only up to case and spaces."""
    active = skus.where(F.col("active"))
    exact = active.select("tenant_id", F.col("code").alias("seller_sku"), F.col("sku_id").alias("exact_sku_id"))
    folded = (active.groupBy("tenant_id", F.lower(strip("code")).alias("_fold"))
              .agg(F.min("sku_id").alias("folded_sku_id")))
    cand = (listings.where(F.col("seller_sku").isNotNull() & (strip("seller_sku") != ""))
            .join(links.select("tenant_id", "item_id"), ["tenant_id", "item_id"], "left_anti")
            .select("tenant_id", "item_id", "seller_sku", F.lower(strip("seller_sku")).alias("_fold")))
    return (cand.join(exact, ["tenant_id", "seller_sku"], "left")
            .join(folded, ["tenant_id", "_fold"], "left")
            .select("tenant_id", "item_id", "seller_sku", "exact_sku_id", "folded_sku_id"))


AUTO_LINK_SQL = """
SELECT s.tenant_id, s.sku_id, COUNT(*) AS linked, list(c.item_id ORDER BY c.item_id) AS item_ids
FROM skus s
JOIN listings c ON c.tenant_id = s.tenant_id AND c.seller_sku = s.code
WHERE s.active
  AND NOT EXISTS (SELECT 1 FROM links l WHERE l.tenant_id = c.tenant_id AND l.item_id = c.item_id)
GROUP BY 1, 2
"""

SKU_LINKS_SQL = """
SELECT l.tenant_id, l.sku_id, l.item_id, l.variation_id
FROM links l
WHERE EXISTS (SELECT 1 FROM skus s WHERE s.tenant_id = l.tenant_id AND s.sku_id = l.sku_id AND s.active)
ORDER BY l.sku_id, l.item_id
"""

DANGLING_LINKS_SQL = """
SELECT l.tenant_id, l.item_id, l.sku_id, l.origin, s.active AS sku_active
FROM links l
LEFT JOIN skus s ON s.tenant_id = l.tenant_id AND s.sku_id = l.sku_id
WHERE NOT EXISTS (SELECT 1 FROM listings c WHERE c.tenant_id = l.tenant_id AND c.item_id = l.item_id)
"""

UNLINKED_LISTING_CANDIDATES_SQL = f"""
WITH a AS (SELECT * FROM skus WHERE active),
f AS (SELECT tenant_id, lower({strip_sql('code')}) AS fold, min(sku_id) AS sku_id FROM a GROUP BY 1, 2)
SELECT c.tenant_id, c.item_id, c.seller_sku, e.sku_id AS exact_sku_id, f.sku_id AS folded_sku_id
FROM listings c
LEFT JOIN a e ON e.tenant_id = c.tenant_id AND e.code = c.seller_sku
LEFT JOIN f ON f.tenant_id = c.tenant_id AND f.fold = lower({strip_sql('c.seller_sku')})
WHERE c.seller_sku IS NOT NULL AND {strip_sql('c.seller_sku')} <> ''
  AND NOT EXISTS (SELECT 1 FROM links l WHERE l.tenant_id = c.tenant_id AND l.item_id = c.item_id)
"""
