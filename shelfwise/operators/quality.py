"""Data-quality checks over the state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose key occurs more than once (every copy counted); NULL keys never match."""
    non_null = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))


def orphan_rows(df: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows with no parent row on ``keys``."""
    return (df.join(parent.select(*keys).distinct(), keys, "left_anti")
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))


def state_key_check(skus: DataFrame, links: DataFrame, listings: DataFrame, warehouses: DataFrame,
                    stock: DataFrame, fulfillment: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per key rule of the state tables with the number of rows breaking it."""
    checks = [
        ("skus", "dup_sku_id", duplicate_rows(skus, ["sku_id"])),
        ("skus", "dup_tenant_code", duplicate_rows(skus, ["tenant_id", "code"])),
        ("links", "dup_tenant_item", duplicate_rows(links, ["tenant_id", "item_id"])),
        ("listings", "dup_tenant_item", duplicate_rows(listings, ["tenant_id", "item_id"])),
        ("warehouses", "dup_tenant_store", duplicate_rows(warehouses, ["tenant_id", "store_id"])),
        ("warehouse_stock", "dup_tenant_sku_store",
         duplicate_rows(stock, ["tenant_id", "seller_sku", "store_id"])),
        ("warehouse_stock", "null_seller_sku",
         stock.agg(F.count_if(F.col("seller_sku").isNull()).cast("bigint").alias("violations"))),
        ("fulfillment_stock", "dup_tenant_item", duplicate_rows(fulfillment, ["tenant_id", "item_id"])),
        ("sales_ledger", "dup_tenant_order_item", duplicate_rows(ledger, ["tenant_id", "order_id", "item_id"])),
        ("links", "sku_missing", orphan_rows(links, skus, ["tenant_id", "sku_id"])),
        ("links", "item_not_cached", orphan_rows(links, listings, ["tenant_id", "item_id"])),
        ("warehouse_stock", "store_unknown", orphan_rows(stock, warehouses, ["tenant_id", "store_id"])),
    ]
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("check_name"), "violations")
             for t, c, df in checks]
    return reduce(DataFrame.unionByName, parts)


def _dup_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{x} IS NOT NULL" for x in keys)
    return (f"SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT {k}, COUNT(*) AS n FROM {table} "
            f"WHERE {nn} GROUP BY {k} HAVING COUNT(*) > 1)")


def _orphan_sql(table: str, parent: str, keys: list[str]) -> str:
    cond = " AND ".join(f"p.{x} = t.{x}" for x in keys)
    return f"SELECT COUNT(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {cond})"


_CHECK_SQL = [
    ("skus", "dup_sku_id", _dup_sql("skus", ["sku_id"])),
    ("skus", "dup_tenant_code", _dup_sql("skus", ["tenant_id", "code"])),
    ("links", "dup_tenant_item", _dup_sql("links", ["tenant_id", "item_id"])),
    ("listings", "dup_tenant_item", _dup_sql("listings", ["tenant_id", "item_id"])),
    ("warehouses", "dup_tenant_store", _dup_sql("warehouses", ["tenant_id", "store_id"])),
    ("warehouse_stock", "dup_tenant_sku_store", _dup_sql("warehouse_stock", ["tenant_id", "seller_sku", "store_id"])),
    ("warehouse_stock", "null_seller_sku", "SELECT COUNT(*) FROM warehouse_stock WHERE seller_sku IS NULL"),
    ("fulfillment_stock", "dup_tenant_item", _dup_sql("fulfillment_stock", ["tenant_id", "item_id"])),
    ("sales_ledger", "dup_tenant_order_item", _dup_sql("sales_ledger", ["tenant_id", "order_id", "item_id"])),
    ("links", "sku_missing", _orphan_sql("links", "skus", ["tenant_id", "sku_id"])),
    ("links", "item_not_cached", _orphan_sql("links", "listings", ["tenant_id", "item_id"])),
    ("warehouse_stock", "store_unknown", _orphan_sql("warehouse_stock", "warehouses", ["tenant_id", "store_id"])),
]

STATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, CAST(({q}) AS BIGINT) AS violations" for t, c, q in _CHECK_SQL)


def spelling_conflicts(skus: DataFrame, listings: DataFrame, links: DataFrame, stock: DataFrame,
                       fulfillment: DataFrame, ledger: DataFrame) -> DataFrame:
    """Codes and listing ids that a database ignoring case and trailing spaces would take for one.

    Per group of alike texts: their different spellings and changed_links, the links that such a database would see
    differently. For SKU codes those are unlinked listings that would find a SKU, for listing ids links that would
    find their listing. Accents and leading spaces count.
    """
    def folded(name: str) -> Column:
        return F.lower(F.rtrim(name))

    def named(field: str, tables: list[DataFrame], name: str) -> DataFrame:
        found = [t.select("tenant_id", F.lit(field).alias("field"), F.col(c).alias("text"))
                 for t, c in ((t, name if name in t.columns else "code") for t in tables)]
        return reduce(DataFrame.union, found)

    texts = named("sku", [skus, listings, stock, fulfillment], "seller_sku").union(
        named("item", [listings, links, fulfillment, ledger], "item_id")).where("text is not null").distinct()
    groups = (texts.groupBy("tenant_id", "field", folded("text").alias("folded"))
              .agg(F.sort_array(F.collect_set("text")).alias("spellings")).where(F.size("spellings") > 1))

    key = ["tenant_id", "text"]
    codes = skus.where(F.col("active")).select("tenant_id", F.col("code").alias("text"))
    free = (listings.where(F.col("seller_sku").isNotNull()).join(links, ["tenant_id", "item_id"], "left_anti")
            .select("tenant_id", F.col("seller_sku").alias("text")))
    ids = listings.select("tenant_id", F.col("item_id").alias("text"))
    changed = []
    for field, rows, known in (("sku", free, codes), ("item", links.select("tenant_id", F.col("item_id").alias("text")), ids)):
        alike = known.select("tenant_id", folded("text").alias("folded")).distinct()
        lost = rows.join(known, key, "left_anti").select("tenant_id", folded("text").alias("folded"))
        changed.append(lost.join(alike, ["tenant_id", "folded"], "left_semi").withColumn("field", F.lit(field)))
    counts = changed[0].union(changed[1]).groupBy("tenant_id", "field", "folded").agg(F.count(F.lit(1)).alias("n"))
    return groups.join(counts, ["tenant_id", "field", "folded"], "left").select(
        "tenant_id", "field", "folded", "spellings", F.coalesce("n", F.lit(0)).alias("changed_links"))


def _named_sql(field: str, *columns: tuple[str, str]) -> str:
    return " UNION ".join(f"SELECT tenant_id, '{field}' AS field, {c} AS text FROM {t} WHERE {c} IS NOT NULL" for t, c in columns)


SPELLING_CONFLICTS_SQL = f"""
WITH texts AS (
    {_named_sql('sku', ('skus', 'code'), ('listings', 'seller_sku'), ('warehouse_stock', 'seller_sku'),
                ('fulfillment_stock', 'seller_sku'))}
    UNION {_named_sql('item', ('listings', 'item_id'), ('links', 'item_id'), ('fulfillment_stock', 'item_id'),
                      ('sales_ledger', 'item_id'))}
),
changed AS (
    SELECT c.tenant_id, 'sku' AS field, lower(rtrim(c.seller_sku, ' ')) AS folded FROM listings c
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.tenant_id = c.tenant_id AND l.item_id = c.item_id)
      AND NOT EXISTS (SELECT 1 FROM skus s WHERE s.active AND s.tenant_id = c.tenant_id AND s.code = c.seller_sku)
      AND EXISTS (SELECT 1 FROM skus s WHERE s.active AND s.tenant_id = c.tenant_id
                  AND lower(rtrim(s.code, ' ')) = lower(rtrim(c.seller_sku, ' ')))
    UNION ALL
    SELECT l.tenant_id, 'item', lower(rtrim(l.item_id, ' ')) FROM links l
    WHERE NOT EXISTS (SELECT 1 FROM listings c WHERE c.tenant_id = l.tenant_id AND c.item_id = l.item_id)
      AND EXISTS (SELECT 1 FROM listings c WHERE c.tenant_id = l.tenant_id
                  AND lower(rtrim(c.item_id, ' ')) = lower(rtrim(l.item_id, ' ')))
)
SELECT g.tenant_id, g.field, g.folded, g.spellings, COALESCE(n.n, 0) AS changed_links
FROM (
    SELECT tenant_id, field, lower(rtrim(text, ' ')) AS folded, list(text ORDER BY text) AS spellings
    FROM texts GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
) g
LEFT JOIN (SELECT tenant_id, field, folded, COUNT(*) AS n FROM changed GROUP BY 1, 2, 3) n
  ON n.tenant_id = g.tenant_id AND n.field = g.field AND n.folded = g.folded
"""
