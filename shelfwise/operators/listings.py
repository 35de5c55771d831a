"""Listings: fetched listing documents to the flat listing cache, and cache upkeep."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rank import last_per, of_tenants
from shelfwise.functions.sqltext import status_label_sql, strip_sql, truncated_sql, ts_sql
from shelfwise.functions.text import status_label, strip, truncated_number
from shelfwise.plans.clock import DEFAULT_RUN_TIME
from shelfwise.schemas import LISTING_COLUMNS

# Fields compared when deciding whether a cached listing changed, in report order.
DIFF_FIELDS = [
    "title", "seller_sku", "status_raw", "price", "available_quantity", "user_product_id",
    "logistic_type", "is_fulfillment", "listing_type",
]

UNWRAP_ITEMS_SQL = """
SELECT tenant_id, item_id, seq, title, status, user_product_id, available_quantity_text FROM (
    SELECT tenant_id, body.id AS item_id, seq, body.title AS title, body.status AS status,
           body.user_product_id AS user_product_id, body.available_quantity AS available_quantity_text,
           row_number() OVER (PARTITION BY tenant_id, body.id ORDER BY seq DESC) AS rn
    FROM listing_envelopes
    WHERE code = 200 AND body IS NOT NULL AND body.id IS NOT NULL AND body.id <> ''
) WHERE rn = 1
"""


def usable(envelopes: DataFrame) -> Column:
    return (F.col("code") == 200) & F.col("body").isNotNull() & F.col("body.id").isNotNull() \
        & (F.col("body.id") != "")


def winning_envelopes(envelopes: DataFrame) -> DataFrame:
    """Latest usable envelope per (tenant, item id): columns tenant_id, item_id, seq, body."""
    ok = envelopes.where(usable(envelopes)).select("tenant_id", F.col("body.id").alias("item_id"), "seq", "body")
    return last_per(ok, ["tenant_id", "item_id"], ["seq"])


def unwrap_items(envelopes: DataFrame) -> DataFrame:
    """Usable fetched documents, the latest per tenant and item id."""
    w = winning_envelopes(envelopes)
    return w.select("tenant_id", "item_id", "seq", F.col("body.title").alias("title"),
                    F.col("body.status").alias("status"), F.col("body.user_product_id").alias("user_product_id"),
                    F.col("body.available_quantity").alias("available_quantity_text"))


def seller_sku_expr(body: str = "body") -> Column:
    """Seller SKU: first non-empty variation field, else first non-empty SELLER_SKU attribute, stripped."""
    var = F.get(F.filter(F.col(f"{body}.variations"),
                         lambda x: x["seller_custom_field"].isNotNull() & (x["seller_custom_field"] != "")), 0)
    att = F.get(F.filter(F.col(f"{body}.attributes"),
                         lambda x: (x["id"] == "SELLER_SKU") & x["value_name"].isNotNull() & (x["value_name"] != "")), 0)
    v = strip(var["seller_custom_field"])
    a = strip(att["value_name"])
    return F.when(F.coalesce(v != "", F.lit(False)), v).when(a.isNotNull(), a).otherwise(v)


def listing_type_expr(body: str = "body") -> Column:
    cp = F.col(f"{body}.catalog_product_id")
    return F.when(cp.isNotNull() & (cp != ""), "CATALOGO").otherwise("LISTA")


def is_fulfillment_expr(body: str = "body") -> Column:
    by_type = F.coalesce(F.col(f"{body}.shipping.logistic_type") == "fulfillment", F.lit(False))
    by_tag = F.coalesce(F.exists(F.col(f"{body}.tags"), lambda t: t == "fulfillment"), F.lit(False))
    return by_type | by_tag


def extract_listing_skus(envelopes: DataFrame) -> DataFrame:
    """Seller SKU and catalog type of each winning fetched listing."""
    w = winning_envelopes(envelopes)
    return w.select("tenant_id", "item_id", seller_sku_expr().alias("seller_sku"),
                    listing_type_expr().alias("listing_type"))


def classify_logistics(envelopes: DataFrame) -> DataFrame:
    """Fulfillment flag of each winning fetched listing, by logistic type or tag."""
    w = winning_envelopes(envelopes)
    return w.select("tenant_id", "item_id", F.col("body.shipping.logistic_type").alias("logistic_type"),
                    is_fulfillment_expr().alias("is_fulfillment"))


def normalize_winners(winners: DataFrame, now: dt.datetime) -> DataFrame:
    """Listing cache rows from winning envelopes (tenant_id, item_id, body)."""
    lt = listing_type_expr()
    return winners.select(
        "tenant_id", "item_id",
        F.col("body.user_product_id").alias("user_product_id"),
        F.col("body.user_product_id").alias("inventory_id"),
        F.col("body.title").alias("title"),
        seller_sku_expr().alias("seller_sku"),
        (lt == "CATALOGO").alias("is_catalog"),
        lt.alias("listing_type"),
        status_label(F.col("body.status")).alias("status"),
        F.col("body.status").alias("status_raw"),
        F.col("body.price").alias("price"),
        truncated_number(F.col("body.available_quantity")).alias("available_quantity"),
        F.col("body.shipping.logistic_type").alias("logistic_type"),
        is_fulfillment_expr().alias("is_fulfillment"),
        F.lit(now).cast("timestamp").alias("updated_at"),
    )


def normalize_listings(envelopes: DataFrame, now: dt.datetime) -> DataFrame:
    """One listing cache row per usable fetched listing."""
    return normalize_winners(winning_envelopes(envelopes), now)


class ListingRefresh(NamedTuple):
    listings: DataFrame
    report: DataFrame


def refreshed_tenants(envelopes: DataFrame) -> DataFrame:
    """Tenants whose fetch landed at least one envelope, usable or not."""
    return envelopes.select("tenant_id").distinct()


def sync_listings(listings: DataFrame, envelopes: DataFrame, now: dt.datetime) -> ListingRefresh:
    """Replace each fetched tenant's cached listings with its normalized current documents."""
    fresh = normalize_listings(envelopes, now)
    kept = of_tenants(listings, envelopes, "item_id", "left_anti").select(*LISTING_COLUMNS)
    new_cache = kept.unionByName(fresh.select(*LISTING_COLUMNS))
    report = (refreshed_tenants(envelopes)
              .join(fresh.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("total")), "tenant_id", "left")
              .select("tenant_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      F.lit(now).cast("timestamp").alias("synced_at")))
    return ListingRefresh(new_cache, report)


def listing_cache_diff(listings: DataFrame, envelopes: DataFrame, now: dt.datetime) -> DataFrame:
    """New, gone, changed and unchanged listings a refresh would produce, per refreshed tenant."""
    fresh = normalize_listings(envelopes, now)
    cached = of_tenants(listings, envelopes, "item_id", "left_semi")
    c = cached.select("tenant_id", "item_id", F.lit(True).alias("_c"),
                      *[F.col(f).alias(f"c_{f}") for f in DIFF_FIELDS])
    f = fresh.select("tenant_id", "item_id", F.lit(True).alias("_f"),
                     *[F.col(x).alias(f"f_{x}") for x in DIFF_FIELDS])
    j = c.join(f, ["tenant_id", "item_id"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"c_{x}").eqNullSafe(F.col(f"f_{x}")), F.lit(x))
                               for x in DIFF_FIELDS]), lambda v: v.isNotNull())
    both = F.col("_c").isNotNull() & F.col("_f").isNotNull()
    change = (F.when(F.col("_c").isNull(), "NEW").when(F.col("_f").isNull(), "GONE")
              .when(F.size(diffs) > 0, "CHANGED").otherwise("SAME"))
    return j.select("tenant_id", "item_id", change.alias("change"),
                    F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def discover_item_ids(calls: DataFrame) -> DataFrame:
    """Distinct listing ids per tenant from paged search results, in first-seen order.

    An id's position is the page offset plus its index in the page, and the
    first occurrence wins, in whatever order the pages were fetched.
    """
    pages = calls.where(F.col("kind") == "items")
    flat = pages.select("tenant_id", "page_offset", F.posexplode("items").alias("pos", "item_id"))
    return (flat.where(F.col("item_id").isNotNull() & (F.col("item_id") != ""))
            .groupBy("tenant_id", "item_id")
            .agg(F.min(F.col("page_offset").cast("long") + F.col("pos")).alias("first_seen"))
            .orderBy("tenant_id", "first_seen", "item_id"))


class FetchGaps(NamedTuple):
    missing: DataFrame  # listings that the search names but no usable document brought
    tenants: DataFrame  # per tenant with a search: named and missing listings, and whether the fetch is complete


def listing_fetch_gaps(calls: DataFrame, envelopes: DataFrame, listings: DataFrame, links: DataFrame) -> FetchGaps:
    """Listings that a cache refresh would drop because their fetch failed, and whether they are cached or linked."""
    key = ["tenant_id", "item_id"]
    named = calls.where(F.col("kind") == "items").select("tenant_id", F.explode("items").alias("item_id"))
    named = named.where(F.col("item_id") != "").distinct()
    brought = envelopes.where(usable(envelopes)).select("tenant_id", F.col("body.id").alias("item_id")).distinct()
    checked = named.join(brought.withColumn("_brought", F.lit(True)), key, "left")
    missing = checked.where(F.col("_brought").isNull()).select(*key)
    for flag, table in (("cached", listings), ("linked", links)):
        known = table.select(*key).distinct().withColumn(flag, F.lit(True))
        missing = missing.join(known, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    tenants = checked.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("named"), F.count_if(F.col("_brought").isNull()).alias("missing"))
    return FetchGaps(missing, tenants.withColumn("complete", F.col("missing") == 0))


LISTING_FETCH_GAPS_SQL = f"""
WITH named AS (
    SELECT DISTINCT tenant_id, item_id FROM (
        SELECT tenant_id, unnest(items) AS item_id FROM marketplace_calls WHERE kind = 'items'
    ) WHERE item_id <> ''
)
SELECT n.tenant_id, n.item_id,
       EXISTS (SELECT 1 FROM listings c WHERE c.tenant_id = n.tenant_id AND c.item_id = n.item_id) AS cached,
       EXISTS (SELECT 1 FROM links l WHERE l.tenant_id = n.tenant_id AND l.item_id = n.item_id) AS linked
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM ({UNWRAP_ITEMS_SQL}) u WHERE u.tenant_id = n.tenant_id AND u.item_id = n.item_id)
"""


class FulfillmentSync(NamedTuple):
    fulfillment_stock: DataFrame
    report: DataFrame


def sync_fulfillment_stock(fulfillment: DataFrame, listings: DataFrame, envelopes: DataFrame,
                           now: dt.datetime) -> FulfillmentSync:
    """Upsert marketplace-held stock of cached listings whose fresh document says fulfillment."""
    nowc = F.lit(now).cast("timestamp")
    w = winning_envelopes(envelopes)
    cand = listings.select("tenant_id", "item_id", "seller_sku").join(w, ["tenant_id", "item_id"])
    processed = (cand.where(F.coalesce(F.col("body.shipping.logistic_type") == "fulfillment", F.lit(False)))
                 .select("tenant_id", "item_id", "seller_sku",
                         F.coalesce(truncated_number(F.col("body.available_quantity")), F.lit(0))
                         .cast("bigint").alias("quantity")))
    existing = fulfillment.select("tenant_id", "item_id").withColumn("_exists", F.lit(True))
    p = processed.join(existing, ["tenant_id", "item_id"], "left")
    upd = p.select("tenant_id", "item_id", "seller_sku", "quantity", F.lit("fulfillment").alias("logistic_type"),
                   nowc.alias("synced_at"),
                   F.when(F.col("_exists").isNull(), nowc).alias("_created_new"),
                   F.when(F.col("_exists").isNotNull(), nowc).alias("updated_at"),
                   F.col("_exists"))
    kept = fulfillment.join(processed.select("tenant_id", "item_id"), ["tenant_id", "item_id"], "left_anti")
    cols = ["tenant_id", "item_id", "seller_sku", "quantity", "logistic_type", "synced_at", "created_at",
            "updated_at"]
    old = fulfillment.select("tenant_id", "item_id", F.col("created_at").alias("_old_created"))
    changed = (upd.join(old, ["tenant_id", "item_id"], "left")
               .withColumn("created_at", F.coalesce("_old_created", "_created_new")))
    new_table = kept.select(*cols).unionByName(changed.select(*cols))
    report = (p.groupBy("tenant_id")
              .agg(F.count(F.lit(1)).alias("processed"),
                   F.count_if(F.col("_exists").isNull()).alias("inserted"),
                   F.count_if(F.col("_exists").isNotNull()).alias("updated")))
    return FulfillmentSync(new_table, report)


SYNC_FULFILLMENT_STOCK_SQL_TEMPLATE = """
WITH w AS ({unwrap}),
win AS (
    SELECT e.tenant_id, e.body.id AS item_id, e.body AS body FROM listing_envelopes e
    JOIN w ON w.tenant_id = e.tenant_id AND w.item_id = e.body.id AND w.seq = e.seq
),
p AS (
    SELECT c.tenant_id, c.item_id, c.seller_sku, {qty} AS quantity
    FROM listings c JOIN win ON win.tenant_id = c.tenant_id AND win.item_id = c.item_id
    WHERE win.body.shipping.logistic_type = 'fulfillment'
)
SELECT f.tenant_id, f.item_id, f.seller_sku, f.quantity, f.logistic_type, f.synced_at, f.created_at, f.updated_at
FROM fulfillment_stock f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tenant_id = f.tenant_id AND p.item_id = f.item_id)
UNION ALL
SELECT p.tenant_id, p.item_id, p.seller_sku, p.quantity, 'fulfillment', TIMESTAMPTZ '{now}',
       COALESCE(f.created_at, TIMESTAMPTZ '{now}'),
       CASE WHEN f.item_id IS NULL THEN NULL ELSE TIMESTAMPTZ '{now}' END
FROM p LEFT JOIN fulfillment_stock f ON f.tenant_id = p.tenant_id AND f.item_id = p.item_id
"""


def _winner_sql() -> str:
    return """
    SELECT tenant_id, item_id, seq, body FROM (
        SELECT tenant_id, body.id AS item_id, seq, body,
               row_number() OVER (PARTITION BY tenant_id, body.id ORDER BY seq DESC) AS rn
        FROM listing_envelopes
        WHERE code = 200 AND body IS NOT NULL AND body.id IS NOT NULL AND body.id <> ''
    ) WHERE rn = 1"""


_V_SQL = strip_sql("list_filter(body.variations, lambda v: v.seller_custom_field IS NOT NULL "
                   "AND v.seller_custom_field <> '')[1].seller_custom_field")
_A_SQL = strip_sql("list_filter(body.attributes, lambda a: a.id = 'SELLER_SKU' AND a.value_name IS NOT NULL "
                   "AND a.value_name <> '')[1].value_name")
_LT_SQL = ("CASE WHEN body.catalog_product_id IS NOT NULL AND body.catalog_product_id <> '' "
           "THEN 'CATALOGO' ELSE 'LISTA' END")
_FUL_SQL = ("(COALESCE(body.shipping.logistic_type = 'fulfillment', false) "
            "OR COALESCE(list_contains(body.tags, 'fulfillment'), false))")

EXTRACT_LISTING_SKUS_SQL = f"""
WITH w AS ({_winner_sql()}),
x AS (SELECT tenant_id, item_id, body, {_V_SQL} AS v, {_A_SQL} AS a FROM w)
SELECT tenant_id, item_id,
       CASE WHEN v <> '' THEN v WHEN a IS NOT NULL THEN a ELSE v END AS seller_sku,
       {_LT_SQL} AS listing_type
FROM x
"""

CLASSIFY_LOGISTICS_SQL = f"""
WITH w AS ({_winner_sql()})
SELECT tenant_id, item_id, body.shipping.logistic_type AS logistic_type, {_FUL_SQL} AS is_fulfillment
FROM w
"""

NORMALIZE_LISTINGS_SQL = f"""
WITH w AS ({_winner_sql()}),
x AS (SELECT tenant_id, item_id, body, {_V_SQL} AS v, {_A_SQL} AS a, {_LT_SQL} AS lt FROM w)
SELECT tenant_id, item_id, body.user_product_id AS user_product_id, body.user_product_id AS inventory_id,
       body.title AS title,
       CASE WHEN v <> '' THEN v WHEN a IS NOT NULL THEN a ELSE v END AS seller_sku,
       lt = 'CATALOGO' AS is_catalog, lt AS listing_type,
       {status_label_sql('body.status')} AS status, body.status AS status_raw, body.price AS price,
       {truncated_sql('body.available_quantity')} AS available_quantity,
       body.shipping.logistic_type AS logistic_type, {_FUL_SQL} AS is_fulfillment,
       {ts_sql(DEFAULT_RUN_TIME)} AS updated_at
FROM x
"""

SYNC_LISTINGS_SQL = f"""
WITH fresh AS ({NORMALIZE_LISTINGS_SQL}),
rt AS (SELECT DISTINCT tenant_id FROM listing_envelopes)
SELECT tenant_id, item_id, user_product_id, inventory_id, title, seller_sku, is_catalog, listing_type, status,
       status_raw, price, available_quantity, logistic_type, is_fulfillment, updated_at
FROM listings WHERE tenant_id NOT IN (SELECT tenant_id FROM rt)
UNION ALL
SELECT * FROM fresh
"""

_DIFF_CASES = ", ".join(
    f"CASE WHEN c.{f} IS NOT DISTINCT FROM n.{f} THEN NULL ELSE '{f}' END" for f in DIFF_FIELDS)

LISTING_CACHE_DIFF_SQL = f"""
WITH n AS ({NORMALIZE_LISTINGS_SQL}),
rt AS (SELECT DISTINCT tenant_id FROM listing_envelopes),
c AS (SELECT * FROM listings WHERE tenant_id IN (SELECT tenant_id FROM rt)),
j AS (
    SELECT COALESCE(c.tenant_id, n.tenant_id) AS tenant_id, COALESCE(c.item_id, n.item_id) AS item_id,
           c.item_id IS NOT NULL AS in_c, n.item_id IS NOT NULL AS in_n,
           list_filter([{_DIFF_CASES}], lambda x: x IS NOT NULL) AS d
    FROM c FULL OUTER JOIN n ON c.tenant_id = n.tenant_id AND c.item_id = n.item_id
)
SELECT tenant_id, item_id,
       CASE WHEN NOT in_c THEN 'NEW' WHEN NOT in_n THEN 'GONE' WHEN len(d) > 0 THEN 'CHANGED' ELSE 'SAME' END
         AS change,
       CASE WHEN in_c AND in_n THEN d ELSE []::VARCHAR[] END AS changed_fields
FROM j
"""

SYNC_FULFILLMENT_STOCK_SQL = SYNC_FULFILLMENT_STOCK_SQL_TEMPLATE.format(
    unwrap=UNWRAP_ITEMS_SQL, qty=f"COALESCE({truncated_sql('win.body.available_quantity')}, 0)",
    now=DEFAULT_RUN_TIME.isoformat())
