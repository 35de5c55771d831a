"""Marketplace listing status from central stock: plans and their outcome."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.commands import _first_reason


class StatusPlan(NamedTuple):
    plans: DataFrame    # one row per request
    outbox: DataFrame   # one message per planned item


def plan_listing_status(cmds: DataFrame, tenants: DataFrame, skus: DataFrame, links: DataFrame) -> StatusPlan:
    """Per status-sync request: target status of each linked listing (paused when central stock <= 0)."""
    items = (links.groupBy("tenant_id", "sku_id")
             .agg(F.sort_array(F.collect_list("item_id")).alias("_items")))
    active = skus.where(F.col("active")).select("tenant_id", "sku_id", F.col("central_stock").alias("_central"),
                                                F.lit(True).alias("_active"))
    c = (cmds.where(F.col("kind") == "sync_sku").select("seq", "tenant_id", "sku_id")
         .join(tenants.select("tenant_id", F.coalesce("multi_warehouse", F.lit(False)).alias("_multi")),
               "tenant_id", "left")
         .join(active, ["tenant_id", "sku_id"], "left")
         .join(items, ["tenant_id", "sku_id"], "left"))
    reason = _first_reason((F.coalesce("_multi", F.lit(False)), "multi_warehouse"),
                           (F.col("_active").isNull(), "not_found"),
                           (F.col("_items").isNull(), "no_links"))
    c = c.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    central = F.coalesce("_central", F.lit(0)).cast("bigint")
    target = F.when(central <= 0, "paused").otherwise("active")
    planned = F.transform("_items", lambda i: F.struct(i.alias("item_id"), target.alias("target")))
    empty = F.array().cast("array<struct<item_id:string,target:string>>")
    plans = c.select("seq", "tenant_id", "sku_id", F.when(ok, "PLANNED").otherwise("REJECTED").alias("outcome"),
                     "reason", F.when(ok, central).alias("central_stock"),
                     F.when(ok, planned).otherwise(empty).alias("items"))
    outbox = (plans.where(F.col("outcome") == "PLANNED")
              .select("seq", "tenant_id", "sku_id", F.explode("items").alias("i"))
              .select("seq", "tenant_id", "sku_id", F.col("i.item_id").alias("item_id"),
                      F.to_json(F.struct(F.col("i.target").alias("status"))).alias("message")))
    return StatusPlan(plans, outbox)


def status_sync_summary(plans: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Per planned request: items applied and failed.

    ``receipts`` (seq, item_id, ok, error) are the delivery results; with
    none (status updates disabled) every planned item counts as failed.
    """
    p = plans.where(F.col("outcome") == "PLANNED").select("seq", "tenant_id", "sku_id", "central_stock",
                                                          F.explode("items").alias("i"))
    p = p.select("seq", "tenant_id", "sku_id", "central_stock", F.col("i.item_id").alias("item_id"))
    if receipts is None:
        p = p.withColumn("ok", F.lit(False))
    else:
        p = p.join(receipts.select("seq", "item_id", "ok"), ["seq", "item_id"], "left")
    failed = F.coalesce(~F.col("ok"), F.lit(receipts is None))
    return (p.groupBy("seq", "tenant_id", "sku_id", "central_stock")
            .agg(F.count_if(F.coalesce("ok", F.lit(False))).cast("bigint").alias("applied"),
                 F.sort_array(F.collect_list(F.when(failed, F.col("item_id")))).alias("failed_items"))
            .select("seq", "tenant_id", "sku_id", "applied", "central_stock", "failed_items",
                    F.size("failed_items").cast("bigint").alias("failures")))


def settle_status_updates(plans: DataFrame, calls: DataFrame) -> DataFrame:
    """Per planned request, how many of its listings the marketplace updated, refused or has not answered for.

    Of several answers for a listing the last call counts. No answer in time (NULL status) is a failure.
    """
    answers = (calls.where(F.col("kind") == "status_update")
               .groupBy("tenant_id", F.col("request_seq").alias("seq"), "item_id")
               .agg(F.max_by(F.struct("http_status", "error"), "call_id").alias("_answer")))
    planned = plans.where(F.col("outcome") == "PLANNED").select(
        "seq", "tenant_id", "sku_id", "central_stock", F.explode("items.item_id").alias("item_id"))
    answered = F.col("_answer").isNotNull()
    applied = F.coalesce(F.col("_answer.http_status") < 400, F.lit(False))
    failure = F.when(answered & ~applied, F.struct("item_id", F.col("_answer.error").alias("error")))
    return (planned.join(answers, ["tenant_id", "seq", "item_id"], "left")
            .groupBy("seq", "tenant_id", "sku_id", "central_stock")
            .agg(F.count_if(applied).alias("applied"), F.count_if(answered & ~applied).alias("failures"),
                 F.count_if(~answered).alias("waiting"), F.sort_array(F.collect_list(failure)).alias("failed_items")))


SETTLED_STATUS_UPDATES_SQL = """
WITH plan AS (
    SELECT r.seq, r.tenant_id, s.sku_id, CAST(COALESCE(s.central_stock, 0) AS BIGINT) AS central_stock, l.item_id
    FROM requests r
    JOIN skus s ON s.tenant_id = r.tenant_id AND s.active
     AND s.sku_id = TRY_CAST(regexp_extract(r.path, '^/sku/([0-9]+)/sincronizar$', 1) AS BIGINT)
    JOIN links l ON l.tenant_id = s.tenant_id AND l.sku_id = s.sku_id
    LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
    WHERE r.method = 'POST' AND NOT COALESCE(t.multi_warehouse, false)
),
answer AS (
    SELECT tenant_id, request_seq, item_id, http_status, error,
           row_number() OVER (PARTITION BY tenant_id, request_seq, item_id ORDER BY call_id DESC) AS rn
    FROM marketplace_calls WHERE kind = 'status_update'
),
item AS (
    SELECT p.*, a.rn IS NOT NULL AS answered, COALESCE(a.http_status < 400, false) AS applied, a.error
    FROM plan p LEFT JOIN answer a
      ON a.tenant_id = p.tenant_id AND a.request_seq = p.seq AND a.item_id = p.item_id AND a.rn = 1
)
SELECT seq, tenant_id, sku_id, central_stock, COUNT(*) FILTER (applied) AS applied,
       COUNT(*) FILTER (answered AND NOT applied) AS failures, COUNT(*) FILTER (NOT answered) AS waiting,
       COALESCE(list({'item_id': item_id, 'error': error} ORDER BY item_id) FILTER (answered AND NOT applied), [])
         AS failed_items
FROM item GROUP BY ALL
"""
