"""Sales: apply each paid order line to stock exactly once.

The run is a fixed chain of joins whatever the number of lines:

window (per-tenant cutoff) -> paid documents -> flattened valid lines ->
first line per (tenant, order, item) -> minus the ledger -> attributed to a
SKU through its link -> allocated to a warehouse -> floored depletion.

Every attributed line enters the ledger, depleted or not; lines without a
SKU stay pending so a later run retries them.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rank import first_per
from shelfwise.functions.sqltext import iso_timestamp_sql, strip_sql, truncated_sql
from shelfwise.functions.text import is_blank, iso_timestamp, truncated_number, utc_date
from shelfwise.schemas import WAREHOUSE_STOCK_COLUMNS

LINE_KEY = ["tenant_id", "order_id", "item_id"]


def _ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


def sales_window(tenants: DataFrame, cursor: DataFrame, now: dt.datetime, lookback_minutes: int = 120) -> DataFrame:
    """Per tenant, the earliest order creation time the run considers.

    ``last_run - lookback`` for tenants that ran before, else ``now - 24 h``.
    A lookback of 0 means 10 minutes.
    """
    minutes = lookback_minutes if lookback_minutes else 10
    last = cursor.groupBy("tenant_id").agg(F.max("last_run").alias("last_run"))
    return (tenants.select("tenant_id").join(last, "tenant_id", "left")
            .select("tenant_id", "last_run",
                    F.when(F.col("last_run").isNull(), _ts(now) - F.expr("INTERVAL 24 HOURS"))
                    .otherwise(F.col("last_run") - F.make_dt_interval(mins=F.lit(minutes)))
                    .alias("cutoff")))


def created_time(now: dt.datetime) -> Column:
    """Order creation time; a missing or unparseable date counts as ``now``."""
    return F.coalesce(iso_timestamp(F.col("date_created")), _ts(now))


def windowed_paid_documents(orders: DataFrame, window: DataFrame, now: dt.datetime) -> DataFrame:
    """Paid documents created at or after their tenant's cutoff, with created_at and cutoff added."""
    return (orders.where(F.col("status") == "paid")
            .withColumn("created_at", created_time(now))
            .join(window.select("tenant_id", "cutoff"), "tenant_id")
            .where(F.col("created_at") >= F.col("cutoff")))


def paid_orders_since(orders: DataFrame, window: DataFrame, now: dt.datetime) -> DataFrame:
    """Paid documents created at or after their tenant's cutoff (every repeated document)."""
    return (windowed_paid_documents(orders, window, now)
            .select("seq", "tenant_id", F.col("id").alias("order_id"), "created_at", "cutoff"))


def line_quantity(c: Column) -> Column:
    """Quantity text of an order line: truncated number, NULL/blank/other text as 0."""
    return F.coalesce(truncated_number(c), F.lit(0)).cast("bigint")


def flatten_order_lines(orders: DataFrame, *also: str) -> DataFrame:
    """One row per valid line of every document (item id present, quantity > 0), with the columns `also`."""
    flat = orders.select("seq", "tenant_id", F.col("id").alias("order_id"), "status", *also,
                         F.posexplode("order_items").alias("position", "line"))
    return (flat.select("seq", "position", "tenant_id", "order_id", "status",
                        F.col("line.item.id").alias("item_id"),
                        line_quantity(F.col("line.quantity")).alias("quantity"), *also)
            .where(F.col("item_id").isNotNull() & (F.col("item_id") != "") & (F.col("quantity") > 0)))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line per (tenant, order, item) by (seq, position); later repeats are dropped."""
    return first_per(lines, LINE_KEY, ["seq", "position"])


def new_sale_lines(orders: DataFrame, ledger: DataFrame, window: DataFrame, now: dt.datetime) -> DataFrame:
    """Lines of paid documents inside the window never applied before."""
    lines = first_lines(flatten_order_lines(windowed_paid_documents(orders, window, now)))
    return (lines.join(ledger.select(*LINE_KEY), LINE_KEY, "left_anti")
            .select("tenant_id", "order_id", "item_id", "quantity", "seq", "position"))


def attribute_sales(lines: DataFrame, links: DataFrame, skus: DataFrame, listings: DataFrame, *also: str) -> DataFrame:
    """Lines whose item links to a SKU of the tenant (active or not), with the fulfillment flag and the columns `also`."""
    sku = skus.select("tenant_id", "sku_id", F.col("code").alias("sku_code"))
    lk = links.select("tenant_id", "item_id", "sku_id").join(sku, ["tenant_id", "sku_id"])
    ful = listings.select("tenant_id", "item_id", F.col("is_fulfillment").alias("_ful"))
    return (lines.join(lk, ["tenant_id", "item_id"])
            .join(ful, ["tenant_id", "item_id"], "left")
            .select("tenant_id", "order_id", "item_id", "quantity", "sku_id", "sku_code",
                    F.coalesce("_ful", F.lit(False)).alias("is_fulfillment"), *also))


def pending_sale_lines(lines: DataFrame, attributed: DataFrame) -> DataFrame:
    """New lines without a SKU link; left unrecorded so a later run retries them."""
    return (lines.join(attributed.select(*LINE_KEY), LINE_KEY, "left_anti")
            .select("tenant_id", "order_id", "item_id", "quantity"))


def first_store_per_code(stock: DataFrame) -> DataFrame:
    """Smallest store id (text order) holding a stock row per (tenant, seller SKU)."""
    return (stock.where(F.col("seller_sku").isNotNull())
            .groupBy("tenant_id", "seller_sku").agg(F.min("store_id").alias("first_store"))
            .withColumnRenamed("seller_sku", "sku_code"))


def stock_mode(tenants: DataFrame) -> DataFrame:
    return tenants.select("tenant_id", F.coalesce("multi_warehouse", F.lit(False)).alias("multi_warehouse"))


def allocate_sales(attributed: DataFrame, tenants: DataFrame, stock: DataFrame, *also: str) -> DataFrame:
    """Warehouse each attributed line draws from, or why none, with the columns `also`.

    Not multi-warehouse: ``CENTRAL``; fulfillment line: ``FULFILLMENT``;
    otherwise the SKU's smallest store id (whatever its status or quantity):
    ``DEPLETE``, or ``NO_WAREHOUSE`` when the SKU has no stock row.
    """
    r = (attributed.join(stock_mode(tenants), "tenant_id", "left")
         .join(first_store_per_code(stock), ["tenant_id", "sku_code"], "left"))
    multi = F.coalesce("multi_warehouse", F.lit(False))
    outcome = (F.when(~multi, "CENTRAL").when(F.col("is_fulfillment"), "FULFILLMENT")
               .when(F.col("first_store").isNotNull(), "DEPLETE").otherwise("NO_WAREHOUSE"))
    return (r.select("tenant_id", "order_id", "item_id", "quantity", "sku_code", multi.alias("multi_warehouse"),
                     "first_store", outcome.alias("outcome"), *also)
            .select("tenant_id", "order_id", "item_id", "quantity", "sku_code", "multi_warehouse",
                    F.when(F.col("outcome") == "DEPLETE", F.col("first_store")).alias("store_id"), "outcome", *also))


def deplete_by_store(stock: DataFrame, demand: DataFrame, now: dt.datetime) -> DataFrame:
    """Subtract demand (tenant_id, seller_sku, store_id, quantity) with a floor at 0.

    Demand is summed per key first, so each stock row joins at most one
    demand row and row multiplicity is kept. Matched rows get
    ``max(coalesce(q, 0) - d, 0)`` and ``updated_at = now``; other rows,
    NULL quantities included, are unchanged.
    """
    d = (demand.groupBy("tenant_id", "seller_sku", "store_id").agg(F.sum("quantity").alias("_demand")))
    j = stock.join(d, ["tenant_id", "seller_sku", "store_id"], "left")
    hit = F.col("_demand").isNotNull()
    return j.select(*[
        (F.when(hit, F.greatest(F.coalesce("quantity", F.lit(0)) - F.col("_demand"), F.lit(0)))
         .otherwise(F.col("quantity")).cast("bigint").alias("quantity")) if c == "quantity" else
        (F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at")) if c == "updated_at" else
        F.col(c)
        for c in WAREHOUSE_STOCK_COLUMNS])


def deplete_stock_by_sales(stock: DataFrame, allocated: DataFrame, now: dt.datetime) -> DataFrame:
    """Warehouse stock after a run's ``DEPLETE`` lines."""
    demand = (allocated.where(F.col("outcome") == "DEPLETE")
              .select("tenant_id", F.col("sku_code").alias("seller_sku"), "store_id", "quantity"))
    return deplete_by_store(stock, demand, now)


class SalesRun(NamedTuple):
    lines: DataFrame          # allocate_sales rows; all of them enter the ledger
    stock: DataFrame          # warehouse_stock after depletion
    ledger_additions: DataFrame
    cursor: DataFrame         # (tenant_id, last_run) after the run
    report: DataFrame         # per tenant: processed, units, cutoff, multi_warehouse
    late_orders: DataFrame
    pending_lines: DataFrame


def process_sales(orders: DataFrame, ledger: DataFrame, tenants: DataFrame, cursor: DataFrame,
                  links: DataFrame, skus: DataFrame, listings: DataFrame, stock: DataFrame,
                  now: dt.datetime, lookback_minutes: int = 120) -> SalesRun:
    """The whole sales run over all tenants."""
    window = sales_window(tenants, cursor, now, lookback_minutes)
    new = new_sale_lines(orders, ledger, window, now)
    attributed = attribute_sales(new, links, skus, listings)
    allocated = allocate_sales(attributed, tenants, stock)
    new_stock = deplete_stock_by_sales(stock, allocated, now)
    additions = allocated.select(*LINE_KEY, "quantity")
    new_cursor = tenants.select("tenant_id", _ts(now).alias("last_run"))
    report = sales_run_report(allocated, tenants, window)
    return SalesRun(allocated, new_stock, additions, new_cursor, report,
                    late_paid_orders(orders, ledger, window, now), pending_sale_lines(new, attributed))


def sales_run_report(allocated: DataFrame, tenants: DataFrame, window: DataFrame) -> DataFrame:
    """Per tenant: lines and units recorded, cutoff used and stock mode."""
    per = allocated.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("processed"),
                                             F.sum("quantity").alias("units"))
    return (stock_mode(tenants).join(per, "tenant_id", "left")
            .join(window.select("tenant_id", "cutoff"), "tenant_id", "left")
            .select("tenant_id", F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "cutoff", "multi_warehouse"))


def late_paid_orders(orders: DataFrame, ledger: DataFrame, window: DataFrame, now: dt.datetime) -> DataFrame:
    """Paid orders created before the cutoff whose valid lines are still missing from the ledger."""
    docs = (orders.where(F.col("status") == "paid")
            .withColumn("created_at", created_time(now))
            .join(window.select("tenant_id", "cutoff"), "tenant_id")
            .where(F.col("created_at") < F.col("cutoff")))
    first_doc = (docs.groupBy("tenant_id", F.col("id").alias("order_id"))
                 .agg(F.min_by("created_at", "seq").alias("created_at")))
    missing = (flatten_order_lines(docs.drop("created_at", "cutoff")).select(*LINE_KEY).distinct()
               .join(ledger.select(*LINE_KEY), LINE_KEY, "left_anti")
               .groupBy("tenant_id", "order_id").agg(F.count(F.lit(1)).alias("missing_items")))
    return (missing.join(first_doc, ["tenant_id", "order_id"])
            .select("tenant_id", "order_id", "created_at", F.col("missing_items").cast("bigint")))


def daily_item_sales(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Units and distinct orders per listing and creation day, each paid line counted once."""
    paid = orders.where(F.col("status") == "paid").withColumn("created_at", iso_timestamp(F.col("date_created")))
    dated = first_lines(flatten_order_lines(paid, "created_at")).where(F.col("created_at").isNotNull())
    return (dated.groupBy("tenant_id", "item_id", utc_date("created_at").alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("orders")))  # an item has one line left in each order


def latest_documents(orders: DataFrame) -> DataFrame:
    """Latest document (greatest seq) per (tenant, order id): tenant_id, order_id, latest_seq, status."""
    return (orders.groupBy("tenant_id", F.col("id").alias("order_id"))
            .agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("latest_seq")))


WORD_BITS = 18  # of a hash, to number the words that hold the marks


def order_mark(order_id: str) -> tuple[Column, Column]:
    """Where an order is marked, by its hash: the number of a word and a bit of it (0 to 63)."""
    hashed = F.xxhash64("tenant_id", order_id)
    return F.shiftrightunsigned(hashed, 64 - WORD_BITS), hashed.bitwiseAND(F.lit(63)).cast("int")


def order_marks(orders: DataFrame) -> DataFrame:
    """The marks of the documents' orders (word, bits): at most 2^18 rows or 11 MB, however many orders there are."""
    word, bit = order_mark("id")
    return (orders.select(word.alias("word"), bit.alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def of_marked_orders(rows: DataFrame, order_id: str, marks: DataFrame) -> DataFrame:
    """All rows of marked orders, and those of others that happen to share a mark.

    Drops rows without a match before a join or grouping shuffles them: about 90% of them when 1.6 million orders are
    marked, 40% when 15 million are.
    """
    word, bit = order_mark(order_id)
    marked = (word == F.col("word")) & (F.getbit("bits", bit) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")


def cancelled_recorded_orders(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Ledger lines whose order's latest document is cancelled.

    Such an order has a cancelled document, so most rows of other orders are dropped before they are shuffled.
    """
    marks = order_marks(orders.where(F.col("status") == "cancelled"))
    cancelled = latest_documents(of_marked_orders(orders, "id", marks)).where(F.col("status") == "cancelled")
    return (of_marked_orders(ledger, "order_id", marks).join(cancelled, ["tenant_id", "order_id"])
            .select("tenant_id", "order_id", "item_id", "quantity", "latest_seq"))


def approx_distinct_orders(orders: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct paid orders per tenant and landing day (UTC), from an HLL sketch.

    The DataSketches HLL sketch keeps small groups in its sparse mode
    (near-exact counts) and large ones in ``2^lg_config_k`` registers
    (relative error about ``1.04 / 2^(lg_config_k / 2)``, 0.4% at 16).
    Sketches are merged map-side, so no group's ids meet in one task.
    """
    return (orders.where(F.col("status") == "paid")
            .groupBy("tenant_id", utc_date("landed_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("double").alias("orders_estimate")))


def top_selling_items(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` items with the most ledger units (ties by item id).

    Units are summed per (tenant, item) with map-side partial aggregation;
    the rank filter lets Spark keep only the top rows per partition before
    the per-tenant exchange, so a very large tenant does not funnel all its
    items into one task.
    """
    per_item = (ledger.groupBy("tenant_id", "item_id")
                .agg(F.sum("quantity").cast("bigint").alias("units"),
                     F.count(F.lit(1)).alias("orders")))  # the ledger holds an item once per order
    w = Window.partitionBy("tenant_id").orderBy(F.col("units").desc(), F.col("item_id").asc())
    return (per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tenant_id", F.col("rank").cast("int"), "item_id", "units", "orders"))


def quarantine_order_docs(orders: DataFrame) -> DataFrame:
    """Documents a sales run cannot use fully, with every reason that applies."""
    items = F.col("order_items")
    bad_item = F.exists(items, lambda x: x["item"].isNull() | x["item"]["id"].isNull() | (x["item"]["id"] == ""))
    bad_qty = F.exists(items, lambda x: F.coalesce(truncated_number(x["quantity"]), F.lit(0)) <= 0)
    date = F.col("date_created")
    reasons = F.filter(F.array(
        F.when(is_blank("id"), F.lit("no_id")),
        F.when(iso_timestamp(date).isNull(), F.lit("bad_date")),
        F.when(items.isNull() | (F.size(items) == 0), F.lit("no_lines")),
        F.when(F.coalesce(bad_item, F.lit(False)), F.lit("bad_item")),
        F.when(F.coalesce(bad_qty, F.lit(False)), F.lit("bad_quantity")),
    ), lambda r: r.isNotNull())
    return (orders.select("seq", "tenant_id", F.col("id").alias("order_id"), "status", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def _lines_sql(docs: str) -> str:
    """All lines (valid or not) of a DuckDB relation of order documents."""
    return f"""
    SELECT d.seq, CAST(t.ord - 1 AS INTEGER) AS position, d.tenant_id, d.id AS order_id, d.status,
           t.u.item.id AS item_id, CAST(COALESCE({truncated_sql('t.u.quantity')}, 0) AS BIGINT) AS quantity
    FROM {docs} d, unnest(d.order_items) WITH ORDINALITY AS t(u, ord)"""


def valid_lines_sql(docs: str) -> str:
    return f"SELECT * FROM ({_lines_sql(docs)}) WHERE item_id IS NOT NULL AND item_id <> '' AND quantity > 0"


def first_lines_sql(docs: str) -> str:
    return f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id, item_id ORDER BY seq, position) AS rn
        FROM ({valid_lines_sql(docs)})
    ) WHERE rn = 1"""


FLATTEN_ORDER_LINES_SQL = valid_lines_sql("order_docs")

DAILY_ITEM_SALES_SQL = f"""
WITH paid AS (SELECT * FROM order_docs WHERE status = 'paid'),
l AS ({first_lines_sql('paid')}),
d AS (SELECT l.*, {iso_timestamp_sql('p.date_created')} AS created_at FROM l JOIN paid p ON p.seq = l.seq)
SELECT tenant_id, item_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM d WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

CANCELLED_RECORDED_ORDERS_SQL = """
WITH latest AS (
    SELECT tenant_id, id AS order_id, arg_max(status, seq) AS status, max(seq) AS latest_seq
    FROM order_docs GROUP BY 1, 2
)
SELECT g.tenant_id, g.order_id, g.item_id, g.quantity, l.latest_seq
FROM sales_ledger g JOIN latest l ON l.tenant_id = g.tenant_id AND l.order_id = g.order_id
WHERE l.status = 'cancelled'
"""

TOP_SELLING_ITEMS_SQL = """
WITH per AS (
    SELECT tenant_id, item_id, CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
    FROM sales_ledger GROUP BY 1, 2
)
SELECT tenant_id, CAST(rnk AS INTEGER) AS rank, item_id, units, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY units DESC, item_id) AS rnk FROM per
) WHERE rnk <= 10
"""

QUARANTINE_ORDER_DOCS_SQL = f"""
SELECT seq, tenant_id, id AS order_id, status, reasons FROM (
    SELECT seq, tenant_id, id, status, list_filter([
        CASE WHEN id IS NULL OR {strip_sql('id')} = '' THEN 'no_id' END,
        CASE WHEN {iso_timestamp_sql('date_created')} IS NULL THEN 'bad_date' END,
        CASE WHEN order_items IS NULL OR len(order_items) = 0 THEN 'no_lines' END,
        CASE WHEN COALESCE(list_bool_or(list_transform(order_items,
                  lambda x: x.item IS NULL OR x.item.id IS NULL OR x.item.id = '')), false) THEN 'bad_item' END,
        CASE WHEN COALESCE(list_bool_or(list_transform(order_items,
                  lambda x: COALESCE({truncated_sql('x.quantity')}, 0) <= 0)), false) THEN 'bad_quantity' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM order_docs
) WHERE len(reasons) > 0
"""
