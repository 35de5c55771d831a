"""Streaming jobs: order feed to ledger and stock, listing cache, stock reconciliation.

Each job reads its feed with Structured Streaming and applies every
micro-batch with ``foreachBatch`` against state tables kept per batch
(see ``feeds``). Results do not depend on how the feed is cut into batches:
within a batch the same first-wins / last-wins / in-order rules apply as in
the batch jobs, and across batches the state tables carry what earlier
batches did. The run folder can be passed back in to resume after a
restart; the stream checkpoint then skips what was already applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import listings as listing_ops
from shelfwise.operators import reports, sales
from shelfwise.operators.stock import STOCK_KEY, flatten_stock_locations
from shelfwise.plans.clock import run_time
from shelfwise.schemas import LISTING_COLUMNS, WAREHOUSE_STOCK_COLUMNS
from shelfwise.sources.tables import Tables
from shelfwise.streaming.feeds import batch_path, latest_state, read_batches, read_feed_stream, read_state, run_folder

RECORDED_DDL = ("tenant_id BIGINT, order_id STRING, item_id STRING, quantity BIGINT, sku_code STRING, seq BIGINT, "
                "outcome STRING, store_id STRING, batch_id BIGINT")
PENDING_DDL = ("seq BIGINT, position INT, tenant_id BIGINT, order_id STRING, status STRING, item_id STRING, "
               "quantity BIGINT")
RECONCILE_LOG_DDL = ("tenant_id BIGINT, seller_sku STRING, store_id STRING, seq BIGINT, position INT, "
                     "remote_quantity BIGINT, local_quantity BIGINT, difference BIGINT, batch_id BIGINT")


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class SaleLineStream:
    """Records paid order lines once as the feed streams in, without a time window.

    Per batch: valid paid lines, the first per (tenant, order, item) by
    (seq, position), minus keys already in the ledger (starting ledger plus
    earlier batches), attributed through links. Attributed lines are
    recorded and deplete warehouse stock as the sales job does; the others
    stay pending and are offered again with every batch, so a link added
    later still records them. With ``report`` each batch also writes the
    reorder report as it then stands.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None,
                 now: dt.datetime | None = None, max_files_per_trigger: int | None = None, report: bool = False):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.report = report
        self.folder = folder or run_folder(spark, "sale_lines")
        self.now = run_time(now)
        self.max_files = max_files_per_trigger

    def recorded(self) -> DataFrame:
        return read_batches(self.spark, self.folder, "recorded", RECORDED_DDL)

    def stock(self) -> DataFrame:
        return latest_state(self.spark, self.folder, "warehouse_stock",
                            self.t.warehouse_stock.select(*WAREHOUSE_STOCK_COLUMNS))

    def ledger(self) -> DataFrame:
        added = self.recorded().select("tenant_id", "order_id", "item_id", "quantity")
        return self.t.sales_ledger.select("tenant_id", "order_id", "item_id", "quantity").unionByName(added)

    def pending(self) -> DataFrame:
        """Lines without a SKU link after the last batch."""
        return latest_state(self.spark, self.folder, "pending", self.spark.createDataFrame([], PENDING_DDL))

    def replenishment(self) -> DataFrame:
        """The reorder report with what is recorded so far."""
        t = self.t
        return reports.replenishment(t.skus, t.links, self.ledger(), t.tenants, self.stock(), t.listings)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        t = self.t
        waiting = read_state(self.spark, self.folder, "pending", batch_id,
                             self.spark.createDataFrame([], PENDING_DDL))
        landed = sales.flatten_order_lines(batch.where(F.col("status") == "paid"))
        earlier = read_batches(self.spark, self.folder, "recorded", RECORDED_DDL).where(F.col("batch_id") < batch_id)
        known = t.sales_ledger.select(*sales.LINE_KEY).unionByName(earlier.select(*sales.LINE_KEY))
        lines = sales.first_lines(landed.unionByName(waiting)).join(known, sales.LINE_KEY, "left_anti")
        lines.write.mode("overwrite").parquet(batch_path(self.folder, "new_lines", batch_id))
        new = self.spark.read.schema(PENDING_DDL).parquet(batch_path(self.folder, "new_lines", batch_id))
        attributed = sales.attribute_sales(new, t.links, t.skus, t.listings, "seq")
        stock = read_state(self.spark, self.folder, "warehouse_stock", batch_id,
                           t.warehouse_stock.select(*WAREHOUSE_STOCK_COLUMNS))
        recorded = (sales.allocate_sales(attributed, t.tenants, stock, "seq")
                    .select("tenant_id", "order_id", "item_id", "quantity", "sku_code", "seq", "outcome", "store_id"))
        recorded.write.mode("overwrite").parquet(batch_path(self.folder, "recorded", batch_id))
        done = self.spark.read.parquet(batch_path(self.folder, "recorded", batch_id))
        pending = (new.join(done.select(*sales.LINE_KEY), sales.LINE_KEY, "left_anti")
                   .select("seq", "position", "tenant_id", "order_id", "status", "item_id", "quantity"))
        pending.write.mode("overwrite").parquet(batch_path(self.folder, "pending", batch_id))
        (sales.deplete_stock_by_sales(stock, done, self.now)
         .write.mode("overwrite").parquet(batch_path(self.folder, "warehouse_stock", batch_id)))
        if self.report:
            self.replenishment().write.mode("overwrite").parquet(batch_path(self.folder, "replenishment", batch_id))

    def run(self) -> "SaleLineStream":
        stream = read_feed_stream(self.spark, self.tables_dir, "order_docs", self.max_files)
        _run(stream, self._apply, f"{self.folder}/_checkpoint")
        return self


def stream_new_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the ledger gains while the whole order feed streams in."""
    job = SaleLineStream(spark, tables_dir).run()
    return job.recorded().select("tenant_id", "order_id", "item_id", "quantity", "sku_code", "seq")


def stream_replenishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder report, refreshed after each batch, once every streamed line is recorded and depleted."""
    job = SaleLineStream(spark, tables_dir, report=True).run()
    return latest_state(spark, job.folder, "replenishment", job.replenishment())


class SalesStream:
    """The windowed sales job run per micro-batch with a moving per-tenant cursor.

    Each batch acts at the latest landing time it holds; the cursor after a
    batch is that time for every tenant, so the next batch's window starts
    at it minus the lookback. Ledger and stock carry over between batches.

    No line is lost: orders that land after their window are written as late
    orders of the batch, and documents with unlinked lines join the next
    batch until the window has passed them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None,
                 cursor: DataFrame | None = None, lookback_minutes: int = 120,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.folder = folder or run_folder(spark, "sales")
        self.cursor0 = cursor if cursor is not None else self.t.optional("sales_cursor")
        self.lookback = lookback_minutes
        self.max_files = max_files_per_trigger

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        t = self.t
        states = {
            "sales_cursor": self.cursor0.select("tenant_id", "last_run"),
            "warehouse_stock": t.warehouse_stock.select(*WAREHOUSE_STOCK_COLUMNS),
            "open_orders": t.order_docs.limit(0),
        }
        states = {k: read_state(self.spark, self.folder, k, batch_id, start) for k, start in states.items()}
        now = batch.agg(F.max("landed_at")).first()[0]
        if now is None:  # nothing landed: the next batch goes on from the same state
            for name, state in states.items():
                state.write.mode("overwrite").parquet(batch_path(self.folder, name, batch_id))
            return
        orders = batch.unionByName(states["open_orders"])
        stock = states["warehouse_stock"]
        earlier = read_batches(self.spark, self.folder, "recorded", RECORDED_DDL).where(F.col("batch_id") < batch_id)
        ledger = t.sales_ledger.select(*sales.LINE_KEY, "quantity").unionByName(
            earlier.select(*sales.LINE_KEY, "quantity"))
        run = sales.process_sales(orders, ledger, t.tenants, states["sales_cursor"], t.links, t.skus, t.listings,
                                  stock, now, self.lookback)
        (run.lines.withColumn("seq", F.lit(None).cast("bigint"))
         .select("tenant_id", "order_id", "item_id", "quantity", "sku_code", "seq", "outcome", "store_id")
         .write.mode("overwrite").parquet(batch_path(self.folder, "recorded", batch_id)))
        done = self.spark.read.parquet(batch_path(self.folder, "recorded", batch_id))
        waiting = run.pending_lines.select("tenant_id", F.col("order_id").alias("id")).distinct()
        for name, table in {
            "late_orders": run.late_orders,
            "open_orders": orders.join(waiting, ["tenant_id", "id"], "left_semi").select(*t.order_docs.columns),
            "warehouse_stock": sales.deplete_stock_by_sales(stock, done, now),
            "sales_cursor": run.cursor,
        }.items():
            table.write.mode("overwrite").parquet(batch_path(self.folder, name, batch_id))

    def run(self) -> "SalesStream":
        stream = read_feed_stream(self.spark, self.tables_dir, "order_docs", self.max_files)
        _run(stream, self._apply, f"{self.folder}/_checkpoint")
        return self

    def recorded(self) -> DataFrame:
        return read_batches(self.spark, self.folder, "recorded", RECORDED_DDL)


def stream_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines recorded by the sales job run over the streamed order feed."""
    return SalesStream(spark, tables_dir).run().recorded().drop("seq")


class ListingCacheStream:
    """Keeps the listing cache current from streamed listing envelopes.

    Each usable envelope replaces its item's row when its seq is newer than
    the one that built the row; items absent from the stream keep theirs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None,
                 now: dt.datetime | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.folder = folder or run_folder(spark, "listing_cache")
        self.now = run_time(now)
        self.max_files = max_files_per_trigger

    def initial(self) -> DataFrame:
        return self.t.listings.select(*LISTING_COLUMNS).withColumn("_seq", F.lit(None).cast("bigint"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        cache = read_state(self.spark, self.folder, "listings", batch_id, self.initial())
        winners = listing_ops.winning_envelopes(batch)
        fresh = listing_ops.normalize_winners(winners, self.now).join(
            winners.select("tenant_id", "item_id", F.col("seq").alias("_seq")), ["tenant_id", "item_id"])
        old = cache.select("tenant_id", "item_id", F.col("_seq").alias("_old_seq"))
        fresh = (fresh.join(old, ["tenant_id", "item_id"], "left")
                 .where(F.col("_old_seq").isNull() | (F.col("_seq") > F.col("_old_seq"))).drop("_old_seq"))
        kept = cache.join(fresh.select("tenant_id", "item_id"), ["tenant_id", "item_id"], "left_anti")
        (kept.unionByName(fresh.select(*LISTING_COLUMNS, "_seq"))
         .write.mode("overwrite").parquet(batch_path(self.folder, "listings", batch_id)))

    def run(self) -> "ListingCacheStream":
        stream = read_feed_stream(self.spark, self.tables_dir, "listing_envelopes", self.max_files)
        _run(stream, self._apply, f"{self.folder}/_checkpoint")
        return self

    def cache(self) -> DataFrame:
        return latest_state(self.spark, self.folder, "listings", self.initial()).select(*LISTING_COLUMNS)


def stream_listing_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing cache after the whole envelope stream."""
    return ListingCacheStream(spark, tables_dir).run().cache()


def fold_remote_documents(stock: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply remote stock documents to local rows one document at a time, in seq order.

    Per local row, the matching locations of all documents are folded in
    (seq, position) order with ``aggregate``: each location is compared with
    the row's quantity at the start of its document and a differing one is
    logged and becomes the new quantity. Returns (new stock, log rows).
    """
    locs = flatten_stock_locations(docs).select("tenant_id", "user_product_id", "store_id", "seq", "position",
                                                F.col("quantity").alias("r"))
    rows = stock.where(F.col("seller_sku").isNotNull()).select(*STOCK_KEY, "user_product_id", "quantity")
    events = (rows.join(locs, ["tenant_id", "user_product_id", "store_id"])
              .groupBy(*STOCK_KEY)
              .agg(F.first(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("q0"),
                   F.sort_array(F.collect_list(F.struct("seq", "position", "r"))).alias("ev")))
    init = F.struct(F.col("q0").alias("q"), F.col("q0").alias("qs"), F.lit(-1).cast("bigint").alias("cur"),
                    F.array().cast("array<struct<seq:bigint,position:int,r:bigint,q:bigint>>").alias("out"))

    def step(acc, x):
        qs = F.when(x["seq"] != acc["cur"], acc["q"]).otherwise(acc["qs"])
        diff = x["r"] != qs
        return F.struct(F.when(diff, x["r"]).otherwise(acc["q"]).alias("q"), qs.alias("qs"),
                        x["seq"].alias("cur"),
                        F.when(diff, F.concat(acc["out"], F.array(F.struct(
                            x["seq"].alias("seq"), x["position"].alias("position"), x["r"].alias("r"),
                            qs.alias("q"))))).otherwise(acc["out"]).alias("out"))

    folded = events.select(*STOCK_KEY, F.aggregate("ev", init, step).alias("f"))
    log = (folded.select(*STOCK_KEY, F.explode("f.out").alias("o"))
           .select(*STOCK_KEY, F.col("o.seq").alias("seq"), F.col("o.position").alias("position"),
                   F.col("o.r").alias("remote_quantity"), F.col("o.q").alias("local_quantity"),
                   (F.col("o.r") - F.col("o.q")).alias("difference")))
    changed = folded.where(F.size("f.out") > 0).select(*STOCK_KEY, F.col("f.q").alias("_new"))
    j = stock.join(changed, STOCK_KEY, "left")
    new_stock = j.select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("quantity")).cast("bigint").alias("quantity")
        if c == "quantity" else F.col(c) for c in WAREHOUSE_STOCK_COLUMNS])
    return new_stock, log


class StockReconcileStream:
    """Reconciles warehouse stock as remote stock documents stream in (no seeding)."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.folder = folder or run_folder(spark, "stock_reconcile")
        self.max_files = max_files_per_trigger

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        stock = read_state(self.spark, self.folder, "warehouse_stock", batch_id,
                           self.t.warehouse_stock.select(*WAREHOUSE_STOCK_COLUMNS))
        new_stock, log = fold_remote_documents(stock, batch)
        log.write.mode("overwrite").parquet(batch_path(self.folder, "log", batch_id))
        new_stock.write.mode("overwrite").parquet(batch_path(self.folder, "warehouse_stock", batch_id))

    def run(self) -> "StockReconcileStream":
        stream = read_feed_stream(self.spark, self.tables_dir, "stock_docs", self.max_files)
        _run(stream, self._apply, f"{self.folder}/_checkpoint")
        return self

    def log(self) -> DataFrame:
        return read_batches(self.spark, self.folder, "log", RECONCILE_LOG_DDL).drop("batch_id")

    def stock(self) -> DataFrame:
        return latest_state(self.spark, self.folder, "warehouse_stock",
                            self.t.warehouse_stock.select(*WAREHOUSE_STOCK_COLUMNS))


def stream_stock_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every difference logged while the remote stock documents stream in."""
    return StockReconcileStream(spark, tables_dir).run().log()


STREAM_NEW_SALE_LINES_SQL = f"""
WITH paid AS (SELECT * FROM order_docs WHERE status = 'paid'),
l AS ({sales.first_lines_sql('paid')})
SELECT l.tenant_id, l.order_id, l.item_id, l.quantity, s.code AS sku_code, l.seq
FROM l
JOIN links k ON k.tenant_id = l.tenant_id AND k.item_id = l.item_id
JOIN skus s ON s.tenant_id = k.tenant_id AND s.sku_id = k.sku_id
WHERE NOT EXISTS (SELECT 1 FROM sales_ledger g WHERE g.tenant_id = l.tenant_id AND g.order_id = l.order_id
                  AND g.item_id = l.item_id)
"""

STREAM_LISTING_CACHE_SQL = f"""
WITH fresh AS ({listing_ops.NORMALIZE_LISTINGS_SQL})
SELECT tenant_id, item_id, user_product_id, inventory_id, title, seller_sku, is_catalog, listing_type, status,
       status_raw, price, available_quantity, logistic_type, is_fulfillment, updated_at
FROM listings c
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.tenant_id = c.tenant_id AND f.item_id = c.item_id)
UNION ALL
SELECT * FROM fresh
"""
