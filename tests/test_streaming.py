"""Streaming jobs give the same result however the feed is cut into micro-batches, and resume after a stop."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.schemas import schema
from shelfwise.sources.tables import read_table
from shelfwise.streaming.jobs import (
    ListingCacheStream,
    SaleLineStream,
    SalesStream,
    StockReconcileStream,
    fold_remote_documents,
)

TABLES = ["tenants", "skus", "links", "listings", "warehouse_stock", "sales_ledger", "warehouses"]


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """A table folder whose feeds are landed as several files, in seq order."""
    folder = tempfile.mkdtemp(prefix="shelfwise-landed-")
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for feed in ["order_docs", "listing_envelopes", "stock_docs"]:
        df = read_table(spark, sf0001, feed)
        bounds = df.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
        edges = [None, *bounds, None]
        for lo, hi in zip(edges, edges[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("seq") > lo)
            if hi is not None:
                part = part.where(F.col("seq") <= hi)
            part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{feed}.parquet"))
            time.sleep(1.1)
    return folder


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_sale_lines_do_not_depend_on_batches(spark, landed):
    cols = ["tenant_id", "order_id", "item_id", "quantity", "sku_code", "seq"]
    one = SaleLineStream(spark, landed).run()
    many = SaleLineStream(spark, landed, max_files_per_trigger=1).run()
    assert _rows(one.recorded(), cols) == _rows(many.recorded(), cols)
    stock_cols = ["tenant_id", "seller_sku", "store_id", "quantity"]
    assert _rows(one.stock(), stock_cols) == _rows(many.stock(), stock_cols)
    assert many.recorded().select("batch_id").distinct().count() > 1


def test_sale_line_stream_resumes_without_repeating(spark, landed):
    job = SaleLineStream(spark, landed, max_files_per_trigger=1).run()
    before = job.recorded().count()
    again = SaleLineStream(spark, landed, folder=job.folder, max_files_per_trigger=1).run()
    assert again.recorded().count() == before


def test_unlinked_lines_are_recorded_once_a_link_exists(spark, landed):
    first = SaleLineStream(spark, landed).run()
    line = first.pending().orderBy("seq").first()
    folder = tempfile.mkdtemp(prefix="shelfwise-linked-")
    for name in TABLES:
        shutil.copy(os.path.join(landed, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    shutil.copytree(os.path.join(landed, "order_docs.parquet"), os.path.join(folder, "order_docs.parquet"))
    job = SaleLineStream(spark, folder).run()
    sku = read_table(spark, folder, "skus").where(F.col("tenant_id") == line.tenant_id).first()
    link = [(line.item_id, line.tenant_id, sku.sku_id, None, "MANUAL")]
    linked = job.t.links.unionByName(spark.createDataFrame(link, schema("links"))).checkpoint()
    docs = read_table(spark, folder, "order_docs")
    docs.limit(1).write.mode("append").parquet(os.path.join(folder, "order_docs.parquet"))
    again = SaleLineStream(spark, folder, folder=job.folder)
    again.t._cache["links"] = linked
    again.run()
    key = (F.col("order_id") == line.order_id) & (F.col("item_id") == line.item_id)
    assert again.recorded().where(key).count() == 1 and again.pending().where(key).isEmpty()


def test_sales_stream_loses_no_line(spark, landed):
    from shelfwise.operators.sales import LINE_KEY, flatten_order_lines
    from shelfwise.streaming.feeds import latest_state

    job = SalesStream(spark, landed, max_files_per_trigger=2).run()
    docs = read_table(spark, landed, "order_docs")
    lines = flatten_order_lines(docs.where(F.col("status") == "paid")).select(*LINE_KEY).distinct()
    known = job.recorded().select(*LINE_KEY).unionByName(job.t.sales_ledger.select(*LINE_KEY))
    late = spark.read.parquet(f"{job.folder}/late_orders").select("tenant_id", "order_id").distinct()
    waiting = latest_state(spark, job.folder, "open_orders", docs).select("tenant_id", F.col("id").alias("order_id"))
    rest = lines.join(known, LINE_KEY, "left_anti").join(late, ["tenant_id", "order_id"], "left_anti")
    undated = docs.where(F.col("date_created").isNull()).select("tenant_id", F.col("id").alias("order_id"))
    lost = rest.join(waiting, ["tenant_id", "order_id"], "left_anti")
    assert lost.join(undated, ["tenant_id", "order_id"], "left_anti").isEmpty(), lost.limit(5).collect()
    assert not late.isEmpty()


def test_listing_cache_stream_keeps_latest_usable_document(spark, landed):
    one = ListingCacheStream(spark, landed).run().cache()
    many = ListingCacheStream(spark, landed, max_files_per_trigger=1).run().cache()
    cols = one.columns
    assert _rows(one, cols) == _rows(many, cols)
    assert one.select("tenant_id", "item_id").distinct().count() == one.count()


def test_stock_reconcile_stream_matches_fold_of_all_documents(spark, landed):
    stream = StockReconcileStream(spark, landed, max_files_per_trigger=1).run()
    stock = read_table(spark, landed, "warehouse_stock")
    docs = spark.read.schema(schema("stock_docs")).parquet(os.path.join(landed, "stock_docs.parquet"))
    _, log = fold_remote_documents(stock, docs)
    cols = log.columns
    assert _rows(stream.log(), cols) == _rows(log, cols)


def test_fold_applies_documents_in_order(spark):
    stock = spark.createDataFrame(
        [(1, "A", "s1", None, "U", None, None, 5, None, None, None),
         (1, "B", "s1", None, "V", None, None, None, None, None, None)], schema("warehouse_stock"))
    docs = spark.createDataFrame(
        [(1, 1, "U", None, [{"type": "x", "store_id": "s1", "network_node_id": None, "quantity": "7"},
                            {"type": "x", "store_id": "s1", "network_node_id": None, "quantity": "9"},
                            {"type": "x", "store_id": "s1", "network_node_id": None, "quantity": "5"}]),
         (2, 1, "U", None, [{"type": "x", "store_id": "s1", "network_node_id": None, "quantity": "9"}]),
         (3, 1, "V", None, [{"type": "x", "store_id": "s1", "network_node_id": None, "quantity": "0"}])],
        schema("stock_docs"))
    new_stock, log = fold_remote_documents(stock, docs)
    assert _rows(log, ["seq", "position", "remote_quantity", "local_quantity"]) == [(1, 0, 7, 5), (1, 1, 9, 5)]
    assert dict(_rows(new_stock, ["seller_sku", "quantity"])) == {"A": 9, "B": None}


def test_a_batch_reads_each_document_once(spark, sf0001):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(status):
        read.add(1)
        return status

    job = SaleLineStream(spark, sf0001)
    orders = job.t.order_docs
    job._apply(orders.withColumn("status", counted.asNondeterministic()("status")), 0)
    assert read.value == orders.count() and not job.recorded().isEmpty()
