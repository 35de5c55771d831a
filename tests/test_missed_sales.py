"""Missed sales runs made up for in one pass equal running them one after another."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import catchup, sales
from shelfwise.schemas import schema
from shelfwise.sources.tables import Tables

DAY = dt.datetime(2026, 12, 28, tzinfo=dt.timezone.utc)
RUNS = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1, hours=5), DAY + dt.timedelta(days=4)]


def test_one_pass_equals_single_runs(spark, sf0001):
    t = Tables(spark, sf0001)
    # Little stock and all tenants with several warehouses, so that stock runs out between runs.
    tenants = t.tenants.withColumn("multi_warehouse", F.lit(True)).checkpoint()
    low = t.warehouse_stock.withColumn("quantity", F.col("quantity") % 4)
    low = low.union(low.where("seller_sku is not null").orderBy("seller_sku").limit(20)).checkpoint()
    got = catchup.missed_sales(t.order_docs, t.sales_ledger, tenants, t.links, t.skus, t.listings, low, RUNS)

    ledger, stock, cursor = t.sales_ledger, low, spark.createDataFrame([], schema("sales_cursor"))
    expected = []
    for now in RUNS:
        landed = t.order_docs.where(F.col("landed_at") <= F.lit(now))
        run = sales.process_sales(landed, ledger, tenants, cursor, t.links, t.skus, t.listings, stock, now)
        lines, stock = run.lines.checkpoint(), run.stock.checkpoint()
        left = {(r.tenant_id, r.seller_sku, r.store_id): r.q for r in
                stock.groupBy("tenant_id", "seller_sku", "store_id").agg(F.sum("quantity").alias("q")).collect()}
        expected += [(now.replace(tzinfo=None), r.tenant_id, r.order_id, r.item_id, r.quantity, r.sku_code, r.multi_warehouse,
                      r.store_id, r.outcome, left[r.tenant_id, r.sku_code, r.store_id] if r.store_id else None)
                     for r in lines.collect()]
        ledger, cursor = ledger.unionByName(lines.select(*ledger.columns)).checkpoint(), run.cursor
    found = [tuple(r) for r in got.lines.collect()]
    assert len({r[0] for r in found}) == len(RUNS)
    assert any(r[-1] == 0 for r in found) and any(r[-1] for r in found)
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sorted(map(str, got.stock.collect())) == sorted(map(str, stock.select(*got.stock.columns).collect()))


def test_first_run_that_sees_a_document(spark):
    hours = range(-60, 130, 3)
    times = [(DAY + dt.timedelta(hours=landed), DAY + dt.timedelta(hours=created) if created < 120 else None)
             for landed in hours for created in hours if created <= landed or created > 120]
    docs = spark.createDataFrame(times, "landed_at timestamp, created_at timestamp")
    for lookback in (120, 60 * 24 * 3):
        cutoffs = [RUNS[0] - dt.timedelta(days=1), *(run - dt.timedelta(minutes=lookback) for run in RUNS[:-1])]
        expected = [next((run.replace(tzinfo=None) for run, cutoff in zip(RUNS, cutoffs, strict=True)
                          if landed <= run and (created is None or created >= cutoff)), None) for landed, created in times]
        assert [r[0] for r in docs.select(catchup._first_run(RUNS, lookback)).collect()] == expected
        assert {run.replace(tzinfo=None) for run in RUNS} < set(expected)


def test_more_runs_do_not_read_dates_more_often(spark, sf0001, capsys):
    t = Tables(spark, sf0001)
    reads = []
    for n in (2, 40):
        days = [DAY + dt.timedelta(days=k) for k in range(n)]
        catchup.missed_sales(t.order_docs, t.sales_ledger, t.tenants, t.links, t.skus, t.listings, t.warehouse_stock,
                             days).lines.explain()
        reads.append(capsys.readouterr().out.count("date_created"))
    assert reads[0] == reads[1] > 0
