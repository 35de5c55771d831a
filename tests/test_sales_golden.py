"""Sales run on a small hand-built case: window, dedup, attribution, allocation and floored depletion."""

import datetime as dt

from shelfwise.operators import sales
from shelfwise.schemas import schema

NOW = dt.datetime(2026, 5, 1, 12, 0)


def _orders(spark):
    def doc(seq, oid, created, lines, status="paid"):
        items = [{"item": {"id": i}, "quantity": q} for i, q in lines]
        return (seq, 1, oid, status, created, NOW, items)

    rows = [
        doc(1, "o1", "2026-05-01T11:50:00Z", [("I1", "0"), ("I1", "3"), ("I1", "9")]),
        doc(2, "o2", "2026-05-01T08:40:00-03:00", [("I2", "2"), ("I3", "1")]),
        doc(3, "o3", "not a date", [("I4", "1")]),
        doc(4, "o0", "2026-05-01T10:00:00Z", [("I1", "7")]),
        doc(5, "o4", "2026-05-01T09:00:00", [("I1", "4")]),
        doc(6, "o5", "2026-05-01T08:59:00Z", [("I1", "1")]),
        doc(7, "o6", "2026-05-01T11:55:00Z", [("I1", "5")], status="cancelled"),
    ]
    return spark.createDataFrame(rows, schema("order_docs"))


def _state(spark):
    tenants = spark.createDataFrame([(1, "Loja", True, NOW, True)], schema("tenants"))
    cursor = spark.createDataFrame([(1, dt.datetime(2026, 5, 1, 11, 0))], schema("sales_cursor"))
    skus = spark.createDataFrame([(10, 1, "A", "a", 0, 0, True, NOW), (11, 1, "B", "b", 0, 0, True, NOW)],
                                 schema("skus"))
    links = spark.createDataFrame([("I1", 1, 10, None, "AUTO"), ("I2", 1, 10, None, "AUTO"),
                                   ("I4", 1, 11, None, "AUTO")], schema("links"))
    listings = spark.createDataFrame(
        [("I1", 1, None, None, "t", "A", False, "LISTA", "ativo", "active", None, 1, "drop_off", False, NOW),
         ("I2", 1, None, None, "t", "A", False, "LISTA", "ativo", "active", None, 1, "fulfillment", True, NOW)],
        schema("listings"))
    stock = spark.createDataFrame(
        [(1, "A", "10", None, None, None, None, 5, None, NOW, NOW),
         (1, "A", "8", None, None, None, None, 50, None, NOW, NOW)], schema("warehouse_stock"))
    ledger = spark.createDataFrame([(1, "o0", "I1", 7)], schema("sales_ledger"))
    return tenants, cursor, skus, links, listings, stock, ledger


def test_sales_run_golden_case(spark):
    tenants, cursor, skus, links, listings, stock, ledger = _state(spark)
    run = sales.process_sales(_orders(spark), ledger, tenants, cursor, links, skus, listings, stock, NOW)
    lines = {(r.order_id, r.item_id): (r.quantity, r.outcome, r.store_id) for r in run.lines.collect()}
    assert lines == {
        ("o1", "I1"): (3, "DEPLETE", "10"),
        ("o2", "I2"): (2, "FULFILLMENT", None),
        ("o3", "I4"): (1, "NO_WAREHOUSE", None),
        ("o4", "I1"): (4, "DEPLETE", "10"),
    }
    assert sum(q for q, _, _ in lines.values()) == 10
    assert {(r.store_id, r.quantity) for r in run.stock.collect()} == {("10", 0), ("8", 50)}
    assert [(r.order_id, r.item_id) for r in run.pending_lines.collect()] == [("o2", "I3")]
    assert [r.order_id for r in run.late_orders.collect()] == ["o5"]
    assert [r.last_run for r in run.cursor.collect()] == [NOW]
    report = run.report.collect()[0]
    assert (report.processed, report.units, report.cutoff, report.multi_warehouse) == (
        4, 10, dt.datetime(2026, 5, 1, 9, 0), True)


def test_replaying_a_run_changes_nothing(spark):
    tenants, cursor, skus, links, listings, stock, ledger = _state(spark)
    orders = _orders(spark)
    first = sales.process_sales(orders, ledger, tenants, cursor, links, skus, listings, stock, NOW)
    ledger2 = ledger.unionByName(first.ledger_additions)
    stock2 = spark.createDataFrame(first.stock.collect(), stock.schema)
    second = sales.process_sales(orders, ledger2, tenants, cursor, links, skus, listings, stock2, NOW)
    assert second.lines.count() == 0
    assert sorted(map(tuple, second.stock.select("store_id", "quantity").collect())) == \
        sorted(map(tuple, stock2.select("store_id", "quantity").collect()))


def test_depletion_equals_line_by_line(spark):
    stock = spark.createDataFrame(
        [(1, "A", "1", None, None, None, None, 5, None, NOW, NOW),
         (1, "A", "2", None, None, None, None, None, None, NOW, NOW),
         (1, "B", "1", None, None, None, None, -3, None, NOW, NOW),
         (1, None, "1", None, None, None, None, None, None, NOW, NOW),
         (1, "C", "1", None, None, None, None, None, None, NOW, NOW)], schema("warehouse_stock"))
    demand = [(1, "A", "1", 2), (1, "A", "1", 4), (1, "A", "2", 1), (1, "B", "1", 1)]
    expected = {}
    for r in stock.collect():
        q = r.quantity
        for t, s, st, d in demand:
            if (t, s, st) == (r.tenant_id, r.seller_sku, r.store_id):
                q = max((q or 0) - d, 0)
        expected[(r.seller_sku, r.store_id)] = q
    d = spark.createDataFrame(demand, "tenant_id BIGINT, seller_sku STRING, store_id STRING, quantity BIGINT")
    got = {(r.seller_sku, r.store_id): r.quantity for r in sales.deplete_by_store(stock, d, NOW).collect()}
    assert got == expected
