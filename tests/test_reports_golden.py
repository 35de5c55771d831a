"""Reports and plans on a few rows whose results were worked out by hand."""

import datetime as dt

from pyspark.sql.types import _parse_datatype_string

from shelfwise.operators import admin, listings, reports, status, stock
from shelfwise.schemas import schema

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def table(spark, name, *rows):
    """A state table of tenant 1 with the given columns; all others are NULL."""
    fields = _parse_datatype_string(schema(name)).fieldNames()
    return spark.createDataFrame([tuple(({"tenant_id": 1} | row).get(c) for c in fields) for row in rows], schema(name))


def test_replenishment(spark):
    """Central, unset and multi-warehouse mode, missing figures, and SKUs whose links dangle in part or in full."""
    mode = {1: False, 2: None, 3: True, 4: True, 5: False, 6: False}
    tenants = table(spark, "tenants", *({"tenant_id": t, "multi_warehouse": m} for t, m in mode.items()))
    figures = {1: (10, 5), 2: (10, 5), 3: (99, 0), 4: (99, None), 5: (10, 5), 6: (10, 5)}
    skus = table(spark, "skus", *(
        {"tenant_id": t, "sku_id": t, "code": "A", "central_stock": c, "min_stock": m, "active": True}
        for t, (c, m) in figures.items()))
    held = table(spark, "warehouse_stock", *({"tenant_id": t, "seller_sku": "A", "store_id": s, "quantity": q}
                                             for t, s, q in [(1, "1", 99), (3, "1", 3), (3, "2", 4)]))
    ledger = table(spark, "sales_ledger", *({"tenant_id": t, "order_id": "o", "item_id": f"i{t}", "quantity": q}
                                            for t, q in [(1, 5), (2, 4), (3, 9)]))
    links = table(spark, "links", *({"tenant_id": t, "item_id": i, "sku_id": t} for t, i in
                                    [(1, "i1"), (2, "i2"), (3, "i3"), (5, "gone"), (6, "i6"), (6, "j6"), (6, "gone6")]))
    cached = table(spark, "listings", *({"tenant_id": t, "item_id": i} for t, i in
                                        [(1, "i1"), (2, "i2"), (3, "i3"), (6, "i6"), (6, "j6")]))
    got = reports.replenishment(skus, links, ledger, tenants, held, cached).collect()
    assert [(r.tenant_id, r.stock, r.balance, r.status) for r in got] == [
        (3, 7, -2, "REPOR"), (4, 0, 0, "REPOR"), (1, 10, 5, "REPOR"), (2, 10, 6, "OK"), (6, 10, 10, "OK")]


def test_reorder_quantities(spark):
    report = spark.createDataFrame(
        [(1, 1, "A", 12, 5, "OK"), (1, 2, "B", -3, 5, "REPOR"), (1, 3, "C", 90, 0, "OK"), (1, 4, "D", 1, 4, "REPOR")],
        "tenant_id long, sku_id long, code string, balance long, min_stock long, status string")
    links = table(spark, "links", *({"item_id": f"i{k}", "sku_id": s} for k, s in enumerate([1, 1, 2, 3])))
    days = [("i0", 2, 10), ("i1", 31, 5), ("i1", 1, 70), ("i2", 9, 60), ("i3", 9, 15), ("unlinked", 9, 99)]
    daily = spark.createDataFrame([(1, i, dt.date(2026, 12, d), u, 1) for i, d, u in days] + [(1, "i0", dt.date(2027, 1, 1), 7, 1)],
                                  "tenant_id long, item_id string, day date, units long, orders long")
    got = reports.reorder_quantities(report, links, daily, dt.date(2027, 1, 1)).collect()
    assert {r.sku_id: (r.sold_30_days, r.days_left, r.order_units) for r in got} == {
        1: (15, 24.0, 8), 2: (60, 0.0, 68), 3: (15, 180.0, 0), 4: (0, None, 3)}


def test_status_plans_and_their_answers(spark):
    tenants = table(spark, "tenants", {}, {"tenant_id": 2, "multi_warehouse": True})
    skus = table(spark, "skus", *({"sku_id": k, "central_stock": c, "active": a} for k, c, a in
                                  [(1, None, True), (2, 3, True), (3, 3, False), (4, 3, True)]))
    links = table(spark, "links", *({"item_id": i, "sku_id": s} for i, s in
                                    [("d", 1), ("b", 1), ("c", 1), ("a", 1), ("e", 2), ("f", 3)]))
    cmds = spark.createDataFrame([(10, 1, "sync_sku", 1), (11, 1, "sync_sku", 2), (12, 1, "sync_sku", 3), (13, 1, "sync_sku", 4),
                                  (14, 2, "sync_sku", 1)], "seq long, tenant_id long, kind string, sku_id long")
    plan = status.plan_listing_status(cmds, tenants, skus, links)
    got = {r.seq: (r.outcome, r.reason, r.central_stock, [tuple(i) for i in r["items"]]) for r in plan.plans.collect()}
    assert got == {
        10: ("PLANNED", None, 0, [(i, "paused") for i in "abcd"]), 11: ("PLANNED", None, 3, [("e", "active")]),
        12: ("REJECTED", "not_found", None, []), 13: ("REJECTED", "no_links", None, []),
        14: ("REJECTED", "multi_warehouse", None, [])}
    assert {(r.seq, r.item_id, r.message) for r in plan.outbox.collect()} == {
        (10, i, '{"status":"paused"}') for i in "abcd"} | {(11, "e", '{"status":"active"}')}

    calls = [(1, 10, "a", 500, "busy"), (2, 10, "a", 200, None), (3, 10, "b", None, None), (5, 10, "c", 429, "slow"),
             (4, 10, "c", 200, None), (6, 11, "a", 200, None), (7, 12, "f", 200, None)]
    answers = table(spark, "marketplace_calls", *(
        {"call_id": c, "kind": "status_update", "request_seq": s, "item_id": i, "http_status": h, "error": e}
        for c, s, i, h, e in calls))
    settled = status.settle_status_updates(plan.plans, answers).collect()
    assert {r.seq: (r.applied, r.failures, r.waiting, [tuple(x) for x in r.failed_items]) for r in settled} == {
        10: (1, 2, 1, [("b", None), ("c", "slow")]), 11: (0, 0, 1, [])}


def test_depletion_by_node(spark):
    stores = table(spark, "warehouses", *({"store_id": s, "network_node_id": n, "status": x} for s, n, x in
                                          [("8", "n1", "active"), ("10", "n1", "active"), ("1", "n1", "paused"), ("2", "n2", "paused")]))
    held = table(spark, "warehouse_stock", *({"seller_sku": k, "store_id": s, "quantity": 5} for k, s in
                                             [("A", "10"), ("A", "8"), ("B", "8")]))
    demand = spark.createDataFrame([(1, "A", "n1", 4), (1, "A", "n1", 3), (1, "A", "n2", 1), (1, "B", "n1", 1)],
                                   "tenant_id long, seller_sku string, network_node_id string, quantity long")
    left, outcomes = stock.deplete_by_node(held, stores, demand, NOW)
    assert {(r.seller_sku, r.store_id): r.quantity for r in left.collect()} == {("A", "10"): 0, ("A", "8"): 5, ("B", "8"): 5}
    assert {(r.seller_sku, r.network_node_id): (r.store_id, r.quantity, r.outcome) for r in outcomes.collect()} == {
        ("A", "n1"): ("10", 7, "DEPLETED"), ("A", "n2"): (None, 1, "NO_WAREHOUSE"), ("B", "n1"): ("10", 1, "NO_STOCK_ROW")}


def test_stock_at_closed_stores(spark):
    tenants = table(spark, "tenants", {"multi_warehouse": True}, {"tenant_id": 2}, {"tenant_id": 3})
    rows = [(1, "A", "10", 5), (1, "A", "8", 1), (1, None, "8", None), (1, "B", "8", 2), (1, "C", "7", 2), (1, "B", "9", 2),
            (2, "A", "1", 3), (3, "A", "1", 3)]
    held = table(spark, "warehouse_stock", *({"tenant_id": t, "seller_sku": k, "store_id": s, "quantity": q} for t, k, s, q in rows))
    lists = [(1, 1, [("10", "active")]), (1, 2, [("10", "active"), ("10", "closed"), ("7", "active"), ("8", None)]), (2, 3, None)]
    calls = table(spark, "marketplace_calls", *(
        {"tenant_id": t, "call_id": c, "kind": "stores", "stores": x and [(i, None, None, s) for i, s in x]} for t, c, x in lists))
    got = stock.closed_store_stock(tenants, held, calls).collect()
    assert {(r.tenant_id, r.store_id): (r.listed, r.remote_status, r.units, r.selling_skus) for r in got} == {
        (1, "10"): (True, "closed", 5, 1), (1, "8"): (True, None, 3, 1), (1, "9"): (False, None, 2, 0),
        (2, "1"): (False, None, 3, 0)}


def test_listings_that_the_fetch_missed(spark):
    pages = [(1, ["a", "b", None, "", "b"]), (1, None), (2, ["a"]), (1, ["c", "a"])]
    calls = table(spark, "marketplace_calls", *({"tenant_id": t, "kind": "items", "items": x} for t, x in pages))
    body = _parse_datatype_string(schema("listing_envelopes"))["body"].dataType.fieldNames()
    fetched = table(spark, "listing_envelopes", *(
        {"tenant_id": t, "code": c, "body": i and (i, *[None] * (len(body) - 1))} for t, c, i in
        [(1, 200, "a"), (1, 404, None), (1, 500, "b"), (2, 200, "a")]))
    gaps = listings.listing_fetch_gaps(calls, fetched, table(spark, "listings", {"item_id": "b"}),
                                       table(spark, "links", {"item_id": "c"}, {"item_id": "b", "tenant_id": 2}))
    assert {tuple(r) for r in gaps.missing.collect()} == {(1, "b", True, False), (1, "c", False, True)}
    assert {tuple(r) for r in gaps.tenants.collect()} == {(1, 3, 2, False), (2, 1, 0, True)}


def test_tenants_that_cannot_be_served(spark):
    tenants = table(spark, "tenants", *({"tenant_id": t, "active": t != 2} for t in (1, 2, 3)))
    users = table(spark, "users", {"active": True}, {"tenant_id": 2, "active": False}, {"tenant_id": 3, "active": True})
    soon = NOW + dt.timedelta(minutes=2)
    connections = table(spark, "connections", {"connection_id": 1, "expires_at": None}, {
        "connection_id": 2, "expires_at": soon + dt.timedelta(seconds=1)}, {"tenant_id": 3, "connection_id": 3, "expires_at": soon})
    ended = [(1, "B", "ERRO", 5), (2, "B", "SUCESSO", 4), (3, "A", "ERRO", 5), (4, "PROCESSAR_VENDAS", "SUCESSO", 3),
             (5, "PROCESSAR_VENDAS", "ERRO", 6), (6, "A", "PROCESSANDO", 9), (7, "C", "ERRO", 1), (8, "C", "SUCESSO", 1)]
    runs = table(spark, "runs", *({"run_id": k, "type": x, "status": s, "finished_at": NOW + dt.timedelta(hours=h)}
                                  for k, x, s, h in ended))
    got = {r.tenant_id: r for r in admin.tenant_readiness(tenants, users, connections, runs, NOW).collect()}
    assert {t: (r.problems, r.failing_types) for t, r in got.items()} == {
        1: ([], ["A", "B", "PROCESSAR_VENDAS"]), 2: (["inactive", "no_user", "not_connected"], []), 3: (["token_lost"], [])}
    assert got[1].last_sales_run == dt.datetime(2027, 1, 1, 3) and got[2].last_sales_run is None
