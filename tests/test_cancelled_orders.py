"""Ledger lines of cancelled orders: which orders count as cancelled, and how few rows of the others are moved."""

import datetime as dt

from shelfwise.operators import sales
from shelfwise.plans import sales as jobs
from shelfwise.schemas import schema

LANDED = dt.datetime(2026, 5, 1)


def _docs(spark, rows):
    return spark.createDataFrame([(*row, None, LANDED, None) for row in rows], schema("order_docs"))


def test_latest_document_decides(spark):
    # Made-up documents, with missing ids and statuses as a broken feed could send them.
    docs = _docs(spark, [
        (1, 1, "kept", "paid"),
        (2, 1, "cancelled later", "paid"), (3, 1, "cancelled later", "cancelled"),
        (9, 1, "paid again", "paid"), (4, 1, "paid again", "cancelled"),
        (5, 1, "status lost", "cancelled"), (6, 1, "status lost", None),
        (7, 2, "kept", "cancelled"),
        (8, 1, None, "cancelled"), (10, None, "kept", "cancelled"),
        (11, 1, "", "cancelled"), (12, 1, "other case", "Cancelled"), (13, 1, "never recorded", "cancelled"),
        (14, 1, "copied", "cancelled"), (14, 1, "copied", "cancelled"),
    ])
    orders = ["kept", "cancelled later", "paid again", "status lost", "", "other case", "left the feed", "copied", None]
    lines = [(1, order, "I1", 2) for order in orders]
    lines += [(1, "cancelled later", "I2", None), (1, "copied", "I1", 2), (2, "kept", "I1", 5), (None, "kept", "I1", 1)]
    ledger = spark.createDataFrame(lines, schema("sales_ledger"))
    found = [tuple(r) for r in sales.cancelled_recorded_orders(ledger, docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "cancelled later", "I1", 2, 3), (1, "cancelled later", "I2", None, 3), (1, "", "I1", 2, 11),
        (1, "copied", "I1", 2, 14), (1, "copied", "I1", 2, 14), (2, "kept", "I1", 5, 7),
    ], key=str)
    assert sales.cancelled_recorded_orders(ledger, docs.where("status = 'paid'")).count() == 0
    assert sales.cancelled_recorded_orders(ledger.limit(0), docs).count() == 0


def test_marks_keep_their_orders_and_drop_most_others(spark):
    orders = spark.range(20_000).selectExpr("id % 7 AS tenant_id", "CAST(id AS STRING) AS id")
    marks = sales.order_marks(orders.where("id % 10 = 0"))
    kept = [int(r.id) for r in sales.of_marked_orders(orders, "id", marks).collect()]
    assert set(range(0, 20_000, 10)) <= set(kept)
    assert len(kept) == len(set(kept)) < 2_100


def test_other_orders_are_dropped_before_the_shuffle(spark, sf0001, capsys):
    jobs.cancelled_recorded_orders(spark, sf0001).explain()
    plan = capsys.readouterr().out
    grouped = plan.index("Exchange hashpartitioning(tenant_id")  # documents by order; a plan lists the last step first
    assert plan.count("LeftSemi") == 2
    assert "LeftSemi" in plan[grouped:]
