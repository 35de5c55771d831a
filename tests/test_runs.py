"""Jobs that change state: later runs start from what earlier ones wrote, and repeats change nothing."""

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import reports
from shelfwise.operators.stock import Bootstrap
from shelfwise.plans import runs
from shelfwise.sources.runs import Run, RunTables

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
LATER = NOW + dt.timedelta(minutes=5)


@pytest.fixture
def state(spark, sf0001, tmp_path):
    return lambda: RunTables(spark, sf0001, str(tmp_path))


def test_second_sales_run_records_nothing(spark, sf0001, tmp_path, state):
    before = state().sales_ledger.count()
    folder = runs.run_sales(spark, sf0001, str(tmp_path), NOW)
    recorded = spark.read.parquet(f"{folder}/sales_lines.parquet").count()
    assert recorded > 0 and state().sales_ledger.count() == before + recorded
    assert runs.run_sales(spark, sf0001, str(tmp_path), NOW) == folder
    again = runs.run_sales(spark, sf0001, str(tmp_path), LATER)
    assert spark.read.parquet(f"{again}/sales_lines.parquet").isEmpty()
    assert state().sales_ledger.count() == before + recorded
    assert {r.last_run for r in state().sales_cursor.collect()} == {LATER.replace(tzinfo=None)}


def test_interrupted_run_can_be_repeated(spark, sf0001, tmp_path, state, monkeypatch):
    with monkeypatch.context() as broken:
        broken.setattr(Run, "finish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.run_reconciliation(spark, sf0001, str(tmp_path), NOW)
    assert state().completed == [] and state().reconciliation_log.isEmpty()
    runs.run_reconciliation(spark, sf0001, str(tmp_path), NOW)
    logged = state().reconciliation_log.count()
    assert logged > 0
    runs.run_reconciliation(spark, sf0001, str(tmp_path), LATER)
    assert state().reconciliation_log.where("created_at = timestamp '2027-01-01'").count() == logged


@pytest.mark.parametrize("order", list(permutations((runs.run_sales, runs.run_reconciliation, runs.run_bootstrap))))
def test_runs_at_one_time_build_on_each_other(spark, sf0001, tmp_path, state, monkeypatch, order):
    monkeypatch.setattr(runs, "_sales", take_one)
    monkeypatch.setattr(runs, "_reconciliation", take_one)
    monkeypatch.setattr(runs.stock, "bootstrap_warehouse_stock", add_one)
    before = state().warehouse_stock.agg(F.sum("quantity")).first()[0]
    for job in order:
        job(spark, sf0001, str(tmp_path), NOW)
    assert [r.number for r in state().completed] == [1, 2, 3]
    rows = state().warehouse_stock
    assert rows.where("store_id = 'new'").count() == 1
    taken = order.index(runs.run_bootstrap)  # jobs before the new row came don't change it
    assert rows.where("store_id = 'new'").first().quantity == 100 - (2 - taken)
    others = rows.where("store_id != 'new'")
    assert others.agg(F.sum("quantity")).first()[0] == before - 2 * others.where("quantity is not null").count()


def take_one(t, run, *_):
    """Stands in for a job that changes all stock."""
    run.write(t.warehouse_stock.withColumn("quantity", F.col("quantity") - 1), "warehouse_stock", "replaced")


def add_one(tenants, listings, docs, stock, now):
    """Stands in for a job that adds a stock row."""
    row = stock.limit(1).withColumn("store_id", F.lit("new")).withColumn("quantity", F.lit(100))
    return Bootstrap(row, tenants.select("tenant_id"))


def test_run_fails_when_its_tables_are_no_longer_current(spark, sf0001, tmp_path):
    first, second = (Run(RunTables(spark, sf0001, str(tmp_path)), job, NOW) for job in ("a", "b"))
    for run in (first, second):
        run.write(run.tables.links, "links", "replaced")
    first.finish()
    with pytest.raises(RuntimeError):
        second.finish()


def test_night_reports_on_what_its_steps_left(spark, sf0001, tmp_path, state, monkeypatch):
    with monkeypatch.context() as broken:
        broken.setattr(runs, "_sales", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.run_night(spark, sf0001, str(tmp_path), NOW)
    assert state().completed == []
    folder = runs.run_night(spark, sf0001, str(tmp_path), NOW)
    report = spark.read.parquet(f"{folder}/replenishment.parquet")

    single = str(tmp_path / "single")
    runs.run_listing_refresh(spark, sf0001, single, NOW)
    runs.run_reconciliation(spark, sf0001, single, NOW)
    runs.run_sales(spark, sf0001, single, NOW)
    t = RunTables(spark, sf0001, single)
    expected = reports.replenishment(t.skus, t.links, t.sales_ledger, t.tenants, t.warehouse_stock, t.listings)
    assert sorted(report.collect()) == sorted(expected.collect())
    for name in ("listings", "warehouse_stock", "sales_ledger", "sales_cursor", "reconciliation_log"):
        left, right = (getattr(x, name) for x in (state(), t))
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty() and not left.isEmpty()


def test_missed_sales_and_requests_become_current(spark, sf0001, tmp_path, state):
    before = state().sales_ledger.count()
    folder = runs.run_missed_sales(spark, sf0001, str(tmp_path), [NOW, LATER])
    assert state().sales_ledger.count() == before + spark.read.parquet(f"{folder}/sales_lines.parquet").count()
    folder = runs.run_requests(spark, sf0001, str(tmp_path), NOW)
    outcomes = spark.read.parquet(f"{folder}/request_outcomes.parquet")
    created = outcomes.where("outcome = 'CREATED'").select("tenant_id", "sku_id")
    assert not created.isEmpty() and created.join(state().skus, ["tenant_id", "sku_id"], "left_anti").isEmpty()
    accepted = outcomes.where("kind = 'set_stock' and outcome != 'REJECTED'").count()
    assert spark.read.parquet(f"{folder}/stock_outbox.parquet").count() == accepted > 0
    assert [r.number for r in state().completed] == [1, 2]


def test_other_runs_change_their_tables(spark, sf0001, tmp_path, state):
    before = {name: getattr(state(), name).count() for name in ("links", "warehouse_stock", "listings", "order_docs")}
    for job in (runs.run_listing_refresh, runs.run_auto_link, runs.run_bootstrap, runs.run_imports):
        job(spark, sf0001, str(tmp_path), NOW)
    assert state().links.count() >= before["links"]
    assert state().warehouse_stock.count() >= before["warehouse_stock"]
    assert state().listings.where("updated_at = timestamp '2027-01-01'").count() > 0
    folder = runs.run_quarantine(spark, sf0001, str(tmp_path), NOW)
    parts = [spark.read.parquet(f"{folder}/{name}_order_docs.parquet").count() for name in ("clean", "quarantined")]
    assert min(parts) > 0 and sum(parts) == before["order_docs"]
