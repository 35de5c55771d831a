"""Demand forecasts: held-out accuracy, and no influence of later days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.forecast import HALF_LIFE, demand_forecast
from shelfwise.plans import sales

MONTH = dt.date(2026, 12, 1)
DAILY = "tenant_id long, item_id string, day date, units long"


def test_forecast_beats_the_month_before(spark, sf001):
    found = sales.demand_forecast(spark, sf001)
    ours, naive, rows, bad = found.agg(
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)), F.sum(F.pow(F.col("november") - F.col("actual"), 2)),
        F.count("*"), F.count_if(F.col("forecast").isNull() | ~F.col("forecast").between(0, 1e9))).first()
    assert rows > 1000 and bad == 0
    assert ours <= 0.7 * naive


def test_steady_sales_go_on_and_later_days_change_nothing(spark):
    steady = [(1, "A", MONTH - dt.timedelta(days=k), 2) for k in range(1, 2 * HALF_LIFE)]
    once = [(1, "B", MONTH - dt.timedelta(days=40), 5)]
    later = [(1, "A", MONTH, 500), (1, "A", dt.date(2027, 1, 1), 7), (1, "new", MONTH, 3)]
    before = {r.item_id: r for r in demand_forecast(spark.createDataFrame(steady + once, DAILY), MONTH).collect()}
    after = {r.item_id: r for r in demand_forecast(spark.createDataFrame(steady + once + later, DAILY), MONTH).collect()}
    assert before.keys() == after.keys() == {"A", "B"}
    assert before["A"].forecast == pytest.approx(62) and 0 < before["B"].forecast < 5
    assert all(before[k].forecast == after[k].forecast for k in before)
    assert (before["A"].november, before["A"].actual, after["A"].actual, after["B"].november) == (60, 0, 500, 0)
