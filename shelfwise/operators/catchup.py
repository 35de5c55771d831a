"""Sales runs that were missed, made up for in one pass.

Run by run, each would read the ledger and stock that the one before left. None of that needs a loop: a line is
recorded by the first run that can see one of its documents, stock only falls, and a floor at zero after each run gives
the same as one floor under the demand added up so far.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rank import first_per
from shelfwise.functions.text import iso_timestamp
from shelfwise.operators.sales import LINE_KEY, allocate_sales, attribute_sales, flatten_order_lines
from shelfwise.schemas import WAREHOUSE_STOCK_COLUMNS


class MissedSales(NamedTuple):
    lines: DataFrame  # recorded lines as allocate_sales gives them, with run_at and stock_left
    stock: DataFrame  # warehouse stock after the last run


def _first_run(run_times: Sequence[dt.datetime], lookback_minutes: int) -> Column:
    """The first run that sees a document: it has landed, and was created since the run's cutoff.

    The cutoff is a day before the first run, later the lookback before the previous run. Documents without a readable
    date count as created at the run itself.

    Later cutoffs only rise, so a document that is too old for the run after its landing is too old for all others.
    Its date is therefore compared twice, however many runs there are.
    """
    first, *later = run_times
    created = F.coalesce("created_at", F.lit(run_times[-1]))
    seen = F.when((F.col("landed_at") <= F.lit(first)) & (created >= F.lit(first - dt.timedelta(days=1))), F.lit(first))
    if later:
        lookback = dt.timedelta(minutes=lookback_minutes or 10)
        landed = [F.col("landed_at") <= F.lit(run) for run in later]
        run_at = F.coalesce(*(F.when(x, F.lit(run)) for x, run in zip(landed, later, strict=True)))
        cutoff = F.coalesce(*(F.when(x, F.lit(run - lookback)) for x, run in zip(landed, run_times, strict=False)))
        seen = seen.when(created >= cutoff, run_at)
    return seen.cast("timestamp")


def missed_sales(orders: DataFrame, ledger: DataFrame, tenants: DataFrame, links: DataFrame, skus: DataFrame,
                 listings: DataFrame, stock: DataFrame, run_times: Sequence[dt.datetime],
                 lookback_minutes: int = 120) -> MissedSales:
    """What sales runs at the given times, in ascending order, record and leave in stock.

    stock_left: for lines that take stock, the units left at their SKU and store after their whole run.
    """
    paid = orders.where(F.col("status") == "paid").withColumn("created_at", iso_timestamp(F.col("date_created")))
    seen = paid.withColumn("run_at", _first_run(run_times, lookback_minutes)).where(F.col("run_at").isNotNull())
    first = first_per(flatten_order_lines(seen, "run_at"), LINE_KEY, ["run_at", "seq", "position"])
    new = first.join(ledger.select(*LINE_KEY), LINE_KEY, "left_anti")
    lines = allocate_sales(attribute_sales(new, links, skus, listings, "run_at"), tenants, stock, "run_at")

    key = ["tenant_id", "sku_code", "store_id"]
    demand = lines.where(F.col("outcome") == "DEPLETE").groupBy(*key, "run_at").agg(F.sum("quantity").alias("units"))
    so_far = demand.withColumn("taken", F.sum("units").over(Window.partitionBy(*key).orderBy("run_at")))
    held = stock.withColumnRenamed("seller_sku", "sku_code")
    left = F.greatest(F.coalesce("quantity", F.lit(0)) - F.col("taken"), F.lit(0))
    after = (so_far.join(held.select(*key, "quantity"), key).groupBy(*key, "run_at")
             .agg(F.sum(left).cast("bigint").alias("stock_left")))
    columns = ["run_at", *LINE_KEY, "quantity", "sku_code", "multi_warehouse", "store_id", "outcome", "stock_left"]
    recorded = lines.join(after, [*key, "run_at"], "left").select(*columns)

    total = so_far.groupBy(*key).agg(F.max("taken").alias("taken"), F.max("run_at").alias("last_run"))
    changed = F.col("taken").isNotNull()
    final = held.join(total, key, "left").withColumn("seller_sku", F.col("sku_code")).withColumns({
        "quantity": F.when(changed, left).otherwise(F.col("quantity")).cast("bigint"),
        "updated_at": F.coalesce("last_run", "updated_at")})
    return MissedSales(recorded, final.select(*WAREHOUSE_STOCK_COLUMNS))
