"""Expected sales of the coming month, from the sales history of each listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# After so many days a sale counts half. Most listings sell a few units a month at a steady pace, so a long memory
# forecasts better than the last month alone.
HALF_LIFE = 90
# A seller's history counts as at least this long, so that one sale on the first day is no daily habit.
SHORTEST_HISTORY = 30


def demand_forecast(daily: DataFrame, month: dt.date) -> DataFrame:
    """Per listing sold before a month (any day of it): its expected units, those of the month before, and the real ones.

    ``daily`` has tenant_id, item_id, day and units; days without a row had no sales. The forecast is the weighted mean
    of all days since the seller's first sale, times the days of the month. Nothing from the month on influences it.
    The month before gives its column the name.
    """
    start = month.replace(day=1)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    before = (start - dt.timedelta(days=1)).replace(day=1)
    fade = 0.5 ** (1 / HALF_LIFE)

    def units(first: dt.date, last: dt.date):
        inside = (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(last))
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("bigint")

    age = F.datediff(F.lit(start), "day")
    items = (daily.where(F.col("day") < F.lit(end)).groupBy("tenant_id", "item_id")
             .agg(F.sum(F.when(age > 0, F.col("units") * F.pow(F.lit(fade), age))).alias("_weighted"),
                  F.min("day").alias("_first"), units(before, start).alias(f"{before:%B}".lower()),
                  units(start, end).alias("actual"))
             .where(F.col("_first") < F.lit(start)))
    sellers = items.groupBy("tenant_id").agg(F.min("_first").alias("_opened"))
    days = F.greatest(F.datediff(F.lit(start), "_opened"), F.lit(SHORTEST_HISTORY))
    weights = fade * (1 - F.pow(F.lit(fade), days)) / (1 - fade)
    forecast = F.col("_weighted") / weights * (end - start).days
    return (items.join(sellers, "tenant_id")
            .select("tenant_id", "item_id", forecast.alias("forecast"), f"{before:%B}".lower(), "actual"))
