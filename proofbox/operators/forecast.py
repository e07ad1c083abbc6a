"""Expected demand per recipe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.clock import day, midnight_of, ts_lit, utc_date
from proofbox.functions.columns import qty1
from proofbox.sources.tables import Tables

# Half a year: weekly sales of one recipe are few and scatter much, so a long mean errs least.
HISTORY_WEEKS = 26


def forecast_demand(t: Tables, start: str | dt.date, weeks: int = 4, history: int = HISTORY_WEEKS) -> DataFrame:
    """Units expected and sold per recipe in each of the ``weeks`` from the Monday ``start``.

    The forecast is the recipe's mean weekly units over the ``history`` weeks before ``start``; later
    orders have no part in it. Recipes never ordered before have no rows. Units count by the day on
    which an order was placed, without cancelled orders.
    """
    start = day(start)
    if start.weekday():
        raise ValueError(f"{start} is not a Monday")
    orders = t.bake_orders.filter((F.col("status") != "cancelled") & (F.col("created") < ts_lit(midnight_of(start + dt.timedelta(weeks=weeks)))))
    orders = orders.select(F.col("id").alias("order_id"), F.floor(F.date_diff(utc_date("created"), F.lit(start)) / 7).alias("week"))
    sold = (t.order_items.filter(F.col("recipe_id").isNotNull()).select("order_id", "recipe_id", qty1().alias("units"))
            .join(orders, "order_id").groupBy("recipe_id", "week").agg(F.sum("units").alias("units")))
    recent = F.sum(F.when(F.col("week") >= -history, F.col("units")).otherwise(0))
    expected = sold.filter("week < 0").groupBy("recipe_id").agg(F.greatest(recent / F.lit(float(history)), F.lit(0.0)).alias("forecast"))
    rows = expected.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)).cast("array<bigint>")))
    return rows.join(sold, ["recipe_id", "week"], "left").select(
        "recipe_id", F.date_add(F.lit(start), (F.col("week") * 7).cast("int")).alias("week_start"),
        F.coalesce("units", F.lit(0)).alias("units_sold"), "forecast")
