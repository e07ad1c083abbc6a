"""Stock set aside for the orders that wait for the kitchen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import Clock
from proofbox.functions.columns import zero_if_null
from proofbox.operators.production import order_lines_with_recipe
from proofbox.sources.tables import Tables

# Orders in production and later have used their stock already.
WAITING = ("pending", "confirmed")


def reserve_stock(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """What each waiting order due today or later needs of each ingredient, and what it gets.

    An ingredient's stock (below zero or unknown: none) goes to the orders by pickup date, then id. An
    order keeps what it got even where another ingredient is missing; ``can_make`` tells whether none is.

    Staples are in most orders. What earlier orders need is therefore summed within a pickup date, and
    over the dates on a table of one row per ingredient and date.
    """
    orders = t.bake_orders.filter(F.col("status").isin(*WAITING) & (F.col("pickup_date") >= F.lit(Clock.at(as_of).today)))
    recipe = t.recipe_ingredients.select("recipe_id", "ingredient_id", F.col("quantity").alias("per_item"))
    stock = t.ingredients.select(F.col("id").alias("ingredient_id"), F.greatest(
        zero_if_null("quantity", "decimal(18,4)"), F.lit(0)).cast("decimal(18,4)").alias("stock"))
    needs = (order_lines_with_recipe(t, orders).join(recipe, "recipe_id")
             .groupBy("order_id", "ingredient_id").agg(F.sum(F.round(F.col("per_item") * F.col("qty1"), 3)).cast("decimal(18,3)").alias("needed"))
             .filter("needed > 0").join(orders.select(F.col("id").alias("order_id"), "pickup_date"), "order_id"))
    by_date = Window.partitionBy("ingredient_id").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = needs.groupBy("ingredient_id", "pickup_date").agg(F.sum("needed").alias("total"))
    dates = dates.select("ingredient_id", "pickup_date", F.coalesce(F.sum("total").over(by_date), F.lit(0)).alias("dates_before"))
    by_order = Window.partitionBy("ingredient_id", "pickup_date").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("stock") - F.col("dates_before") - F.coalesce(F.sum("needed").over(by_order), F.lit(0))
    rows = (needs.join(dates, ["ingredient_id", "pickup_date"]).join(stock, "ingredient_id")
            .withColumn("reserved", F.greatest(F.least("needed", left), F.lit(0)).cast("decimal(18,4)"))
            .withColumn("missing", (F.col("needed") - F.col("reserved")).cast("decimal(18,4)")))
    return rows.select("order_id", "ingredient_id", "needed", "reserved", "missing",
                       (F.max("missing").over(Window.partitionBy("order_id")) == 0).alias("can_make"))
