"""How orders move through their statuses, and what customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import utc_date
from proofbox.operators.lifecycle import status_transitions
from proofbox.sources.tables import Tables

FIRST_STATUS = "pending"


def order_stage_times(t: Tables, events: DataFrame) -> DataFrame:
    """Per month and status: the stays that began, those that ended, and their mean and median hours.

    An order is pending from its creation; every change of status ends one stay and begins the
    next. Changes stamped before the stay that they end make it last 0 hours. ``events`` are as for
    ``status_transitions``; those of unknown orders are left out.
    """
    orders = t.bake_orders.select(F.col("id").alias("order_id"), "created")
    moves = status_transitions(events, orders.select("order_id", F.lit(FIRST_STATUS).alias("status")))
    changes = (moves.filter(~F.col("new_status").eqNullSafe(F.col("old_status")))
               .join(orders.select("order_id"), "order_id", "left_semi")
               .select("order_id", F.col("new_status").alias("status"), F.col("ts").alias("start"), "event_id"))
    # A null event id sorts first: the stay from the order's creation comes before all changes.
    created = orders.filter(F.col("created").isNotNull()).select(
        "order_id", F.lit(FIRST_STATUS).alias("status"), F.col("created").alias("start"),
        F.lit(None).cast("long").alias("event_id"))
    in_turn = Window.partitionBy("order_id").orderBy(F.col("event_id").isNotNull(), "start", "event_id")
    stays = created.unionByName(changes).withColumn("end", F.lead("start").over(in_turn))
    seconds = F.unix_micros("end") / 1e6 - F.unix_micros("start") / 1e6
    hours = F.when(F.col("end").isNotNull(), F.greatest(seconds, F.lit(0.0)) / 3600)
    return (stays.select(F.trunc(utc_date("start"), "month").alias("month"), "status", hours.alias("hours"))
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("stays"), F.count("hours").alias("finished"),
                 F.avg("hours").alias("avg_hours"), F.percentile_approx("hours", 0.5, 10_000).alias("median_hours")))


def recipes_sold_together(t: Tables) -> DataFrame:
    """Pairs of recipes that share an order, with the orders of both and of each, and the lift: how
    many times more often they meet than if customers chose recipes independently.

    Cancelled orders and those without a status do not count. Pairs are formed within an order, of
    its distinct recipes.
    """
    orders = t.bake_orders.filter(F.col("status") != "cancelled").select(F.col("id").alias("order_id"))
    chosen = (t.order_items.filter(F.col("recipe_id").isNotNull()).select("order_id", "recipe_id").distinct()
              .join(orders, "order_id", "left_semi"))
    per_recipe = chosen.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("n"))
    total = chosen.agg(F.count_distinct("order_id").alias("n_orders"))
    pairs = (chosen.withColumnRenamed("recipe_id", "recipe_a")
             .join(chosen.withColumnRenamed("recipe_id", "recipe_b"), "order_id")
             .filter(F.col("recipe_a") < F.col("recipe_b"))
             .groupBy("recipe_a", "recipe_b").agg(F.count(F.lit(1)).alias("orders_together")))
    together = F.col("orders_together").cast("double")
    return (pairs.join(per_recipe.select(F.col("recipe_id").alias("recipe_a"), F.col("n").alias("orders_a")), "recipe_a")
            .join(per_recipe.select(F.col("recipe_id").alias("recipe_b"), F.col("n").alias("orders_b")), "recipe_b")
            .crossJoin(total)  # one row
            .select("recipe_a", "recipe_b", "orders_together", "orders_a", "orders_b",
                    (together * F.col("n_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
