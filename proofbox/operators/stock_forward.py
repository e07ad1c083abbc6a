"""Closing stock from purchases, count adjustments and production usage, in time order.

Purchases add to stock; an adjustment or a usage can't take it below zero. With ``S`` the opening
stock plus all changes so far, the closing stock is ``S`` at the end minus the lowest ``S`` after any
adjustment or usage, where that is below zero. So no movement has to wait for the one before: each
ingredient's days are summed up on their own, and only one row for each day is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import utc_date
from proofbox.functions.columns import money, stock_state_level
from proofbox.operators.purchasing import RECEIVED, parse_purchase_lines
from proofbox.sources.tables import Tables

MOVEMENT_SCHEMA = "ingredient_id long, kind string, event_id long, delta decimal(18,4), created_at timestamp"
#: Movements of one moment are booked in this order.
PURCHASE, ADJUST, USAGE = KINDS = ("purchase", "adjust", "usage")


def stock_changes(moves: DataFrame) -> DataFrame:
    """For each ingredient: purchased, adjusted and used (plain sums), and ``lowest``, the least sum
    of changes so far after an adjustment or usage (NULL if there was none).

    Movements without a time come first. Within one moment purchases precede adjustments, and these
    usage, each by event id; what one event uses counts as one movement.
    """
    steps = (moves.groupBy("ingredient_id", "kind", "event_id", "created_at").agg(F.sum("delta").alias("delta"))
             .withColumn("day", utc_date("created_at")))  # NULL, which sorts first, where there is no time
    order = [F.col("created_at").asc_nulls_first(), F.array_position(F.lit(list(KINDS)), F.col("kind")), F.col("event_id")]
    so_far = F.sum("delta").over(Window.partitionBy("ingredient_id", "day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    days = steps.withColumn("so_far", so_far).groupBy("ingredient_id", "day").agg(
        F.min(F.when(F.col("kind") != PURCHASE, F.col("so_far"))).alias("lowest"),
        *(F.sum(F.when(F.col("kind") == kind, F.col("delta")).otherwise(0)).alias(kind) for kind in KINDS))
    total = F.col(PURCHASE) + F.col(ADJUST) + F.col(USAGE)
    before = F.sum(total).over(Window.partitionBy("ingredient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("lowest", F.col("lowest") + F.coalesce(before, F.lit(0))).groupBy("ingredient_id")
            .agg(F.min("lowest").alias("lowest"), F.sum(PURCHASE).alias("purchased"), F.sum(ADJUST).alias("adjusted"),
                 F.sum(USAGE).alias("used")))


def roll_forward_stock(t: Tables, purchase_lines: DataFrame, adjustments: DataFrame, usage: DataFrame) -> DataFrame:
    """Opening stock, changes, closing stock, latest cost, value and state of every ingredient.

    ``purchase_lines`` are raw lines as for ``post_purchases``, with a number unique among all lines
    and the time of their order; those that are valid and received count. ``adjustments`` and
    ``usage``: event_id, ingredient_id, delta, created_at. The cost is that of the last purchase, else
    the one on file. Movements of unknown ingredients are left out.
    """
    lines = parse_purchase_lines(purchase_lines)[0].filter(F.col("status") == RECEIVED)
    bought = lines.select("ingredient_id", F.lit(PURCHASE).alias("kind"), F.col("line_no").cast("long").alias("event_id"),
                          F.col("quantity").alias("delta"), F.col("ordered_date").alias("created_at"))
    columns = ("event_id", "delta", "created_at")
    changes = stock_changes(bought.unionByName(adjustments.select("ingredient_id", F.lit(ADJUST).alias("kind"), *columns))
                            .unionByName(usage.select("ingredient_id", F.lit(USAGE).alias("kind"), *columns)))
    costs = lines.groupBy("ingredient_id").agg(F.max_by("unit_cost", F.struct("ordered_date", "line_no")).alias("last_cost"))
    opening = F.coalesce("quantity", F.lit(0)).cast("decimal(18,4)")
    stock = (t.ingredients.select(F.col("id").alias("ingredient_id"), opening.alias("opening_stock"), "cost_per_unit", "reorder_level")
             .join(changes, "ingredient_id", "left").join(costs, "ingredient_id", "left"))
    for column in ("purchased", "adjusted", "used"):
        stock = stock.withColumn(column, F.coalesce(column, F.lit(0)).cast("decimal(18,4)"))
    end = F.col("opening_stock") + F.col("purchased") + F.col("adjusted") + F.col("used")
    short = F.least(F.lit(0), F.coalesce(F.col("opening_stock") + F.col("lowest"), F.lit(0)))
    stock = (stock.withColumn("closing_stock", (end - short).cast("decimal(18,4)"))
             .withColumn("cost_per_unit", F.coalesce("last_cost", "cost_per_unit", F.lit(0)).cast("decimal(12,4)")))
    return stock.select("ingredient_id", "opening_stock", "purchased", "adjusted", "used", "closing_stock", "cost_per_unit",
                        money(F.col("closing_stock") * F.col("cost_per_unit")).alias("stock_value"),
                        stock_state_level(F.col("closing_stock"), F.col("reorder_level")).alias("state"))
