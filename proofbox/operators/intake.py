"""Online orders from request to priced order: one step that gives headers, lines and customers.

The tables belong together: every line names an order of the same intake, and an order's subtotal
is the sum of its lines. They are therefore written as one snapshot, and totals are taken from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import has_text, money
from proofbox.functions.ranking import global_rank
from proofbox.operators.carts import price_carts
from proofbox.operators.lifecycle import create_orders
from proofbox.operators.payments import TAX_RATE
from proofbox.sources.tables import Tables

ONLINE = "online"


def take_online_orders(t: Tables, requests: DataFrame, carts: DataFrame, catalog: DataFrame,
                       saved_prices: DataFrame, as_of: str | dt.datetime) -> dict[str, DataFrame]:
    """The new ``orders``, their ``lines``, all ``customers`` after the intake, and ``rejects``.

    Takes the online ones of ``requests`` (as for ``create_orders``) that have a name and a pickup
    date; others that are online are rejected with the reason. An order gets the priced lines of all
    carts with its request_id, and none if there is no cart. Other carts are left out.
    """
    online = requests.filter(F.col("type") == ONLINE)
    reason = F.when(~has_text("customer_name"), "no_name").when(F.col("pickup_date").isNull(), "no_pickup_date")
    judged = online.withColumn("reason", reason)
    made = create_orders(t, judged.filter("reason is null").drop("reason"), as_of)
    owners = made["orders"].select("request_id", F.col("id").alias("order_id"))
    ordered = carts.join(owners.select("request_id"), "request_id", "left_semi")
    priced = (price_carts(ordered.drop("request_id"), catalog, saved_prices)
              .join(ordered.select("cart_id", "request_id"), "cart_id").join(owners, "request_id"))
    last = t.order_items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    lines = global_rank(priced, [F.col(c) for c in ("order_id", "cart_id", "line_no")], "_place").crossJoin(last).select(
        (F.col("_last") + F.col("_place")).alias("id"), "order_id", F.lit(None).cast("long").alias("recipe_id"),
        "name", F.coalesce("description", F.lit("")).alias("description"), "quantity", "unit_price",
        F.lit("{}").alias("customizations"))
    return {"orders": made["orders"], "lines": lines, "customers": made["customers"],
            "rejects": judged.filter("reason is not null").select("request_id", "reason")}


def order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, subtotal, tax and total of each order; zeros for an order without lines."""
    sums = lines.groupBy("order_id").agg(F.count("*").alias("n"), F.sum(F.col("unit_price") * F.col("quantity")).alias("sum"))
    subtotal = money(F.coalesce("sum", F.lit(0)))
    return (orders.join(sums, orders["id"] == sums["order_id"], "left")
            .select("request_id", "order_number", "customer_id", F.coalesce("n", F.lit(0)).alias("line_count"), subtotal.alias("subtotal"))
            .withColumn("tax", money(F.col("subtotal") * F.lit(TAX_RATE).cast("decimal(4,3)")))
            .withColumn("total", money(F.col("subtotal") + F.col("tax"))))
