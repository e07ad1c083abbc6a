"""Purchase orders from raw order lines: parsing, totals, and stock and cost updates.

Raw lines arrive as text (a form or a supplier file). Lines whose ingredient, quantity or unit
cost does not parse, or whose quantity is not positive, are dropped; an order left without lines
is dropped with them. Received orders add their quantities to stock and set each ingredient's
unit cost to the cost of its last received line (no averaging). All work is keyed by order or by
ingredient id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.sources.tables import Tables

RECEIVED = "received"
RAW_LINE_SCHEMA = ("po_ref string, supplier_id long, status string, notes string, "
                   "ordered_date date, line_no int, ingredient_id string, qty string, "
                   "unit_cost string")


def parse_purchase_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines with typed values, rejected lines with a reason)."""
    typed = raw.select(
        "*", F.trim("ingredient_id").try_cast("long").alias("_ing"),
        F.trim("qty").try_cast("decimal(18,4)").alias("_qty"),
        F.trim("unit_cost").try_cast("decimal(12,4)").alias("_cost"))
    reason = (F.when(F.col("_ing").isNull(), F.lit("bad_ingredient"))
              .when(F.col("_qty").isNull(), F.lit("bad_quantity"))
              .when(F.col("_cost").isNull(), F.lit("bad_unit_cost"))
              .when(F.col("_qty") <= 0, F.lit("non_positive_quantity")))
    staged = typed.withColumn("_reason", reason)
    good = staged.filter(F.col("_reason").isNull()).select(
        "po_ref", "supplier_id", "status", "notes", "ordered_date", "line_no",
        F.col("_ing").alias("ingredient_id"), F.col("_qty").alias("quantity"),
        F.col("_cost").alias("unit_cost"))
    bad = staged.filter(F.col("_reason").isNotNull()).select(
        "po_ref", "line_no", "ingredient_id", "qty", "unit_cost", F.col("_reason").alias("reason"))
    return good, bad


def post_purchases(t: Tables, raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(purchase orders, their lines, ingredients after received orders).

    A purchase order's total is the sum of quantity times unit cost over its valid lines. Its
    supplier, status, notes and date are those of its first valid line, should its lines disagree.
    Only received orders get a received date and change stock and unit cost.
    """
    lines, _ = parse_purchase_lines(raw)
    header = ["supplier_id", "status", "notes", "ordered_date"]
    orders = lines.groupBy("po_ref").agg(
        F.min(F.struct("line_no", *header)).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)").alias("total"))
    orders = orders.select("po_ref", *(f"_first.{c}" for c in header), "line_count", "total")
    orders = orders.withColumn("received_date", F.when(F.col("status") == RECEIVED,
                                                       F.col("ordered_date")))
    arrived = orders.filter(F.col("status") == RECEIVED).select("po_ref", "ordered_date")
    received = lines.drop("ordered_date").join(arrived, "po_ref").groupBy("ingredient_id").agg(
        F.sum("quantity").alias("_added"),
        F.max_by("unit_cost", F.struct("ordered_date", "po_ref", "line_no")).alias("_cost"))
    ing = t.ingredients.join(received, t.ingredients["id"] == received["ingredient_id"], "left")
    got = F.col("_added").isNotNull()
    new_ing = ing.select(*[
        (F.when(got, F.coalesce(F.col("quantity"), F.lit(0)) + F.col("_added"))
         .otherwise(F.col("quantity")).cast("decimal(18,4)").alias(c)) if c == "quantity"
        else (F.when(got, F.col("_cost")).otherwise(F.col("cost_per_unit")).cast("decimal(12,4)")
              .alias(c)) if c == "cost_per_unit"
        else t.ingredients[c] for c in t.ingredients.columns])
    return orders, lines, new_ing
