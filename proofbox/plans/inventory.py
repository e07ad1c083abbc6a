"""Runnable stock and supplier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators import activity, purchasing, stock_forward
from proofbox.operators import inventory as inv
from proofbox.plans.lifecycle import production_usage
from proofbox.session import new_work_dir
from proofbox.sources.snapshots import write_tables
from proofbox.sources.tables import load_tables, read_records


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.stock_status(load_tables(spark, data_dir))


def low_stock(spark: SparkSession, data_dir: str, exclude_negative: bool = False) -> DataFrame:
    return inv.low_stock(load_tables(spark, data_dir), exclude_negative)


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.reorder_suggestions(load_tables(spark, data_dir))


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.supplier_spend(load_tables(spark, data_dir))


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.supplier_history(load_tables(spark, data_dir))


def _purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase lines as typed, with the order that each belongs to."""
    orders = read_records(spark, data_dir, "spending", "purchase_orders").select(
        F.col("id").alias("po_ref"), "supplier_id", "status", "notes", F.col("created").alias("ordered_date"))
    lines = read_records(spark, data_dir, "spending", "purchase_lines").select(
        F.col("purchase_order_id").alias("po_ref"), F.col("id").alias("line_no"), F.col("ingredient_id").cast("string"),
        F.col("quantity").alias("qty"), "unit_cost")
    return lines.join(orders, "po_ref")


def post_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase orders with valid lines, these lines and the updated ingredients; returns the orders."""
    orders, lines, ingredients = purchasing.post_purchases(load_tables(spark, data_dir), _purchase_lines(spark, data_dir))
    folder = new_work_dir(spark, "purchases")
    write_tables(spark, {"orders": orders, "lines": lines, "ingredients": ingredients}, folder)
    return spark.read.parquet(f"{folder}/orders.parquet")


def roll_forward_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingredients with their closing stock and latest cost; returns how they came about.

    Deductions in the activity log report the same usage as the status log and are left out.
    """
    t = load_tables(spark, data_dir)
    adjustments = activity.stock_movements(t).filter(F.col("kind") == stock_forward.ADJUST)
    folder = new_work_dir(spark, "rolled-stock")
    rolled = stock_forward.roll_forward_stock(t, _purchase_lines(spark, data_dir), adjustments, production_usage(spark, data_dir))
    write_tables(spark, {"stock": rolled}, folder)
    stock = spark.read.parquet(f"{folder}/stock.parquet")
    updated = t.ingredients.drop("quantity", "cost_per_unit").join(stock.select(
        F.col("ingredient_id").alias("id"), F.col("closing_stock").alias("quantity"), "cost_per_unit"), "id")
    write_tables(spark, {"ingredients": updated.select(*t.ingredients.columns)}, f"{folder}/updated")
    return stock
