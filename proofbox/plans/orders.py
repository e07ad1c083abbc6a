"""Runnable order and payment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators import carts, charges, intake, lifecycle, order_flow
from proofbox.operators import orders as oo
from proofbox.operators import payments as pay
from proofbox.plans import REPORT_AS_OF
from proofbox.session import new_work_dir
from proofbox.sources.snapshots import numbered_folders, write_tables
from proofbox.sources.tables import load_tables, read_records, status_events, table_path


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.order_totals(load_tables(spark, data_dir))


def payment_ledger(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add the receipts that are not in the ledger of ``folder`` yet; returns the whole ledger.

    Each run writes only its new ledger rows and rejects, as one snapshot; the ledger is what all
    complete runs wrote. Without a folder a new ledger is started.
    """
    t = load_tables(spark, data_dir)
    folder = folder or new_work_dir(spark, "payment-ledger")
    runs, new_run = numbered_folders(spark, folder)
    if runs:
        ledger, rejects = (spark.read.parquet(*(f"{run}/{name}.parquet" for run in runs)) for name in ("ledger", "rejects"))
        rows, rejected = pay.new_ledger_rows(t, ledger, rejects)
    else:
        rows, rejected = pay.clean_ledger(t), pay.rejected_ledger_rows(t)
    write_tables(spark, {"ledger": rows, "rejects": rejected}, new_run)
    return spark.read.parquet(*(f"{run}/ledger.parquet" for run in [*runs, new_run]))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.payment_summary(load_tables(spark, data_dir))


def settle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the settlement of every order as a snapshot and return it."""
    folder = new_work_dir(spark, "settled-orders")
    write_tables(spark, {"settled_orders": pay.settle_orders(load_tables(spark, data_dir))}, folder)
    return spark.read.parquet(f"{folder}/settled_orders.parquet")


def payment_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.payment_running_balance(load_tables(spark, data_dir))


def billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.billing_run(load_tables(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.duplicate_payments(load_tables(spark, data_dir))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return oo.order_documents(load_tables(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return oo.customer_order_history(load_tables(spark, data_dir))


def search_orders(spark: SparkSession, data_dir: str, q: str = "ar", status: str | None = None,
                  limit: int = oo.SEARCH_LIMIT) -> DataFrame:
    return oo.search_orders(load_tables(spark, data_dir), q, status, limit)


def order_worklist(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return oo.order_worklist(load_tables(spark, data_dir), as_of)


def due_orders(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
               days: int = 7) -> DataFrame:
    return oo.due_orders(load_tables(spark, data_dir), as_of, days)


def rejected_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.rejected_ledger_rows(load_tables(spark, data_dir))


def _order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "inbox", "order_requests").select(
        F.col("id").alias("request_id"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email"),
        F.col("phone").alias("customer_phone"), "type", "pickup_date", "pickup_time", F.col("notes").alias("special_notes"), "created")


def _carts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = "array<struct<name:string,qty:int>>"
    none = F.lit(None).cast("string")
    return read_records(spark, data_dir, "inbox", "carts").select(
        F.col("id").alias("cart_id"), "request_id", "size", F.col("flavour").alias("flavor"), none.alias("occasion"), "addons",
        F.col("message").alias("message_text"), none.alias("notes"), F.col("drinks").cast(items).alias("drinks"),
        F.col("treats").cast(items).alias("treats"))


def _price_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The default prices and those that the shop has saved over them."""
    prices = read_records(spark, data_dir, "shop_lists", "price_list")
    columns = ("kind", "name", "price", F.col("id").alias("pos"))
    return prices.filter("not coalesce(saved, false)").select(*columns), prices.filter("saved").select(*columns)


def price_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines for every web cart in the inbox, at the shop's list and saved prices."""
    return carts.price_carts(_carts(spark, data_dir).drop("request_id"), *_price_lists(spark, data_dir))


def create_orders(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """A pending order for every request in the inbox; written with the customers they come from."""
    folder = new_work_dir(spark, "created-orders")
    write_tables(spark, lifecycle.create_orders(load_tables(spark, data_dir), _order_requests(spark, data_dir), as_of), folder)
    return spark.read.parquet(f"{folder}/orders.parquet")


def take_online_orders(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Take in the inbox's online orders as one snapshot; returns each order's amounts from it."""
    folder = new_work_dir(spark, "online-orders")
    write_tables(spark, intake.take_online_orders(
        load_tables(spark, data_dir), _order_requests(spark, data_dir), _carts(spark, data_dir),
        *_price_lists(spark, data_dir), as_of), folder)
    return intake.order_amounts(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("orders", "lines")))


def checkout_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_records(spark, data_dir, "inbox", "checkout_requests").select(
        F.col("id").alias("request_id"), "order_id", "amount_type", "custom_amount")
    return charges.checkout_charges(load_tables(spark, data_dir), requests)


def order_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage times from the status log, in which an event may have been delivered twice."""
    events = status_events(spark.read.parquet(table_path(data_dir, "status_events")).dropDuplicates(["id"]))
    return order_flow.order_stage_times(load_tables(spark, data_dir), events)


def recipes_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_flow.recipes_sold_together(load_tables(spark, data_dir))
