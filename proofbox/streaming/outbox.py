"""Message outboxes fed by streams: order status messages, payment receipts and request alerts.

An outbox is a table of message rows keyed by the event that caused them; a separate sender
delivers them. Writing messages as rows (instead of sending from inside the job) makes the job
replayable: a micro-batch that runs again overwrites its own output folder, so no message is
lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proofbox.functions.columns import has_text, norm_email
from proofbox.operators import lifecycle, payments
from proofbox.sources.tables import Tables, unless_missing
from proofbox.streaming.runner import per_batch_writer, read_batches, run_available

SLOW_SECONDS = 3.0
ERROR_STATUS = 500
ERROR_TEXT_LIMIT = 200


# ---------------------------------------------------------------------------------------------
# Status messages
# ---------------------------------------------------------------------------------------------

def status_outbox_stream(events: DataFrame, orders: DataFrame,
                         business: str = lifecycle.DEFAULT_BUSINESS) -> DataFrame:
    """Messages for a stream of status events (event_id, order_id, status, ts), joined to the
    static orders. Repeated deliveries of one event id are dropped however late they come, and so
    is no first delivery: there is no watermark, and the state keeps every id (8 bytes and its
    overhead, in the state store on disk)."""
    return lifecycle.status_messages(events.dropDuplicates(["event_id"]), orders, business)


# ---------------------------------------------------------------------------------------------
# Receipts
# ---------------------------------------------------------------------------------------------

_OUTBOX_COLS = ["receipt_id", "order_id", "email", "amount", "subtotal", "total", "paid_so_far",
                "refunded_so_far", "balance_after"]


def receipt_batch_writer(t: Tables, work: str):
    """The ``foreachBatch`` function of the receipt outbox.

    Per micro-batch of raw receipts it keeps the ledger rows a clean ledger keeps (known order,
    non-zero amount, first post of a payment reference: the lowest id within the batch and not
    seen in an earlier batch), appends them to ``work/ledger``, and writes one message per kept
    payment whose order has an email to ``work/outbox`` with the paid and refunded totals of that
    order up to and including the receipt. Earlier batches are read from their own folders, only
    for the orders this batch touches. Order totals come from ``work/order_totals``.
    """
    spark = t.spark
    orders = t.bake_orders.select(F.col("id").alias("order_id"),
                                  norm_email("customer_email").alias("email"))
    ledger_dir, outbox_dir = f"{work}/ledger", f"{work}/outbox"
    write_ledger, write_outbox = per_batch_writer(ledger_dir), per_batch_writer(outbox_dir)

    def earlier(batch_id: int) -> DataFrame | None:
        prior = unless_missing(lambda: read_batches(spark, ledger_dir))
        return None if prior is None else prior.filter(F.col("batch_id") < batch_id).drop("batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.join(orders.select("order_id"), "order_id", "left_semi")
                .filter(F.col("amount") != 0)
                .select("id", "order_id", "amount", "payment_ref", "created"))
        prior = earlier(batch_id)
        blank = rows.filter(~has_text("payment_ref"))
        with_ref = rows.filter(has_text("payment_ref"))
        first = with_ref.groupBy("payment_ref").agg(F.min("id").alias("id"))
        kept_ref = with_ref.join(first, ["payment_ref", "id"], "left_semi")
        if prior is not None:
            seen = prior.filter(has_text("payment_ref")).select("payment_ref").distinct()
            kept_ref = kept_ref.join(seen, "payment_ref", "left_anti")
        kept = blank.unionByName(kept_ref).persist()
        write_ledger(kept, batch_id)
        touched = kept.select("order_id").distinct()
        history = kept.withColumn("_new", F.lit(True))
        if prior is not None:
            history = history.unionByName(
                prior.join(touched, "order_id", "left_semi").withColumn("_new", F.lit(False)))
        w = Window.partitionBy("order_id").orderBy("id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        running = history.select(
            "id", "order_id", "amount", "_new",
            F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(0)).over(w)
            .cast("decimal(18,2)").alias("paid_so_far"),
            F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0)).over(w)
            .cast("decimal(18,2)").alias("refunded_so_far"))
        totals = spark.read.parquet(f"{work}/order_totals")
        msgs = (running.filter(F.col("_new") & (F.col("amount") > 0))
                .join(orders.filter(F.col("email").isNotNull()), "order_id")
                .join(totals, "order_id")
                .select(F.col("id").alias("receipt_id"), "order_id", "email", "amount", "subtotal",
                        "total", "paid_so_far", "refunded_so_far",
                        F.greatest(F.lit(0).cast("decimal(18,2)"),
                                   F.col("total") - F.col("paid_so_far") + F.col("refunded_so_far"))
                        .cast("decimal(18,2)").alias("balance_after")))
        write_outbox(msgs, batch_id)
        kept.unpersist()

    return write


def run_receipt_outbox(t: Tables, receipts: DataFrame, work: str) -> DataFrame:
    """Run the receipt outbox over everything available in the ``receipts`` stream and return
    every message written so far. Order totals are computed once per run, before the stream."""
    spark = t.spark
    payments.order_totals(t).select("order_id", "subtotal", "total").write.mode(
        "overwrite").parquet(f"{work}/order_totals")
    run_available(receipts, f"{work}/checkpoint", writer=receipt_batch_writer(t, work))
    return read_outbox(spark, work)


def read_outbox(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/outbox").select(*_OUTBOX_COLS)


# ---------------------------------------------------------------------------------------------
# Request alerts
# ---------------------------------------------------------------------------------------------

def request_alerts(requests: DataFrame, slow_seconds: float = SLOW_SECONDS) -> DataFrame:
    """Alert rows from a (streaming) request log: request_id, ts, method, path, status,
    elapsed_seconds, error. A slow alert per request over ``slow_seconds`` with the time rounded
    to 2 places; an error alert per server error with its text cut to 200 characters. Stateless,
    so it runs in append mode with no state to keep."""
    slow = requests.filter(F.col("elapsed_seconds") > F.lit(slow_seconds)).select(
        "request_id", "ts", F.lit("slow").alias("kind"), "method", "path",
        F.concat_ws(" ", F.lit("Slow request:"), "method", "path", F.lit("took"),
                    F.concat(F.round("elapsed_seconds", 2).cast("string"), F.lit("s"))).alias("message"),
        F.round("elapsed_seconds", 2).alias("elapsed_seconds"))
    errors = requests.filter(F.col("status") >= ERROR_STATUS).select(
        "request_id", "ts", F.lit("error").alias("kind"), "method", "path",
        F.substring(F.coalesce("error", F.lit("")), 1, ERROR_TEXT_LIMIT).alias("message"),
        F.round("elapsed_seconds", 2).alias("elapsed_seconds"))
    return slow.unionByName(errors)
