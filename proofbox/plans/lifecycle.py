"""Runnable order life-cycle jobs: status transitions, production usage, status and receipt
outboxes, and request alerts. A stream takes in all files that wait as one micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators import lifecycle
from proofbox.session import new_work_dir
from proofbox.sources.schemas import SCHEMAS
from proofbox.sources.tables import load_tables, status_events, table_path
from proofbox.streaming import outbox
from proofbox.streaming.activity import read_file_stream
from proofbox.streaming.runner import read_batches, run_available


def receipt_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt messages for the receipts table read as a stream."""
    t = load_tables(spark, data_dir)
    receipts = read_file_stream(spark, table_path(data_dir, "receipts"), SCHEMAS["receipts"])
    return outbox.run_receipt_outbox(t, receipts, new_work_dir(spark, "receipt-outbox"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new status for every event of the status log, in which one may stand twice."""
    log = spark.read.parquet(table_path(data_dir, "status_events")).dropDuplicates(["id"])
    return lifecycle.status_transitions(status_events(log))


def production_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.production_usage(load_tables(spark, data_dir), status_transitions(spark, data_dir))


def status_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages for the status log read as a stream."""
    events = status_events(_table_stream(spark, data_dir, "status_events"))
    messages = outbox.status_outbox_stream(events, load_tables(spark, data_dir).bake_orders)
    return _written(messages, new_work_dir(spark, "status-outbox"))


def request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for the log of web requests read as a stream."""
    requests = _table_stream(spark, data_dir, "inbox").filter("record = 'request_log'").select(
        F.col("id").alias("request_id"), F.col("created").alias("ts"), "method", "path", "status",
        (F.col("elapsed_ms") / 1000).alias("elapsed_seconds"), "error")
    return _written(outbox.request_alerts(requests), new_work_dir(spark, "request-alerts"))


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return read_file_stream(spark, path, spark.read.parquet(path).schema)


def _written(messages: DataFrame, work: str) -> DataFrame:
    run_available(messages, f"{work}/checkpoint", f"{work}/out")
    return read_batches(messages.sparkSession, f"{work}/out").drop("batch_id")
