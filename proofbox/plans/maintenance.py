"""Runnable load, check, change and export jobs over a folder of domain tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators import maintenance as mt
from proofbox.plans import REPORT_AS_OF
from proofbox.session import new_work_dir
from proofbox.sources import export
from proofbox.sources.schemas import TABLE_NAMES
from proofbox.sources.snapshots import write_tables
from proofbox.sources.tables import Tables, load_tables


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.check_constraints(load_tables(spark, data_dir))


def cascade_delete_cancelled(t: Tables, folder: str) -> DataFrame:
    """Delete every cancelled order with its lines and receipts.

    The three new tables are written into ``folder`` and its manifest last, so the snapshot only
    becomes valid once all three are complete. Returns row counts before and after per table.
    """
    ids = t.bake_orders.filter(F.col("status") == "cancelled").select("id")
    new, _ = mt.cascade_delete(t, "bake_orders", ids)
    after = write_tables(t.spark, new, folder, {"deleted": "cancelled orders"})
    before = {name: getattr(t, name).count() for name in new}
    rows = [(name, before[name], before[name] - after[name], after[name]) for name in new]
    return t.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_delete_cancelled(load_tables(spark, data_dir),
                                    new_work_dir(spark, "cascade-delete"))


def export_tables(t: Tables, folder: str, as_of: str | dt.datetime = REPORT_AS_OF) -> DataFrame:
    return export.export_tables(t.spark, {n: getattr(t, n) for n in TABLE_NAMES}, folder, as_of)


def export_snapshot(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Export every table of ``data_dir`` to a fresh folder; returns the manifest rows."""
    return export_tables(load_tables(spark, data_dir), new_work_dir(spark, "export"), as_of)


def ingest_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load every table of a CSV export into typed Parquet tables under ``out_dir`` and the
    rejected rows into ``out_dir/rejects.parquet``. Returns per-table counts.

    Every written table is read back for its count, so each CSV is parsed once.
    """
    rows = []
    rejects = None
    for name in TABLE_NAMES:
        good, bad, present = export.read_export_table(spark, export_dir, name)
        path = f"{out_dir}/{name}.parquet"
        good.write.mode("errorifexists").parquet(path)
        rejects = bad if rejects is None else rejects.unionByName(bad)
        rows.append((name, present, spark.read.parquet(path).count()))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects.parquet")
    rejected = {r.table_name: r.n for r in spark.read.parquet(f"{out_dir}/rejects.parquet")
                .groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = [(name, loaded + rejected.get(name, 0), loaded, rejected.get(name, 0), not present)
              for name, present, loaded in rows]
    return spark.createDataFrame(report, "table_name string, source_rows bigint, loaded_rows bigint, "
                                         "rejected_rows bigint, missing boolean")
