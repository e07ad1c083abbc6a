"""Runnable labour and activity-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proofbox.operators import activity as act
from proofbox.operators import labour as lab
from proofbox.plans import PAYROLL_END, REPORT_AS_OF
from proofbox.sources.tables import load_tables, read_records


def timesheet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.timesheet_history(load_tables(spark, data_dir))


def payroll(spark: SparkSession, data_dir: str, period: str = "week", end: str = PAYROLL_END,
            start: str | None = None) -> DataFrame:
    return lab.payroll(load_tables(spark, data_dir), period, end, start)


def labour_cost(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return lab.labour_cost(load_tables(spark, data_dir), as_of)


def review_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timesheets after all review actions in the inbox."""
    return lab.review_timesheets(load_tables(spark, data_dir),
                                 read_records(spark, data_dir, "inbox", "timesheet_actions"))


def staff_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.staff_presence(load_tables(spark, data_dir))


def pair_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.pair_punches(load_tables(spark, data_dir))


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.enrich_activity(load_tables(spark, data_dir))


def search_activity(spark: SparkSession, data_dir: str, action: str | None = None,
                    employee: int | str | None = None, start: str = "2025-06-01",
                    end: str = "2025-06-30") -> DataFrame:
    return act.search_activity(load_tables(spark, data_dir), action, employee, start, end)


def action_summary(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
                   days: int = 7) -> DataFrame:
    return act.action_summary(load_tables(spark, data_dir), as_of, days)


def login_devices(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
                  days: int = 7) -> DataFrame:
    return act.login_devices(load_tables(spark, data_dir), as_of, days)


def recent_activity(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return act.recent_activity(load_tables(spark, data_dir), as_of)


def approx_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_action_summary(load_tables(spark, data_dir))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.stock_movements(load_tables(spark, data_dir))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.stock_ledger(load_tables(spark, data_dir))


def rejected_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.rejected_punches(load_tables(spark, data_dir))


def quarantined_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.quarantined_movements(load_tables(spark, data_dir))
