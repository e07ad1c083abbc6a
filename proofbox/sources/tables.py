"""Readers for the domain tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.sources.schemas import SCHEMAS, TABLE_NAMES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no footer inference, column pruning intact)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, name: str, record: str) -> DataFrame:
    """The rows of one kind from a table that holds several kinds of record."""
    return spark.read.parquet(table_path(data_dir, name)).filter(F.col("record") == record)


def status_events(df: DataFrame) -> DataFrame:
    """Rows of the status log, stored or streamed, under the names that the order jobs use."""
    return df.select(F.col("id").alias("event_id"), "order_id", "status", F.col("created").alias("ts"))


def unless_missing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist. Other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazily loaded bundle of the domain tables of one folder: ``t.bake_orders`` etc.

    Each attribute is a plain DataFrame over Parquet; nothing is read until an action runs, and
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.data_dir is None:
                raise AttributeError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle that shares this one's tables except the ones given."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def empty(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty DataFrame for a domain or auxiliary table."""
    from proofbox.sources.schemas import AUX_SCHEMAS
    schema = SCHEMAS.get(name) or AUX_SCHEMAS[name]
    return spark.createDataFrame([], schema)
