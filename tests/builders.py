"""Small typed tables built inside tests. All names and values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession

from proofbox.sources.schemas import SCHEMAS, TABLE_NAMES
from proofbox.sources.tables import Tables


def _coerce(value, dtype):
    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(value))
    if isinstance(dtype, T.TimestampType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle where every table not given is empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in TABLE_NAMES}
    return Tables(spark, None, frames)
