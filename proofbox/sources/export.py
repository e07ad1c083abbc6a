"""CSV export and import of the domain tables.

Export layout: ``<folder>/<table>.csv/`` holds one CSV dataset per non-empty table (part files
written in parallel, each with a header row), and ``<folder>/manifest.json`` lists every table
with its row count and the export's ``as_of``; the manifest is written last. Fields are quoted
with double quotes where needed and a quote inside a field is doubled, so notes may hold commas,
quotes and line breaks. Instants are written as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC), booleans as
0/1, NULL as an empty field.

Import reads every column as text with an explicit all-string schema (never inferring), then
converts each field with ``try_cast``. A row is rejected when a non-empty field does not convert
or a never-null column is empty; rejected rows keep their raw text (as JSON) and the reason.
Text columns read back with NULL as ''. Credential columns are never exported or loaded.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofbox.functions.clock import instant
from proofbox.sources.schemas import CREDENTIAL_COLUMNS, NOT_NULL, SCHEMAS
from proofbox.sources.snapshots import read_text, write_text

MANIFEST = "manifest.json"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _to_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0")).alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(c, TS_FORMAT).alias(field.name)
    return c.cast("string").alias(field.name)


def exportable_columns(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name.lower() not in CREDENTIAL_COLUMNS]


def export_tables(spark: SparkSession, frames: dict[str, DataFrame], folder: str,
                  as_of: str | dt.datetime) -> DataFrame:
    """Write each non-empty table as a CSV dataset, then the manifest. Returns the manifest rows.

    Row counts come from the source tables (for Parquet a footer-only count), taken before the
    write, so each table is read once more at most.
    """
    counts: dict[str, int] = {}
    for name, df in frames.items():
        n = df.count()
        counts[name] = n
        if n == 0:
            continue
        (df.select(*[_to_text(f) for f in exportable_columns(df)])
         .write.options(**CSV_OPTIONS).mode("errorifexists").csv(f"{folder}/{name}.csv"))
    manifest = {"as_of": instant(as_of).isoformat(), "tables": counts}
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    text = read_text(spark, f"{folder}/{MANIFEST}")
    return None if text is None else json.loads(text)


def _typed(field: T.StructField, raw: Column) -> Column:
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return F.coalesce(raw, F.lit(""))
    if isinstance(dtype, T.BooleanType):
        return F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False)).otherwise(
            raw.try_cast(dtype))
    return F.trim(raw).try_cast(dtype)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_export_table(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame, bool]:
    """(typed rows, rejected rows, file present) for one table of an export."""
    schema = SCHEMAS[name]
    fields = [f for f in schema.fields if f.name.lower() not in CREDENTIAL_COLUMNS]
    path = f"{folder}/{name}.csv"
    present = _exists(spark, path)
    raw_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    if present:
        raw = spark.read.schema(raw_schema).options(**CSV_OPTIONS).csv(path)
    else:
        raw = spark.createDataFrame([], raw_schema)
    typed_cols = [_typed(f, F.col(f.name)).alias(f"_t_{f.name}") for f in fields]
    staged = raw.select("*", *typed_cols)
    problems = []
    for f in fields:
        bad = F.col(f.name).isNotNull() & (F.length(F.trim(F.col(f.name))) > 0) & F.col(
            f"_t_{f.name}").isNull()
        problems.append(F.when(bad, F.lit(f"unparseable:{f.name}")))
    for c in NOT_NULL.get(name, ()):
        empty = F.col(c).isNull() | (F.length(F.trim(F.col(c))) == 0)
        problems.append(F.when(empty, F.lit(f"missing:{c}")))
    staged = staged.withColumn("_reason", F.concat_ws(";", *problems))
    good = staged.filter(F.col("_reason") == "").select(
        *[F.col(f"_t_{f.name}").cast(f.dataType).alias(f.name) for f in fields])
    bad_rows = staged.filter(F.col("_reason") != "").select(
        F.lit(name).alias("table_name"),
        F.to_json(F.struct(*[F.col(f.name) for f in fields])).alias("raw"),
        F.col("_reason").alias("reason"))
    return good, bad_rows, present
