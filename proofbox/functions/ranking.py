"""1-based positions in a total order.

``small_rank`` is for inputs that are bounded by construction (a catalogue, one row per action
type, a top-k that was already limited): a plain window over one partition.

``global_rank`` is for outputs that grow with the data. It never moves all rows to one task:
rows are range-partitioned on the sort key, sorted inside each partition and written once to the
shared work folder with their partition and their place in it. Offsets (one row per partition) and
positions both come from that stored copy, so they always agree on where a row lies, whatever
columns are used later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.session import new_work_dir

_LOW_BITS = (1 << 33) - 1


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order) to every row: an int for
    the report column ``rank``, a long under any other name."""
    args = ([partitions] if partitions else []) + list(order)
    placed = (df.repartitionByRange(*args)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    path = new_work_dir(df.sparkSession, "ranked")
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    position = F.col("_offset") + F.col("_local") + 1
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, position.cast("int") if name == "rank" else position)
            .drop("_part", "_local", "_offset"))
