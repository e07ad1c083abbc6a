"""Positions in a total order over many partitions."""

from pyspark.sql import functions as F

from proofbox.functions.ranking import global_rank


def test_every_row_has_its_position_over_many_partitions(spark):
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") * 7_919 % n).alias("key"), F.repeat(F.lit("wide "), 20).alias("extra"))
    ranked = global_rank(rows, [F.col("key").desc()], "position", partitions=13).select("key", "position")
    found = ranked.agg(F.count("*").alias("n"), F.countDistinct("position").alias("distinct"),
                       F.sum(F.when(F.col("position") == n - F.col("key"), 1)).alias("right")).first()
    assert tuple(found) == (n, n, n)
