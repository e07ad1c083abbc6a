"""Duplicate customer records made one, and how well the shop keeps its customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import utc_month_start
from proofbox.functions.columns import norm_email, strip_ws
from proofbox.sources.tables import Tables


def merge_customers(t: Tables) -> dict[str, DataFrame]:
    """New ``customers``, ``bake_orders`` and ``loyalty_members``, and a ``summary`` of the customers.

    Records that share an email (white space around it and case aside) become the one with the lowest
    id. It takes the phone and birthday of the first record that has one. The orders of all go to it,
    and of their memberships the oldest id stays, with the points of all.
    """
    c = t.customers.withColumn("_email", norm_email("email"))
    with_email = c.filter(F.col("_email").isNotNull())
    kept = with_email.groupBy("_email").agg(F.min("id").alias("kept_id"))
    ids = with_email.join(kept, "_email").select("id", "kept_id").unionByName(
        c.filter(F.col("_email").isNull()).select("id", F.col("id").alias("kept_id")))

    def first(name: str, known: Column) -> Column:
        return F.min_by(name, F.when(known, F.col("id"))).alias(f"_{name}")

    merged = t.customers.join(ids, "id").groupBy(F.col("kept_id").alias("id")).agg(
        F.count(F.lit(1)).alias("records"), first("phone", F.length(strip_ws("phone")) > 0),
        first("birthday", F.col("birthday").isNotNull()))
    customers = t.customers.join(merged, "id")
    for name in ("phone", "birthday"):
        customers = customers.withColumn(name, F.col(f"_{name}"))

    def moved(df: DataFrame) -> DataFrame:
        """The rows under their remaining customer. Walk-ins have none and stay out of the join."""
        known = df.filter(F.col("customer_id").isNotNull()).join(ids.withColumnRenamed("id", "customer_id"), "customer_id", "left")
        known = known.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*df.columns)
        return known.unionByName(df.filter(F.col("customer_id").isNull()))

    orders, members = moved(t.bake_orders), moved(t.loyalty_members)
    first_member = members.groupBy("customer_id").agg(F.min("id").alias("id"), F.sum("points").cast("int").alias("_points"))
    members = (members.join(first_member.drop("customer_id"), "id").withColumn("points", F.col("_points"))
               .select(*t.loyalty_members.columns))
    order_counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    summary = (customers.withColumnRenamed("id", "customer_id").join(order_counts, "customer_id", "left")
               .join(members.select("customer_id", F.col("id").alias("membership_id")), "customer_id", "left")
               .select("customer_id", "records", "phone", "birthday", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                       "membership_id"))
    return {"customers": customers.select(*t.customers.columns), "bake_orders": orders, "loyalty_members": members,
            "summary": summary}


def customer_retention(t: Tables) -> DataFrame:
    """Of the customers who first ordered in a month (the cohort), how many ordered in that and each
    later month, up to the month of the newest order. Cancelled orders do not count."""
    active = (t.bake_orders.filter(F.col("customer_id").isNotNull() & (F.col("status") != "cancelled") & F.col("created").isNotNull())
              .select("customer_id", utc_month_start("created").alias("month")).distinct())
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    cohorts = counts.filter("month = cohort").select("cohort", F.col("customers").alias("cohort_size"))
    newest = counts.agg(F.max("month").alias("newest"))  # one row
    months = cohorts.crossJoin(newest).select(
        "cohort", "cohort_size", F.explode(F.expr("sequence(cohort, newest, interval 1 month)")).alias("month"))
    customers = F.coalesce("customers", F.lit(0))
    return months.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"))
