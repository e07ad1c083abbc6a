"""What to charge when a customer checks out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import strip_ws
from proofbox.operators.payments import DEPOSIT_SHARE, settle_orders
from proofbox.sources.tables import Tables

DEPOSIT, CUSTOM = "deposit", "custom"
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def checkout_charges(t: Tables, requests: DataFrame) -> DataFrame:
    """Cents to charge for each checkout request of a known order, where there are any.

    ``requests``: request_id, order_id, amount_type, custom_amount (text). A deposit is half of the
    order's total. A custom amount is taken as typed, without fractions of a cent, and may exceed
    what is due; none typed charges nothing. Every other type, and a custom amount that is not a
    number, charges the balance due. Requests do not affect each other.
    """
    wanted = t.bake_orders.join(requests.select(F.col("order_id").alias("id")), "id", "left_semi")
    due = settle_orders(t, orders=wanted).select("order_id", "total", "balance_due")
    typed = strip_ws("custom_amount")
    whole_cents = F.regexp_replace(typed, r"([.][0-9]{2})[0-9]+$", "$1").try_cast("decimal(18,2)")
    custom = (F.when(F.col("custom_amount").isNull(), F.lit(0).cast("decimal(18,2)"))
              .when(typed.rlike(PLAIN_NUMBER), whole_cents).otherwise(F.col("balance_due")))
    deposit = F.round(F.col("total") * F.lit(DEPOSIT_SHARE).cast("decimal(2,1)") * 100, 0)
    cents = (F.when(F.col("amount_type") == DEPOSIT, deposit.cast("bigint"))
             .when(F.col("amount_type") == CUSTOM, (custom * 100).cast("bigint"))
             .otherwise((F.col("balance_due") * 100).cast("bigint")))
    return (requests.join(due, "order_id").select("request_id", "order_id", cents.alias("cents"))
            .filter(F.col("cents") > 0))
