"""Order life cycle: new orders from requests, status changes, the stock each entry into
production uses, and the messages status changes send.

Status events are ordered per order by ``(ts, event_id)``; the previous status comes from a
``lag`` over a window partitioned by order, seeded with the order's status before the events.
Production usage joins the entering events to their order lines and the one-level bill of
materials; the bill of materials is a small catalogue table, and adaptive execution splits the
hot recipe (one recipe holds about a tenth of all lines) when it skews the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import Clock
from proofbox.functions.columns import has_text, norm_email, qty1
from proofbox.functions.ranking import global_rank
from proofbox.operators.customers import ORDER, resolve_customers
from proofbox.sources.schemas import ORDER_STATUSES
from proofbox.sources.tables import Tables

IN_PRODUCTION = "in_production"
# Statuses that send the customer a message, with its subject, and those that notify operations.
CUSTOMER_SUBJECTS = {
    "confirmed": "{business} has accepted your order",
    "in_production": "{business} has started work on your order",
    "ready": "Your order at {business} can be collected",
}
OPERATIONS_STATUSES = ("ready", "delivered")
DEFAULT_BUSINESS = "The bakery"
ORDER_PREFIX = "CK"
DEFAULT_ORDER_TYPE = "custom"


def status_transitions(events: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Old and new status per valid status event and whether it entered production.

    ``events``: event_id, order_id, status, ts. Events with a status outside the known set are
    dropped. ``initial`` (order_id, status) seeds the status before an order's first event;
    without it the first event has no old status. ``is_current`` marks each order's last event.
    """
    valid = events.filter(F.col("status").isin(*ORDER_STATUSES)).select(
        "event_id", "order_id", F.col("status").alias("new_status"), "ts")
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc()]
    w = Window.partitionBy("order_id").orderBy(*order)
    prev = F.lag("new_status").over(w)
    if initial is not None:
        seed = initial.select("order_id", F.col("status").alias("_seed"))
        valid = valid.join(seed, "order_id", "left")
        prev = F.coalesce(prev, F.col("_seed"))
    newest_first = Window.partitionBy("order_id").orderBy(F.col("ts").desc_nulls_first(),
                                                          F.col("event_id").desc())
    out = valid.withColumn("old_status", prev).withColumn("_pos", F.row_number().over(newest_first))
    entered = (F.col("new_status") == IN_PRODUCTION) & ~F.coalesce(
        F.col("old_status") == IN_PRODUCTION, F.lit(False))
    return out.select("event_id", "order_id", "ts", "old_status", "new_status",
                      entered.alias("entered_production"), (F.col("_pos") == 1).alias("is_current"))


def current_status(transitions: DataFrame) -> DataFrame:
    return transitions.filter("is_current").select("order_id", F.col("new_status").alias("status"))


def production_usage(t: Tables, transitions: DataFrame) -> DataFrame:
    """One negative stock movement per bill-of-materials line for every entry into production:
    recipe quantity times the line quantity (NULL or 0 counts as 1). Re-entering production uses
    stock again; lines without a recipe use nothing."""
    entered = transitions.filter("entered_production").select("event_id", "order_id", "ts")
    lines = t.order_items.filter(F.col("recipe_id").isNotNull()).select(
        F.col("id").alias("order_item_id"), "order_id", "recipe_id", qty1("quantity").alias("q1"))
    bom = t.recipe_ingredients.select("recipe_id", "ingredient_id",
                                      F.col("quantity").alias("per_item"))
    used = entered.join(lines, "order_id").join(bom, "recipe_id")
    return used.select(
        "event_id", "order_id", "order_item_id", "ingredient_id",
        F.lit("usage").alias("kind"),
        (-(F.col("per_item") * F.col("q1"))).cast("decimal(18,4)").alias("delta"),
        F.col("ts").alias("created_at"))


def status_messages(events: DataFrame, orders: DataFrame,
                    business: str = DEFAULT_BUSINESS) -> DataFrame:
    """Message rows for status events (streaming or static): a customer message when an order
    with an email becomes confirmed, in production or ready; an operations message when it
    becomes ready or delivered. A repeated status sends again."""
    o = orders.select(F.col("id").alias("order_id"), "order_number", "customer_name",
                      norm_email("customer_email").alias("email"), "pickup_date", "pickup_time")
    ev = events.filter(F.col("status").isin(*ORDER_STATUSES)).join(o, "order_id")
    subject = F.lit(None).cast("string")
    for status, text in CUSTOMER_SUBJECTS.items():
        subject = F.when(F.col("status") == status, F.lit(text.format(business=business))) \
            .otherwise(subject)
    operations = F.concat_ws(" ", F.lit("Now"), F.col("status"), F.lit("-"), F.col("order_number"), F.lit("for"),
                             F.col("customer_name"))

    def message(channel: str, recipient: Column, text: Column) -> Column:
        return F.struct(F.lit(channel).alias("channel"), recipient.alias("recipient"), text.alias("subject"))

    # Both messages come from one row, so that a stream is read and its repeats are dropped only once.
    messages = F.array_compact(F.array(
        F.when(F.col("status").isin(*CUSTOMER_SUBJECTS) & F.col("email").isNotNull(),
               message("customer", F.col("email"), subject)),
        F.when(F.col("status").isin(*OPERATIONS_STATUSES),
               message("operations", F.lit(None).cast("string"), operations))))
    return ev.select("event_id", "order_id", F.inline(messages), "status", "ts")


def create_orders(t: Tables, requests: DataFrame, as_of: str | dt.datetime, tz: str = "UTC",
                  prefix: str = ORDER_PREFIX) -> dict[str, DataFrame]:
    """Pending orders for order requests, with the customers that they come from.

    ``requests``: request_id, customer_name, customer_email, customer_phone, type, pickup_date,
    pickup_time, special_notes, created. Returns ``orders`` (with request_id), and ``customers`` and
    ``new_customers`` as ``resolve_customers`` gives them: an unknown email gets a new customer, no
    email means no customer. Type defaults to custom. The number is ``prefix-yymmdd-n`` on the local
    date in ``tz``, continuing that day's highest existing ``n``; order ids continue after the highest
    existing id. A request without a time is created at ``as_of``.
    """
    requests = requests.withColumn("created", F.coalesce("created", F.lit(Clock.at(as_of).as_of)))
    people = resolve_customers(t, requests.select(
        F.col("request_id").alias("contact_id"), F.lit(ORDER).alias("kind"), F.col("type").alias("channel"),
        F.col("customer_name").alias("name"), F.col("customer_email").alias("email"),
        F.col("customer_phone").alias("phone"), F.lit(None).cast("date").alias("birthday"), "created"))
    known = people["resolved"].select(F.col("contact_id").alias("request_id"), "customer_id")
    req = requests.join(known, "request_id", "left").withColumn(
        "_day", F.date_format(F.from_utc_timestamp("created", tz), "yyMMdd"))
    pattern = rf"^{prefix}-(\d{{6}})-(\d+)$"
    existing = (t.bake_orders.select(F.regexp_extract("order_number", pattern, 1).alias("_day"),
                                     F.regexp_extract("order_number", pattern, 2).alias("_n"))
                .filter(F.col("_day") != "").groupBy("_day")
                .agg(F.max(F.col("_n").cast("long")).alias("_last")))
    # Positions come from one range-partitioned ranking over (day, created, request id); the
    # requests of earlier days are counted on the small table of one row per day, so a busy day
    # never lands in a single task.
    ranked = global_rank(req, [F.col("_day").asc(), F.col("created").asc_nulls_last(),
                               F.col("request_id").asc()], "_r")
    per_day = ranked.groupBy("_day").agg(F.count(F.lit(1)).alias("_cnt"))
    day_base = per_day.select("_day", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    top = t.bake_orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = (ranked.join(day_base, "_day").join(existing, "_day", "left")
                .withColumn("_n", F.coalesce("_last", F.lit(0)) + F.col("_r") - F.col("_before")))
    typ = F.when(has_text("type"), F.col("type")).otherwise(F.lit(DEFAULT_ORDER_TYPE))
    orders = (numbered.crossJoin(top).select(
        (F.col("_top") + F.col("_r")).alias("id"),
        F.concat_ws("-", F.lit(prefix), F.col("_day"), F.col("_n").cast("string"))
        .alias("order_number"),
        "customer_id", "customer_name", norm_email("customer_email").alias("customer_email"),
        "customer_phone", typ.alias("type"), F.lit("pending").alias("status"), "pickup_date",
        "pickup_time", F.coalesce("special_notes", F.lit("")).alias("special_notes"),
        F.lit(0).cast("decimal(18,2)").alias("discount"), "created",
        F.lit(False).alias("reminder_sent"), "request_id"))
    return {"orders": orders, "customers": people["customers"], "new_customers": people["new_customers"]}
