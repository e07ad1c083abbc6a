"""Order money: totals, the signed payment ledger and settlement.

The receipts table is the raw signed ledger (refunds are negative rows). ``clean_ledger`` applies
the checks that make it trustworthy: payments for unknown orders, zero amounts and repeated posts
of one payment reference are rejected with a reason; everything else is kept unchanged.

Scale notes: every aggregate here is keyed by order id, so the per-order aggregates of lines and
receipts come out hash-partitioned on that key and join the orders table without re-shuffling
them. Rows with a blank payment reference (a large share: cash, checks, store credit) never take
part in the duplicate check, so they are split off before the reference join instead of all
hashing to one empty-string key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.columns import has_text, is_open, money, zero_if_null
from proofbox.functions.ranking import global_rank
from proofbox.sources.tables import Tables

TAX_RATE = "0.07"
# Balance at or under this amount counts as paid in full.
PAID_TOLERANCE = "0.01"
DEPOSIT_SHARE = "0.5"



def zero2():
    return F.lit(0).cast("decimal(18,2)")


def _restrict(df: DataFrame, orders: DataFrame | None, key: str = "order_id") -> DataFrame:
    if orders is None:
        return df
    return df.join(orders.select(F.col("id").alias(key)), key, "left_semi")


def order_totals(t: Tables, tax_rate: str = TAX_RATE, orders: DataFrame | None = None) -> DataFrame:
    """Subtotal, tax, discount, total, amount paid (raw receipts) and signed balance per order."""
    base = t.bake_orders if orders is None else orders
    lines = _restrict(t.order_items, orders).groupBy("order_id").agg(
        F.sum(zero_if_null("quantity", "int") * F.col("unit_price")).cast("decimal(18,2)")
        .alias("subtotal"))
    paid = _restrict(t.receipts, orders).groupBy("order_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("deposit_paid"))
    o = base.select(F.col("id").alias("order_id"), zero_if_null("discount").alias("discount"))
    sub = F.coalesce(F.col("subtotal"), zero2())
    tax = money(sub * F.lit(tax_rate).cast("decimal(4,3)"))
    total = (sub + tax - F.col("discount")).cast("decimal(18,2)")
    dep = F.coalesce(F.col("deposit_paid"), zero2())
    return (o.join(lines, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", sub.alias("subtotal"), tax.alias("tax"), "discount",
                    total.alias("total"), dep.alias("deposit_paid"),
                    (total - dep).cast("decimal(18,2)").alias("balance")))


def ledger_checks(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Split receipts into (kept rows, rejected rows with ``reason``).

    Checks run in order and a row stops at its first failure: ``unknown_order``, ``zero_amount``,
    then ``duplicate_ref`` (among rows sharing a non-blank reference the lowest id is kept).
    """
    r = t.receipts
    orders = t.bake_orders.select(F.col("id").alias("order_id"))
    known = r.join(orders, "order_id", "left_semi")
    unknown = r.join(orders, "order_id", "left_anti").withColumn("reason", F.lit("unknown_order"))
    zero = known.filter(F.col("amount") == 0).withColumn("reason", F.lit("zero_amount"))
    rest = known.filter(F.col("amount") != 0)
    blank = rest.filter(~has_text("payment_ref"))
    with_ref = rest.filter(has_text("payment_ref"))
    first = with_ref.groupBy("payment_ref").agg(F.min("id").alias("_kept_id"))
    flagged = with_ref.join(first, "payment_ref")
    dup = (flagged.filter(F.col("id") != F.col("_kept_id")).drop("_kept_id")
           .withColumn("reason", F.lit("duplicate_ref")))
    kept = flagged.filter(F.col("id") == F.col("_kept_id")).drop("_kept_id")
    cols = r.columns
    kept_all = kept.select(*cols).unionByName(blank.select(*cols))
    rejected = (unknown.select(*cols, "reason").unionByName(zero.select(*cols, "reason"))
                .unionByName(dup.select(*cols, "reason")))
    return kept_all, rejected


def clean_ledger(t: Tables) -> DataFrame:
    """The kept ledger rows: signed amount unchanged, method NULL as '', payment or refund."""
    return _ledger_rows(ledger_checks(t)[0])


def _ledger_rows(kept: DataFrame) -> DataFrame:
    return kept.select(
        "id", "order_id", "amount", F.coalesce(F.col("method"), F.lit("")).alias("method"),
        "payment_ref", "notes", "created",
        F.when(F.col("amount") > 0, F.lit("payment")).otherwise(F.lit("refund")).alias("kind"))


def rejected_ledger_rows(t: Tables) -> DataFrame:
    _, rejected = ledger_checks(t)
    return rejected


def new_ledger_rows(t: Tables, ledger: DataFrame, rejects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to add to ``ledger``, rows to add to ``rejects``) for the receipts in neither of them.

    A receipt whose payment reference the ledger already holds is a ``duplicate_ref``, whatever its
    id. Rejected receipts are not looked at again.
    """
    seen = ledger.select("id").unionByName(rejects.select("id"))
    kept, rejected = ledger_checks(t.replace(receipts=t.receipts.join(seen, "id", "left_anti").select(*t.receipts.columns)))
    posted = ledger.filter(has_text("payment_ref")).select("payment_ref").distinct()
    with_ref, columns = kept.filter(has_text("payment_ref")), kept.columns
    new = with_ref.join(posted, "payment_ref", "left_anti").select(*columns)
    repeats = with_ref.join(posted, "payment_ref", "left_semi").select(*columns, F.lit("duplicate_ref").alias("reason"))
    return _ledger_rows(kept.filter(~has_text("payment_ref")).unionByName(new)), rejected.unionByName(repeats)


def payment_summary(t: Tables) -> DataFrame:
    """Per order: paid, refunded, net refundable amount and number of ledger rows."""
    led = clean_ledger(t).groupBy("order_id").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("p"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("n"),
        F.count(F.lit(1)).alias("c"))
    paid = F.coalesce(F.col("p"), zero2()).cast("decimal(18,2)")
    refunded = F.abs(F.coalesce(F.col("n"), zero2())).cast("decimal(18,2)")
    return (t.bake_orders.select(F.col("id").alias("order_id"))
            .join(led, "order_id", "left")
            .select("order_id", paid.alias("paid"), refunded.alias("refunded"),
                    (paid - refunded).cast("decimal(18,2)").alias("net"),
                    F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("receipt_count")))


def settle_orders(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Final settlement per order: total, net paid, floored balance, paid-in-full and label."""
    totals = order_totals(t, orders=orders).select("order_id", "total")
    led = _restrict(clean_ledger(t), orders).groupBy("order_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("dep"),
        F.count(F.lit(1)).alias("n"),
        F.max_by("amount", F.struct(F.col("created").isNull(), "created", "id"))
        .alias("last_amount"))
    dep = F.coalesce(F.col("dep"), zero2())
    balance = F.greatest(zero2(), F.col("total") - dep).cast("decimal(18,2)")
    paid_full = (F.coalesce(F.col("n"), F.lit(0)) > 0) & (balance <= F.lit(PAID_TOLERANCE).cast("decimal(3,2)")) \
        & ((F.col("last_amount") > 0) | (dep > 0))
    paid_full = F.coalesce(paid_full, F.lit(False))
    return (totals.join(led, "order_id", "left")
            .select("order_id", "total", dep.alias("deposit_paid"), balance.alias("balance_due"),
                    paid_full.alias("paid_in_full"),
                    F.when(paid_full, "paid").when(dep > 0, "partial").otherwise("due")
                    .alias("payment_status")))


def payment_running_balance(t: Tables) -> DataFrame:
    """Balance and paid-in-full flag after every kept ledger row, in (created, id) order."""
    totals = order_totals(t).select("order_id", "total")
    led = clean_ledger(t).select(F.col("id").alias("receipt_id"), "order_id", "amount", "created")
    w = Window.partitionBy("order_id").orderBy(F.col("created").asc_nulls_last(), "receipt_id")
    running = (led.withColumn("seq", F.row_number().over(w).cast("int"))
               .withColumn("deposit_paid", F.sum("amount").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(18,2)")))
    balance = F.greatest(zero2(), F.col("total") - F.col("deposit_paid")).cast("decimal(18,2)")
    paid = (balance <= F.lit(PAID_TOLERANCE).cast("decimal(3,2)")) & \
        ((F.col("amount") > 0) | (F.col("deposit_paid") > 0))
    return (running.join(totals, "order_id")
            .select("receipt_id", "order_id", "seq", "amount", "deposit_paid",
                    balance.alias("balance_due"), paid.alias("paid_in_full")))


def billing_run(t: Tables) -> DataFrame:
    """Cents to charge per open order: the remaining balance, or a 50% deposit of the total."""
    open_orders = t.bake_orders.filter(is_open("status"))
    settled = settle_orders(t, orders=open_orders).select("order_id", "total", "balance_due")
    balance = settled.select("order_id", F.lit("balance").alias("mode"),
                             (F.col("balance_due") * 100).cast("bigint").alias("cents"))
    deposit = settled.select(
        "order_id", F.lit("deposit").alias("mode"),
        F.round(F.col("total") * F.lit(DEPOSIT_SHARE).cast("decimal(2,1)") * 100, 0)
        .cast("bigint").alias("cents"))
    return balance.unionByName(deposit).filter(F.col("cents") > 0)


def duplicate_payments(t: Tables) -> DataFrame:
    """Payment references posted more than once: the kept receipt and the repeats."""
    r = t.receipts.filter(has_text("payment_ref"))
    g = r.groupBy("payment_ref").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("kept_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sum("amount").alias("total_amount"),
        F.min_by("amount", "id").alias("kept_amount"),
        F.sort_array(F.collect_set("order_id")).alias("order_ids"))
    return g.filter(F.col("copies") >= 2).select(
        "payment_ref", "copies", "kept_id",
        F.slice("ids", 2, F.col("copies").cast("int") - 1).alias("repeat_ids"),
        (F.col("total_amount") - F.col("kept_amount")).cast("decimal(18,2)").alias("repeated_amount"),
        "order_ids")


# ---------------------------------------------------------------------------------------------
# Posting payment and refund feeds
# ---------------------------------------------------------------------------------------------

REFUND_METHOD = "refund"
NO_REASON = "reason not recorded"
PAYMENT_FEED_SCHEMA = ("feed_id long, order_id long, amount decimal(18,2), cents long, "
                       "method string, payment_ref string, notes string, created timestamp")
REFUND_FEED_SCHEMA = "feed_id long, order_id long, amount decimal(18,2), reason string, created timestamp"


def post_payments(ledger: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """New signed ledger rows for a payment feed and a refund feed.

    A payment needs a positive amount: ``amount`` in dollars, or provider ``cents`` divided by
    100. A refund of a positive amount becomes a negative row with method ``refund`` and its
    reason (or a default) in the notes; refunds are not capped at what was paid. A payment whose
    non-blank reference is already in the ledger, or earlier in the feed, is not posted again.
    New ids continue after the ledger's highest id in (created, feed, feed id) order.
    """
    amount = F.coalesce(F.col("amount"), (F.col("cents").cast("decimal(20,0)") / 100)) \
        .cast("decimal(18,2)")
    pay = payments.select(
        "feed_id", "order_id", amount.alias("amount"), "method", "payment_ref",
        F.coalesce("notes", F.lit("")).alias("notes"), "created", F.lit(0).alias("_feed"))
    pay = pay.filter(F.col("amount") > 0)
    blank = pay.filter(~has_text("payment_ref"))
    with_ref = pay.filter(has_text("payment_ref"))
    seen = ledger.filter(has_text("payment_ref")).select("payment_ref").distinct()
    fresh = with_ref.join(seen, "payment_ref", "left_anti")
    first = fresh.groupBy("payment_ref").agg(F.min_by("feed_id", F.struct(
        F.col("created").isNull(), "created", "feed_id")).alias("feed_id"))
    pay = blank.unionByName(fresh.join(first, ["payment_ref", "feed_id"], "left_semi"))
    reason = F.when(has_text("reason"), F.trim("reason")).otherwise(F.lit(NO_REASON))
    ref = refunds.filter(F.col("amount") > 0).select(
        "feed_id", "order_id", (-F.abs("amount")).cast("decimal(18,2)").alias("amount"),
        F.lit(REFUND_METHOD).alias("method"), F.lit("").alias("payment_ref"),
        F.concat(F.lit("Refunded: "), reason).alias("notes"), "created",
        F.lit(1).alias("_feed"))
    rows = pay.unionByName(ref)
    ranked = global_rank(rows, [F.col("created").asc_nulls_last(), F.col("_feed").asc(),
                                F.col("feed_id").asc()], "_r")
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return ranked.crossJoin(top).select(
        (F.col("_top") + F.col("_r")).alias("id"), "order_id", "amount", "method", "payment_ref",
        "notes", "created")
