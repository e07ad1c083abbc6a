"""Small hand-computed cases for carts, status changes, revenue fallbacks and sign-ups.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from proofbox.operators import carts, customers, lifecycle
from tests.builders import tables


def test_cart_with_unknown_treat(spark):
    cart = spark.createDataFrame([(1, '8" Round (serves 12-16)', None, None,
                                   ["Fondant Decorations", "Fresh Flowers"], None, None,
                                   [("Iced Coffee", 2)], [("Mystery Bar", 1)])], carts.CART_SCHEMA)
    listed = spark.createDataFrame([  # a made-up price list
        ("size", '8" Round (serves 12-16)', Decimal("52"), 0), ("addon", "Fondant Decorations", Decimal("20"), 1),
        ("addon", "Fresh Flowers", Decimal("15"), 2), ("drink", "Iced Coffee", Decimal("4"), 3)], carts.CATALOG_SCHEMA)
    lines = carts.price_carts(cart, listed).collect()
    totals = sorted(r.total for r in lines)
    assert totals == [Decimal("8.00"), Decimal("87.00")]
    subtotal = sum(totals)
    assert subtotal + (subtotal * Decimal("0.07")).quantize(Decimal("0.01")) == Decimal("101.65")


def test_status_events_with_a_typo(spark):
    t0 = dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame(
        [(i + 1, 5, s, t0 + dt.timedelta(hours=i)) for i, s in enumerate(
            ["in_production", "in_production", "in_progress", "ready", "in_production"])],
        "event_id long, order_id long, status string, ts timestamp")
    rows = lifecycle.status_transitions(ev).collect()
    assert len(rows) == 4 and sum(r.entered_production for r in rows) == 2


def test_signups_match_by_email_then_phone(spark):
    t = tables(spark)
    t0 = dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc)
    contacts = spark.createDataFrame([
        (1, "signup", "qr", "Ann", "a@x", "1", None, t0),
        (2, "signup", "qr", "Bo", "b@x", "1", None, t0 + dt.timedelta(minutes=1)),
        (3, "signup", "qr", "Bo", "b@x", "2", None, t0 + dt.timedelta(minutes=2))], customers.CONTACT_SCHEMA)
    out = customers.resolve_customers(t, contacts)
    got = {r.contact_id: (r.customer_id, r.how) for r in out["resolved"].collect()}
    assert got == {1: (1, "created"), 2: (1, "matched_phone"), 3: (2, "created")}
    assert out["new_members"].count() == 2


def test_post_payments(spark):
    from proofbox.operators import payments
    from tests.builders import frame
    ledger = frame(spark, "receipts", [{"id": 40, "order_id": 1, "amount": "10.00", "payment_ref": "pi_1"}])
    t0 = dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc)
    pays = spark.createDataFrame([
        (1, 1, None, 1999, "card", "pi_1", None, t0),                       # already posted
        (2, 1, None, 1999, "card", "pi_2", None, t0 + dt.timedelta(minutes=1)),
        (3, 1, None, 1999, "card", "pi_2", None, t0 + dt.timedelta(minutes=2)),  # repeated post
        (4, 2, Decimal("0.00"), None, "cash", "", None, t0),
        (5, 2, Decimal("12.50"), None, "cash", "", None, t0 + dt.timedelta(minutes=3))],
        payments.PAYMENT_FEED_SCHEMA)
    refunds = spark.createDataFrame([(1, 1, Decimal("30.00"), " ", t0 + dt.timedelta(minutes=4)),
                                     (2, 1, Decimal("-1"), "x", t0)], payments.REFUND_FEED_SCHEMA)
    rows = [(r.id, r.amount, r.method, r.notes) for r in payments.post_payments(ledger, pays, refunds).orderBy("id").collect()]
    assert rows == [(41, Decimal("19.99"), "card", ""), (42, Decimal("12.50"), "cash", ""),
                    (43, Decimal("-30.00"), "refund", "Refunded: reason not recorded")]


def test_tool_catalog_filters_do_not_narrow_categories(spark):
    from proofbox.operators import production
    tools = spark.createDataFrame([(1, "Whisk", "Mixing", True), (2, "Big whisk", "Mixing", True),
                                   (3, "Oven", "Baking", True), (4, "Old pan", "Baking", False)],
                                  "id long, name string, category string, active boolean") \
        .selectExpr("*", "cast(1 as decimal(18,4)) as quantity", "'each' as unit", "'' as location")
    rows, cats = production.tool_catalog(tools, q="WHISK", category="Mixing")
    assert [r.name for r in rows.collect()] == ["Big whisk", "Whisk"]
    assert sorted(r.category for r in cats.collect()) == ["Baking", "Mixing"]
