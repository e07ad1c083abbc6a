"""Stage times, recipe pairs and checkout charges on small made-up rows."""

import datetime as dt

from proofbox.operators import charges, order_flow
from tests.builders import tables

EVENTS = "event_id long, order_id long, status string, ts timestamp"


def test_stays_follow_each_change_of_status(spark):
    # Made-up orders: 1 moves on twice, 2 never does, 3 is stamped before its creation.
    t = tables(spark, bake_orders=[{"id": 1, "created": "2025-05-31 20:00:00"}, {"id": 2, "created": "2025-05-01 00:00:00"},
                                   {"id": 3, "created": "2025-05-02 12:00:00"}, {"id": 4, "created": None}])
    events = spark.createDataFrame([
        (1, 1, "pending", dt.datetime(2025, 5, 31, 21)), (2, 1, "confirmed", dt.datetime(2025, 6, 1, 2)),
        (3, 1, "confirmed", dt.datetime(2025, 6, 1, 3)), (4, 1, "ready", dt.datetime(2025, 6, 1, 5, 30)),
        (5, 3, "cancelled", dt.datetime(2025, 5, 2, 11)), (6, 9, "ready", dt.datetime(2025, 5, 2, 11)),
        (7, 2, "no such status", dt.datetime(2025, 5, 3)), (8, 4, "ready", dt.datetime(2025, 6, 2)),
    ], EVENTS)
    got = {(str(r.month), r.status): (r.stays, r.finished, r.avg_hours, r.median_hours)
           for r in order_flow.order_stage_times(t, events).collect()}
    assert got == {
        ("2025-05-01", "pending"): (3, 2, 3.0, 0.0), ("2025-06-01", "confirmed"): (1, 1, 3.5, 3.5),
        ("2025-06-01", "ready"): (2, 0, None, None), ("2025-05-01", "cancelled"): (1, 0, None, None)}


def test_pairs_and_lift(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3), (5, 1), (5, 3), (4, None)]
    t = tables(spark, bake_orders=[{"id": i, "status": "cancelled" if i == 5 else "ready"} for i in range(1, 6)],
               order_items=[{"id": n, "order_id": o, "recipe_id": r} for n, (o, r) in enumerate(lines)])
    (row,) = order_flow.recipes_sold_together(t).collect()
    assert tuple(row)[:5] == (1, 2, 2, 3, 2) and abs(row.lift - 4 / 3) < 1e-12


def test_checkout_charges(spark):
    t = tables(spark, bake_orders=[{"id": 1, "status": "cancelled"}, {"id": 2}],
               order_items=[{"id": 1, "order_id": 1, "quantity": 1, "unit_price": "100.01"}],
               receipts=[{"id": 1, "order_id": 1, "amount": "7.01", "created": "2025-06-01 00:00:00"}])
    asked = [(1, 1, "balance", None), (2, 1, "deposit", None), (3, 1, "custom", " +19.999 "), (4, 1, "custom", None),
             (5, 1, "custom", "all of it"), (6, 1, "Custom", "3"), (7, 1, None, "3"), (8, 1, "custom", "-3"),
             (9, 2, "balance", None), (10, 77, "custom", "3"), (11, 1, "custom", ".5"), (12, 1, "custom", "1e3"),
             (13, 1, "custom", "500."), (14, 1, "custom", "")]
    requests = spark.createDataFrame(asked, "request_id long, order_id long, amount_type string, custom_amount string")
    got = {r.request_id: r.cents for r in charges.checkout_charges(t, requests).collect()}
    # The total is 107.01 with tax, of which 100.00 is due.
    assert got == {1: 10000, 2: 5351, 3: 1999, 5: 10000, 6: 10000, 7: 10000, 11: 50, 12: 10000, 13: 50000, 14: 10000}
