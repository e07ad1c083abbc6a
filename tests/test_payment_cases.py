"""Hand-computed cases for totals, the ledger and settlement. All rows are made up."""

from decimal import Decimal

from proofbox.operators import payments as pay
from proofbox.plans import orders as plans
from tests.builders import frame, tables


def _order(i, **kw):
    row = {"id": i, "order_number": f"N{i}", "customer_name": "x", "status": "pending"}
    row.update(kw)
    return row


def test_order_totals_discount_after_tax_and_negative_balance(spark):
    t = tables(spark,
               bake_orders=[_order(1, discount=5)],
               order_items=[{"id": 1, "order_id": 1, "name": "a", "quantity": 1, "unit_price": 35},
                            {"id": 2, "order_id": 1, "name": "b", "quantity": 2, "unit_price": 30},
                            {"id": 3, "order_id": 1, "name": "c", "quantity": None, "unit_price": 9}],
               receipts=[{"id": 1, "order_id": 1, "amount": 100}])
    r = pay.order_totals(t).collect()[0]
    assert (r.subtotal, r.tax, r.total, r.balance) == (
        Decimal("95.00"), Decimal("6.65"), Decimal("96.65"), Decimal("-3.35"))


def _settle_tables(spark):
    # Total 100.00 (no tax on a 0.07 rate would not give 100, so the line is priced to match).
    return tables(spark,
                  bake_orders=[_order(1, discount=Decimal("0.00")), _order(2)],
                  order_items=[{"id": 1, "order_id": 1, "name": "a", "quantity": 1,
                                "unit_price": Decimal("93.46")}],
                  receipts=[{"id": 1, "order_id": 1, "amount": "50.00", "payment_ref": "p1",
                             "created": "2025-01-01 10:00:00"},
                            {"id": 2, "order_id": 1, "amount": "49.99", "payment_ref": "p2",
                             "created": "2025-01-02 10:00:00"},
                            {"id": 3, "order_id": 1, "amount": "49.99", "payment_ref": "p2",
                             "created": "2025-01-02 10:00:05"},
                            {"id": 4, "order_id": 1, "amount": "-20.00", "method": "refund",
                             "created": "2025-01-03 10:00:00"},
                            {"id": 5, "order_id": 1, "amount": "0.00",
                             "created": "2025-01-03 11:00:00"},
                            {"id": 6, "order_id": 99, "amount": "5.00",
                             "created": "2025-01-03 11:00:00"}])


def test_running_balance_example(spark):
    t = _settle_tables(spark)
    total = pay.order_totals(t).filter("order_id = 1").collect()[0].total
    assert total == Decimal("100.00")
    rows = sorted(pay.payment_running_balance(t).collect(), key=lambda r: r.seq)
    assert [r.receipt_id for r in rows] == [1, 2, 4]
    assert [r.balance_due for r in rows] == [Decimal("50.00"), Decimal("0.01"), Decimal("20.01")]
    assert [r.paid_in_full for r in rows] == [False, True, False]


def test_settlement_and_rejects(spark):
    t = _settle_tables(spark)
    s = {r.order_id: r for r in pay.settle_orders(t).collect()}
    assert (s[1].deposit_paid, s[1].balance_due, s[1].paid_in_full, s[1].payment_status) == (
        Decimal("79.99"), Decimal("20.01"), False, "partial")
    assert (s[2].paid_in_full, s[2].payment_status) == (False, "due")
    reasons = {r.id: r.reason for r in pay.rejected_ledger_rows(t).collect()}
    assert reasons == {3: "duplicate_ref", 5: "zero_amount", 6: "unknown_order"}
    kept = pay.clean_ledger(t).count()
    assert kept + len(reasons) == t.receipts.count()


def test_duplicate_payment_report(spark):
    t = _settle_tables(spark)
    rows = pay.duplicate_payments(t).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.payment_ref, r.copies, r.kept_id, r.repeat_ids, r.repeated_amount, r.order_ids) == (
        "p2", 2, 2, [3], Decimal("49.99"), [1])


def test_billing_run_drops_non_positive_charges(spark):
    t = _settle_tables(spark)
    rows = {(r.order_id, r.mode): r.cents for r in pay.billing_run(t).collect()}
    assert rows == {(1, "balance"): 2001, (1, "deposit"): 5000}


def test_a_ledger_grows_by_new_receipts_only(spark, tmp_path):
    # Made-up receipts: the second delivery repeats the first and adds a new payment, a repeated reference
    # under a lower id, and a payment without a reference.
    orders = [{"id": 1, "order_number": "A-1", "customer_name": "Ann"}]
    row = lambda i, ref, order=1: {"id": i, "order_id": order, "amount": "5", "payment_ref": ref}
    first = [row(10, "p1"), row(11, "p1"), row(12, ""), row(13, "p2", 9)]
    ledger = str(tmp_path / "ledger")
    for run, (receipts, ids) in enumerate([(first, [10, 12]), (first, [10, 12]),
                                           (first + [row(5, "p1"), row(14, "p3"), row(15, None)], [10, 12, 14, 15])]):
        data = str(tmp_path / f"data-{run}")
        frame(spark, "bake_orders", orders).write.parquet(f"{data}/bake_orders.parquet")
        frame(spark, "receipts", receipts).write.parquet(f"{data}/receipts.parquet")
        assert sorted(r.id for r in plans.payment_ledger(spark, data, ledger).collect()) == ids
    rejects = spark.read.parquet(f"{ledger}/run-*/rejects.parquet").collect()
    assert sorted((r.id, r.reason) for r in rejects) == [(5, "duplicate_ref"), (11, "duplicate_ref"), (13, "unknown_order")]
