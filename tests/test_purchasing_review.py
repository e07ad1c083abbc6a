"""Purchase posting and timesheet review on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from proofbox.operators import labour, purchasing
from proofbox.plans import people
from proofbox.sources.tables import load_tables, read_records
from tests.builders import tables


def test_post_purchases_rules(spark):
    # Made-up ingredients and raw purchase lines for the test.
    t = tables(spark, ingredients=[{"id": 1, "name": "Flour", "quantity": "2", "cost_per_unit": "1.0"},
                                   {"id": 2, "name": "Sugar", "quantity": None, "cost_per_unit": "3.0"},
                                   {"id": 3, "name": "Salt", "quantity": "1", "cost_per_unit": "0.5"}])
    raw = spark.createDataFrame([
        ("A", 1, "received", "", dt.date(2025, 6, 1), 1, "1", "10", "1.20"),
        ("A", 1, "received", "", dt.date(2025, 6, 1), 2, "2", "5", "2.50"),
        ("A", 1, "received", "", dt.date(2025, 6, 1), 3, "3", "0", "9"),
        ("B", 1, "received", "", dt.date(2025, 6, 2), 1, "1", "1.5", "1.40"),
        ("C", 2, "ordered", "", dt.date(2025, 6, 3), 1, "3", "4", "0.60"),
        ("D", 2, "received", "", dt.date(2025, 6, 3), 1, "x", "4", "0.60"),
        ("D", 2, "received", "", dt.date(2025, 6, 3), 2, "3", "two", "0.60"),
    ], purchasing.RAW_LINE_SCHEMA)
    orders, lines, ing = purchasing.post_purchases(t, raw)
    po = {r.po_ref: r for r in orders.collect()}
    assert set(po) == {"A", "B", "C"}
    assert (po["A"].total, po["A"].line_count, po["A"].received_date) == (Decimal("24.50"), 2, dt.date(2025, 6, 1))
    assert po["C"].received_date is None and lines.count() == 4
    got = {r.id: (r.quantity, r.cost_per_unit) for r in ing.collect()}
    assert got == {1: (Decimal("13.5000"), Decimal("1.4000")), 2: (Decimal("5.0000"), Decimal("2.5000")),
                   3: (Decimal("1.0000"), Decimal("0.5000"))}


def test_the_first_line_tells_an_orders_status(spark):
    # Made-up lines of one order that disagree on its status.
    t = tables(spark, ingredients=[{"id": 1, "name": "Flour", "quantity": "2", "cost_per_unit": "1.0"}])
    raw = spark.createDataFrame([
        ("A", 1, "received", "", dt.date(2025, 6, 2), 2, "1", "10", "1.20"),
        ("A", 1, "ordered", "", dt.date(2025, 6, 1), 1, "1", "5", "2.50")], purchasing.RAW_LINE_SCHEMA)
    orders, _, ing = purchasing.post_purchases(t, raw)
    (row,) = orders.collect()
    assert (row.status, row.ordered_date, row.received_date) == ("ordered", dt.date(2025, 6, 1), None)
    assert ing.first().quantity == Decimal("2")


def _ts(spark):
    return tables(spark, employees=[{"id": 1, "name": "A", "active": True}, {"id": 2, "name": "B", "active": True}],
                  timesheets=[
                      {"id": 1, "employee_id": 1, "clock_in": "2025-06-20 08:00:00", "clock_out": "2025-06-20 12:00:00"},
                      {"id": 2, "employee_id": 1, "clock_in": "2025-06-24 08:00:00", "clock_out": None},
                      {"id": 3, "employee_id": 2, "clock_in": "2025-06-25 08:00:00", "clock_out": "2025-06-25 09:00:00"},
                      {"id": 4, "employee_id": 2, "clock_in": "2025-06-26 08:00:00", "clock_out": "2025-06-26 09:00:00",
                       "approved": True}])


def test_review_timesheets_sequence(spark):
    t = _ts(spark)
    # Made-up review log: shift 1 is moved into the week before the week is approved; shift 4 is
    # corrected after the approval; shift 2 stays open for the period but is approved by id.
    at = lambda hour: dt.datetime(2025, 6, 30, hour)
    acts = spark.createDataFrame([
        (1, "edit", 1, None, None, None, dt.datetime(2025, 6, 23, 8), dt.datetime(2025, 6, 23, 9), 0, "moved", at(1)),
        (9, "all_period", None, None, dt.date(2025, 6, 23), dt.date(2025, 6, 29), None, None, None, None, at(2)),
        (3, "edit", 4, None, None, None, dt.datetime(2025, 6, 26, 8), dt.datetime(2025, 6, 26, 10), 15, None, at(3)),
        (4, "all_employee", None, 1, dt.date(2025, 6, 1), dt.date(2025, 6, 30), None, None, None, None, at(4)),
        (5, "single", 2, None, None, None, None, None, None, None, at(5)),
    ], labour.REVIEW_ACTION_SCHEMA)
    rows = {r.id: r for r in labour.review_timesheets(t, acts).collect()}
    assert rows[1].approved and rows[1].notes == "moved" and rows[1].clock_in == dt.datetime(2025, 6, 23, 8)
    assert rows[2].approved and rows[3].approved
    assert rows[4].approved is False and rows[4].break_mins == 15


def _review_by_loop(shifts, actions):
    """Apply the reviews one at a time to plain dictionaries."""
    shifts = {r.id: r.asDict() for r in shifts}
    for a in sorted(actions, key=lambda a: (a.created is None, a.created or dt.datetime.min, a.id)):
        one = shifts.get(a.timesheet_id)
        if a.mode == "edit" and one:
            one.update(clock_in=a.clock_in, clock_out=a.clock_out, break_mins=a.break_mins or 0, notes=a.notes or "", approved=False)
        elif a.mode == "single" and one:
            one["approved"] = True
        elif a.mode in ("all_period", "all_employee") and a.start_date and a.end_date:
            for s in shifts.values():
                if (s["clock_out"] and s["clock_in"] and a.start_date <= s["clock_in"].date() <= a.end_date
                        and (a.mode == "all_period" or s["employee_id"] == a.employee_id)):
                    s["approved"] = True
    return shifts


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reviews_of_the_inbox_equal_a_loop(spark, request, folder):
    data = request.getfixturevalue(folder)
    shifts, actions = load_tables(spark, data).timesheets.collect(), read_records(spark, data, "inbox", "timesheet_actions").collect()
    assert {r.id: r.asDict() for r in people.review_timesheets(spark, data).collect()} == _review_by_loop(shifts, actions)


def test_many_overlapping_reviews_equal_a_loop(spark):
    # Made-up reviews at random: few shifts, so that edits and approvals of all kinds follow each other.
    pick = random.Random(5)
    day = lambda: dt.date(2025, 6, pick.randint(1, 9))
    hours = lambda d: (dt.datetime(d.year, d.month, d.day, 8), pick.choice([None, dt.datetime(d.year, d.month, d.day, 12)]))
    t = tables(spark, timesheets=[dict(id=i, employee_id=i % 3, approved=pick.choice([True, False, None]), **dict(zip(
        ("clock_in", "clock_out"), (h and h.isoformat() for h in hours(day()))))) for i in range(40)])
    acts = []
    for i in range(120):
        mode = pick.choice(["single", "edit", "edit", "all_employee", "all_period"])
        start, end = hours(day()) if mode == "edit" else (None, None)
        acts.append((i, mode, pick.randint(0, 45), pick.randint(0, 3), day(), day(), start, end, pick.choice([None, 5]), None,
                     pick.choice([None, dt.datetime(2025, 7, pick.randint(1, 20))])))
    acts = spark.createDataFrame(acts, labour.REVIEW_ACTION_SCHEMA)
    got = {r.id: r.asDict() for r in labour.review_timesheets(t, acts).collect()}
    assert got == _review_by_loop(t.timesheets.collect(), acts.collect())
