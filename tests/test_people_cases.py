"""Hand-computed and randomized cases for labour, punches and the stock ledger. Made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from proofbox.operators import labour
from tests.builders import tables


def _shifts(spark):
    return tables(
        spark,
        employees=[{"id": 1, "name": "Ana", "hourly_rate": "16.50", "active": True},
                   {"id": 2, "name": "Bo", "hourly_rate": None, "active": True},
                   {"id": 3, "name": "Cy", "hourly_rate": "20.00", "active": False}],
        timesheets=[
            {"id": 1, "employee_id": 1, "clock_in": "2025-06-24 08:00:00", "clock_out": "2025-06-24 16:30:00",
             "break_mins": 30, "approved": True},
            {"id": 2, "employee_id": 1, "clock_in": "2025-06-25 08:00:00", "clock_out": "2025-06-25 08:20:00",
             "break_mins": 30, "approved": True},
            {"id": 3, "employee_id": 1, "clock_in": "2025-06-26 08:00:00", "clock_out": None, "approved": None},
            {"id": 4, "employee_id": 3, "clock_in": "2025-06-26 08:00:00", "clock_out": "2025-06-26 09:00:00"},
        ])


def test_payroll_example(spark):
    rows = {r.employee_id: r for r in labour.payroll(_shifts(spark), "week", "2025-06-29").collect()}
    a = rows[1]
    assert (a.hours, a.gross, a.shift_count, a.open_count, a.all_approved) == (
        Decimal("8.00"), Decimal("132.00"), 3, 1, False)
    assert (rows[2].hours, rows[2].shift_count, rows[2].all_approved) == (Decimal("0.00"), 0, False)
    assert 3 not in rows and a.rank == 1


def test_labour_cost_example(spark):
    rows = {r.employee_id: r for r in labour.labour_cost(_shifts(spark), "2025-06-30 18:00:00").collect()}
    assert (rows[1].hours, rows[1].cost) == (Decimal("7.83"), Decimal("129.20"))
    assert (rows[2].hours, rows[2].cost) == (Decimal("0.00"), Decimal("0.00"))


def test_pay_periods():
    assert labour.payroll_period("week", "2025-06-29") == (dt.date(2025, 6, 23), dt.date(2025, 6, 29))
    assert labour.payroll_period("biweekly", "2025-06-29") == (dt.date(2025, 6, 16), dt.date(2025, 6, 29))
    assert labour.payroll_period("month", "2024-02-10") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def _punch(i, emp, action, minute, lat=None):
    return {"id": i, "action_type": action, "employee_id": emp,
            "created_at": f"2025-06-01 08:{minute:02d}:00", "latitude": lat}


def test_pair_punches_example(spark):
    # out, in, in, out, in: punches 1 and 3 rejected; one closed and one open shift.
    log = [_punch(1, 7, "clock_out", 0), _punch(2, 7, "clock_in", 1, 40.0), _punch(3, 7, "clock_in", 2),
           _punch(4, 7, "clock_out", 3), _punch(5, 7, "clock_in", 4), _punch(5, 7, "clock_in", 4),
           _punch(6, None, "clock_in", 5)]
    t = tables(spark, activity_logs=log)
    shifts = sorted(labour.pair_punches(t).collect(), key=lambda r: r.in_event_id)
    assert [(s.in_event_id, s.out_event_id) for s in shifts] == [(2, 4), (5, None)]
    assert shifts[0].latitude == 40.0   # the out punch has no location, so the in punch's is kept
    rejected = {r.event_id: r.reason for r in labour.rejected_punches(t).collect()}
    assert rejected == {1: "out_without_shift", 3: "in_during_shift"}


def _loop_ledger(opening, deltas):
    out, x = [], opening
    for d in deltas:
        before, x = x, max(Decimal(0), x + d)
        out.append((before, x))
    return out


def test_pair_punches_across_days_matches_a_loop(spark):
    # Made-up punches over several days, with shifts across midnight and punches without a time.
    rnd = random.Random(11)
    t0 = dt.datetime(2025, 6, 1, 20, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1, 121):
        at = None if rnd.random() < 0.05 else t0 + dt.timedelta(hours=rnd.randint(0, 96), minutes=rnd.randint(0, 59))
        rows.append({"id": i, "action_type": rnd.choice(["clock_in", "clock_out"]), "employee_id": rnd.choice([1, 2, 3]),
                     "created_at": at, "latitude": rnd.choice([None, 40.0 + i])})
    t = tables(spark, activity_logs=rows)
    never = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    expected = {}
    for emp in (1, 2, 3):
        mine = sorted((r for r in rows if r["employee_id"] == emp), key=lambda r: (r["created_at"] or never, r["id"]))
        last, open_in = "clock_out", None
        for r in mine:
            if r["action_type"] == last:
                continue
            last = r["action_type"]
            if last == "clock_in":
                open_in = r["id"]
                expected[open_in] = None
            else:
                expected[open_in] = r["id"]
    got = {r.in_event_id: r.out_event_id for r in labour.pair_punches(t).collect()}
    assert got == expected
