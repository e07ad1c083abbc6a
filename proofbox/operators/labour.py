"""Timesheets, payroll, presence and labour cost.

Two hour rules coexist on purpose. Payroll and timesheet history floor each shift at zero on
whole seconds (a shift shorter than its break pays nothing). The month-to-date labour cost in
the profit report does not floor and keeps fractions of a second. Hours are summed exactly (in
seconds or microseconds) and only then divided and rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.functions.clock import Clock, day, midnight_of, utc_date
from proofbox.functions.columns import money
from proofbox.functions.ranking import global_rank
from proofbox.sources.tables import Tables

HISTORY_DEPTH = 50
_SECONDS_PER_HOUR = 3600
_MICROS_PER_HOUR = 3_600_000_000


def floored_shift_seconds() -> Column:
    """Worked seconds of a closed shift: whole seconds minus break, floored at 0; NULL if open."""
    secs = (F.unix_seconds("clock_out") - F.unix_seconds("clock_in")
            - F.coalesce(F.col("break_mins"), F.lit(0)).cast("long") * 60)
    return F.when(F.col("clock_out").isNotNull(), F.greatest(F.lit(0).cast("long"), secs))


def _hours2(seconds: Column) -> Column:
    return money(seconds.cast("decimal(20,0)") / F.lit(_SECONDS_PER_HOUR))


def timesheet_history(t: Tables, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Each employee's newest ``depth`` shifts with hours, and totals over those shifts.

    ``row_number() <= depth`` per employee is planned with a group limit that trims each
    partition before the shuffle, so a busy employee ships at most ``depth`` rows per partition.
    """
    emp = t.employees.select(F.col("id").alias("employee_id"), "hourly_rate")
    ts = t.timesheets.join(emp.select("employee_id"), "employee_id", "left_semi")
    w = Window.partitionBy("employee_id").orderBy(F.col("clock_in").desc(), F.col("id").desc())
    top = (ts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= depth)
           .withColumn("secs", floored_shift_seconds()))
    totals = top.groupBy("employee_id").agg(F.sum(F.coalesce("secs", F.lit(0))).alias("tot"))
    total_hours = _hours2(F.col("tot"))
    return (top.join(totals, "employee_id").join(emp, "employee_id")
            .select(F.col("id").alias("timesheet_id"), "employee_id",
                    F.col("rank").cast("int").alias("rank"), "clock_in", "clock_out",
                    (F.col("secs") / F.lit(float(_SECONDS_PER_HOUR))).alias("hours"),
                    total_hours.alias("total_hours"),
                    money(total_hours * F.coalesce("hourly_rate", F.lit(0))).alias("gross_pay")))


def payroll_period(period: str, end: str | dt.date, start: str | dt.date | None = None
                   ) -> tuple[dt.date, dt.date]:
    """Inclusive ``[start, end]`` of a pay period ending on (or containing) ``end``."""
    end = day(end)
    if period == "week":
        first = end - dt.timedelta(days=end.weekday())
        return first, first + dt.timedelta(days=6)
    if period == "biweekly":
        return end - dt.timedelta(days=13), end
    if period == "month":
        first = end.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return first, nxt - dt.timedelta(days=1)
    if period == "custom":
        if start is None:
            raise ValueError("a custom period needs a start date")
        return day(start), end
    raise ValueError(f"unknown pay period {period!r}")


def payroll(t: Tables, period: str = "week", end: str | dt.date = "2025-06-29",
            start: str | dt.date | None = None) -> DataFrame:
    """Hours, gross pay, shift and open counts and approval per active employee for a period.

    A shift belongs wholly to the UTC date of its clock-in; each shift's hours are rounded to
    two places before summing; open shifts count as zero hours; unapproved shifts are paid.
    """
    first, last = payroll_period(period, end, start)
    shifts = t.timesheets.filter(
        (F.col("clock_in") >= F.lit(midnight_of(first)))
        & (F.col("clock_in") < F.lit(midnight_of(last + dt.timedelta(days=1)))))
    per = (shifts.withColumn("h", F.coalesce(_hours2(floored_shift_seconds()),
                                             F.lit(0).cast("decimal(18,2)")))
           .groupBy("employee_id").agg(
               F.sum("h").alias("hours"),
               F.count(F.lit(1)).alias("shift_count"),
               F.count_if(F.col("clock_out").isNull()).alias("open_count"),
               F.bool_and(F.coalesce(F.col("approved"), F.lit(False))).alias("all_ok")))
    emp = t.employees.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("employee_id"), "name", "hourly_rate")
    hours = F.coalesce(F.col("hours"), F.lit(0)).cast("decimal(18,2)")
    out = emp.join(per, "employee_id", "left").select(
        "employee_id", "name", "hourly_rate", hours.alias("hours"),
        money(hours * F.coalesce("hourly_rate", F.lit(0))).alias("gross"),
        F.coalesce("shift_count", F.lit(0)).cast("bigint").alias("shift_count"),
        F.coalesce("open_count", F.lit(0)).cast("bigint").alias("open_count"),
        ((F.coalesce(F.col("shift_count"), F.lit(0)) > 0)
         & F.coalesce(F.col("all_ok"), F.lit(False))).alias("all_approved"))
    return global_rank(out, [F.col("hours").desc(), F.col("name").asc_nulls_last(),
                             F.col("employee_id").asc()]).select(
        "rank", "employee_id", "name", "hourly_rate", "hours", "gross", "shift_count",
        "open_count", "all_approved")


def labour_cost(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Month-to-date hours and cost per active employee; short shifts count negative."""
    clock = Clock.at(as_of)
    shifts = t.timesheets.filter((F.col("clock_in") >= F.lit(midnight_of(clock.month_start)))
                                 & F.col("clock_out").isNotNull())
    micros = (F.unix_micros("clock_out") - F.unix_micros("clock_in")
              - F.coalesce(F.col("break_mins"), F.lit(0)).cast("long") * 60_000_000)
    per = shifts.groupBy("employee_id").agg(F.sum(micros).alias("us"))
    emp = t.employees.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("employee_id"), "name", "hourly_rate")
    hours = F.coalesce(money(F.col("us").cast("decimal(38,0)") / F.lit(_MICROS_PER_HOUR)),
                       F.lit(0).cast("decimal(18,2)"))
    out = emp.join(per, "employee_id", "left").select(
        "employee_id", "name", hours.alias("hours"), "hourly_rate")
    out = out.withColumn("cost", money(F.col("hours") * F.coalesce("hourly_rate", F.lit(0))))
    return global_rank(out, [F.col("hours").desc(), F.col("name").asc_nulls_last(),
                             F.col("employee_id").asc()]).select(
        "rank", "employee_id", "name", "hours", "cost")


def staff_presence(t: Tables) -> DataFrame:
    """Who is clocked in ('in'), active staff who are out ('out'), and the active roster."""
    emp = t.employees.select(F.col("id").alias("employee_id"), "name", "active")
    open_shifts = (t.timesheets.filter(F.col("clock_out").isNull())
                   .select(F.col("id").alias("timesheet_id"), "employee_id",
                           F.col("clock_in").alias("clocked_in_at"))
                   .join(emp.select("employee_id", "name"), "employee_id"))
    cols = ["list", "employee_id", "name", "timesheet_id", "clocked_in_at"]
    ins = open_shifts.withColumn("list", F.lit("in")).select(*cols)
    active = emp.filter(F.col("active") == F.lit(True)).select("employee_id", "name")
    outs = (active.join(open_shifts.select("employee_id"), "employee_id", "left_anti")
            .select(F.lit("out").alias("list"), "employee_id", "name",
                    F.lit(None).cast("bigint").alias("timesheet_id"),
                    F.lit(None).cast("timestamp").alias("clocked_in_at")))
    latest = open_shifts.groupBy("employee_id").agg(
        F.max_by(F.struct("timesheet_id", "clocked_in_at"),
                 F.struct("clocked_in_at", "timesheet_id")).alias("s"))
    roster = (active.join(latest, "employee_id", "left")
              .select(F.lit("roster").alias("list"), "employee_id", "name",
                      F.col("s.timesheet_id").alias("timesheet_id"),
                      F.col("s.clocked_in_at").alias("clocked_in_at")))
    return ins.unionByName(outs).unionByName(roster)


# ---------------------------------------------------------------------------------------------
# Punch pairing
# ---------------------------------------------------------------------------------------------

CLOCK_IN, CLOCK_OUT = "clock_in", "clock_out"


def punches(t: Tables) -> DataFrame:
    """Distinct clock punches with an employee, from the activity log."""
    return (t.activity_logs
            .filter(F.col("action_type").isin(CLOCK_IN, CLOCK_OUT) & F.col("employee_id").isNotNull())
            .dropDuplicates(["id"])
            .select(F.col("id").alias("event_id"), "employee_id", "action_type", "created_at",
                    "latitude", "longitude", F.col("location_accuracy").alias("accuracy")))


_NO_DAY = dt.date(9999, 12, 31)


def _by_time() -> list[Column]:
    return [F.col("created_at").asc_nulls_last(), F.col("event_id").asc()]


def _with_day(p: DataFrame) -> DataFrame:
    """Punches with their UTC day; punches without a time share one last day."""
    return p.withColumn("day", F.coalesce(utc_date("created_at"), F.lit(_NO_DAY)))


def _time_key() -> Column:
    """A sortable struct matching ``_by_time`` inside one day."""
    return F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("t"),
                    F.col("event_id").alias("e"))


def judged_punches(p: DataFrame) -> DataFrame:
    """Mark each punch accepted or rejected.

    Starting from 'out', a punch is accepted exactly when its action differs from the previous
    accepted one. Inside a run of equal actions only the first can be accepted, and it is
    accepted exactly when it differs from the punch before it, so the previous punch decides.

    The previous punch is found in two levels, so one busy employee (a shared kiosk account) is
    not one task: a ``lag`` inside each (employee, UTC day) chunk, and for a chunk's first punch
    the last punch of the employee's previous chunk, taken from a table of one row per chunk.
    """
    p = _with_day(p)
    w = Window.partitionBy("employee_id", "day").orderBy(*_by_time())
    chunks = p.groupBy("employee_id", "day").agg(
        F.max_by("action_type", _time_key()).alias("_last"))
    chunks = chunks.select("employee_id", "day", F.lag("_last").over(
        Window.partitionBy("employee_id").orderBy("day")).alias("_before"))
    prev = F.coalesce(F.lag("action_type").over(w), F.col("_before"), F.lit(CLOCK_OUT))
    return (p.join(chunks, ["employee_id", "day"]).withColumn("accepted", F.col("action_type") != prev)
            .drop("_before", "day"))


def pair_punches(t: Tables) -> DataFrame:
    """Shifts from accepted punches: each accepted in, closed by the next accepted out.

    The next accepted punch is a ``lead`` inside the (employee, day) chunk, or, for a chunk's last
    accepted punch, the first accepted punch of the employee's next chunk that has one (a table
    of one row per chunk), so overnight shifts close across days without a whole-history window.
    """
    acc = _with_day(judged_punches(punches(t)).filter("accepted"))
    punch = F.struct("event_id", "created_at", "latitude", "longitude", "accuracy")
    w = Window.partitionBy("employee_id", "day").orderBy(*_by_time())
    firsts = acc.groupBy("employee_id", "day").agg(F.min_by(punch, _time_key()).alias("_first"))
    firsts = firsts.select("employee_id", "day", F.lead("_first").over(
        Window.partitionBy("employee_id").orderBy("day")).alias("_next_chunk"))
    paired = (acc.join(firsts, ["employee_id", "day"])
              .withColumn("_next", F.coalesce(F.lead(punch).over(w), F.col("_next_chunk"))))
    use_out = F.col("_next.latitude").isNotNull()
    return paired.filter(F.col("action_type") == CLOCK_IN).select(
        F.col("event_id").alias("in_event_id"), "employee_id", F.col("created_at").alias("clock_in"),
        F.col("_next.event_id").alias("out_event_id"), F.col("_next.created_at").alias("clock_out"),
        F.when(use_out, F.col("_next.latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(use_out, F.col("_next.longitude")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(use_out, F.col("_next.accuracy")).otherwise(F.col("accuracy")).alias("accuracy"))


def rejected_punches(t: Tables) -> DataFrame:
    """Rejected punches with the reason: an in during a shift, or an out without one."""
    rej = judged_punches(punches(t)).filter(~F.col("accepted"))
    return rej.select("event_id", "employee_id", "action_type", "created_at",
                      F.when(F.col("action_type") == CLOCK_IN, "in_during_shift")
                      .otherwise("out_without_shift").alias("reason"))


# ---------------------------------------------------------------------------------------------
# Timesheet review
# ---------------------------------------------------------------------------------------------

APPROVE_SHIFT, APPROVE_EMPLOYEE, APPROVE_PERIOD, CORRECT = "single", "all_employee", "all_period", "edit"
REVIEW_ACTION_SCHEMA = (
    "id long, mode string, timesheet_id long, employee_id long, start_date date, end_date date, "
    "clock_in timestamp, clock_out timestamp, break_mins int, notes string, created timestamp")


def review_timesheets(t: Tables, actions: DataFrame) -> DataFrame:
    """The timesheets after a log of reviews, taken by ``created`` (those without one last) and id.

    ``single`` approves one shift by id (open or not). ``all_employee`` and ``all_period`` approve
    the closed shifts clocked in on a day from ``start_date`` to ``end_date``, of one employee or of
    everyone, judged on the shift as it stands at that point of the log. An ``edit`` replaces
    clock-in, clock-out, break and notes and clears the approval.

    As an edit clears the approval, only a shift's last edit and the approvals after it matter. So
    each kind of approval is first reduced to the latest one for a shift, an employee's day or a day,
    and every shift then meets at most one row of each.
    """
    actions = actions.withColumn("at", F.struct(F.col("created").isNull().alias("undated"), "created", "id"))
    fixes = actions.filter(F.col("mode") == CORRECT).groupBy(F.col("timesheet_id").alias("id")).agg(
        F.max("at").alias("_fixed_at"), F.max_by(F.struct(
            "clock_in", "clock_out", F.coalesce("break_mins", F.lit(0)).alias("break_mins"),
            F.coalesce("notes", F.lit("")).alias("notes")), "at").alias("_fix"))
    edited = F.col("_fixed_at").isNotNull()
    ts = t.timesheets.join(fixes, "id", "left")
    for c in ("clock_in", "clock_out", "break_mins", "notes"):
        ts = ts.withColumn(c, F.when(edited, F.col(f"_fix.{c}")).otherwise(F.col(c)))

    days = actions.filter(F.col("mode").isin(APPROVE_EMPLOYEE, APPROVE_PERIOD) & (F.col("start_date") <= F.col("end_date"))) \
        .select("mode", "employee_id", "at", F.explode(F.sequence("start_date", "end_date")).alias("_day"))
    by_shift = actions.filter(F.col("mode") == APPROVE_SHIFT).groupBy(F.col("timesheet_id").alias("id")).agg(
        F.max("at").alias("_by_shift"))
    by_employee = days.filter(F.col("mode") == APPROVE_EMPLOYEE).groupBy("employee_id", "_day").agg(
        F.max("at").alias("_by_employee"))
    by_day = days.filter(F.col("mode") == APPROVE_PERIOD).groupBy("_day").agg(F.max("at").alias("_by_day"))
    closed_on = F.when(F.col("clock_out").isNotNull(), utc_date("clock_in"))
    ts = (ts.withColumn("_day", closed_on).join(by_shift, "id", "left")
          .join(by_employee, ["employee_id", "_day"], "left").join(by_day, "_day", "left"))
    approval = F.greatest("_by_shift", "_by_employee", "_by_day")
    approved = (F.when(approval.isNotNull() & (~edited | (approval > F.col("_fixed_at"))), F.lit(True))
                .when(edited, F.lit(False)).otherwise(F.col("approved")))
    return ts.withColumn("approved", approved).select(*t.timesheets.columns)
