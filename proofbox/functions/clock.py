"""The reporting instant (``as_of``) that replaces the wall clock, and UTC calendar helpers.

All day and month boundaries are UTC. Bounds are computed once on the driver as literals so that
filters on raw timestamp columns reach the Parquet scan; the per-row day of a timestamp is
computed from epoch microseconds so that it does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_MICROS_PER_DAY = 86_400_000_000


def instant(value: str | dt.datetime) -> dt.datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` (UTC) or take an aware or naive (UTC) datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def day(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class Clock:
    as_of: dt.datetime

    @classmethod
    def at(cls, value: str | dt.datetime) -> "Clock":
        return cls(instant(value))

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def month_start(self) -> dt.date:
        return self.today.replace(day=1)

    def midnight(self, days_back: int = 0) -> dt.datetime:
        """Midnight UTC of ``today - days_back`` as an instant."""
        d = self.today - dt.timedelta(days=days_back)
        return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def midnight_of(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(c: str | Column) -> Column:
    return F.trunc(utc_date(c), "month")


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(instant(value))
