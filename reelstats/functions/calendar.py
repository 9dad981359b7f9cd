"""Calendar features of Unix-second timestamps, computed in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a Unix-second timestamp (floor division, negatives allowed)."""
    ts = _col(ts)
    days = (ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def week_block(ts) -> Column:
    """Seven-day block of the year counted from 1 January, 1-53 (not the ISO week)."""
    return (F.floor((F.dayofyear(utc_date(ts)) - 1) / 7) + 1).cast("int")


def weekday(ts) -> Column:
    """Weekday in UTC, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(ts)).cast("int")


def hour_of_day(ts) -> Column:
    """UTC hour of the day, 0-23."""
    return F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_year(ts) -> Column:
    """UTC calendar year of the timestamp."""
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts) -> Column:
    """UTC calendar month of the timestamp, written 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")
