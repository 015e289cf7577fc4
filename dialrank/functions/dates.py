"""Date arithmetic for weeks that start on Sunday, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialrank.config import NEW_HIRE_DAYS
from dialrank.functions import ColumnOrName, as_column


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before ``day``. (``date_trunc("week")`` would return a Monday.)"""
    return F.date_sub(F.next_day(day, "Sunday"), 7)


def sunday_on_or_after(day: ColumnOrName) -> Column:
    """Return the first Sunday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def is_sunday(day: ColumnOrName) -> Column:
    """Return whether ``day`` is a Sunday."""
    return F.dayofweek(day) == 1


def period_start(day: ColumnOrName, anchor: date, days: int) -> Column:
    """Return the start of the ``days``-day period containing ``day``, aligned to ``anchor``."""
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit(anchor)), F.lit(days)))


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than ``month_label``."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def to_timestamp_ntz(value: date) -> Column:
    """Convert a ``date`` (at midnight) or a ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def within_days(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp's date is between ``start_date`` and ``end_date``, inclusive.

    The raw column is compared with literals to allow predicate pushdown.
    """
    timestamp = as_column(timestamp)
    return (timestamp >= to_timestamp_ntz(start_date)) & (
        timestamp < to_timestamp_ntz(end_date + timedelta(days=1))
    )


def months_crossed(start: ColumnOrName, day: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``day``; negative if ``start`` is later."""
    return (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)


def weeks_crossed(start: ColumnOrName, day: ColumnOrName) -> Column:
    """Count Sunday week boundaries from ``start`` to ``day``; negative if ``start`` is later."""
    return (F.datediff(week_start(day), week_start(start)) / 7).cast("int")


def is_new_hire(
    start: ColumnOrName, day: ColumnOrName, days: int = NEW_HIRE_DAYS
) -> Column:
    """Return 1 if ``day`` is at most ``days`` days after ``start``, otherwise 0.

    Dates before ``start`` also return 1. A null ``start`` returns 0.
    """
    return F.when(F.datediff(day, start) <= days, 1).otherwise(0)
