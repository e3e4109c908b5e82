"""Calendar and sequence keys used for grouping and ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week holding the value's date, as a ``DATE``.

    Ordering by this key is chronological, unlike a year-and-week-number text
    key, and days around New Year land in the right week.
    """
    return F.trunc(F.to_date(_col(c)), "week")


def iso_week(c: Column | str) -> Column:
    """ISO week number, 1-53."""
    return F.weekofyear(_col(c))


def period_of(c: Column | str, size: int = 10) -> Column:
    """Bucket a 1-based position into periods: 1-10 -> 1, 11-20 -> 2, ..."""
    return F.ceil(_col(c) / F.lit(size)).cast("bigint")


def hour_window(c: Column | str) -> Column:
    """Start of the tumbling one-hour window holding a timestamp."""
    return F.date_trunc("hour", _col(c))


def wall_seconds(c: Column | str) -> Column:
    """Seconds from 1970 to a ``TIMESTAMP_NTZ`` by the clock on the wall; no time zone shifts it."""
    t = _col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
