"""Arithmetic on zone-less clock times.

``date_trunc``, ``timestampdiff`` and ``unix_millis`` pass through the session's time zone and so
move times that fall into a daylight-saving gap. Time windows and interval arithmetic do not, and
everything here is built from them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, window

from kerbside.functions.general import integer_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
HOURS_PER_WEEK = 168

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """A zone-less literal. Aware times are refused because the tables hold plain clock times."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def period_start(
    time: Column | str, length: timedelta, every: timedelta | None = None
) -> Column:
    """The start of the period of ``length`` that holds ``time``.

    This is a time window, so selecting it drops the rows without a time. With ``every``, periods
    start that often and overlap, and a row is repeated for each one that holds it.
    """
    durations = (
        f"{span // MICROSECOND} microseconds" for span in (length, every or length)
    )
    return window(time, *durations)["start"]


def periods_since_epoch(time: Column, length: timedelta) -> Column:
    """The whole periods from 1970 to ``time``, rounded down, reading the clock time as UTC."""
    # Counting from the start of the calendar keeps the dividend positive, so division is a floor.
    return (
        integer_divide(time - timestamp_ntz_literal(datetime.min), length)
        - (EPOCH - datetime.min) // length
    )


def epoch_millis(time: Column) -> Column:
    """Whole milliseconds since 1970, reading the clock time as UTC."""
    return periods_since_epoch(time, MILLISECOND)


def add_periods(start: datetime, count: Column, length: timedelta) -> Column:
    """The clock time ``count`` periods of ``length`` after ``start``."""
    return timestamp_ntz_literal(start) + lit(length) * count


def from_epoch_millis(millis: Column) -> Column:
    """The UTC clock time of a count of milliseconds since 1970."""
    return add_periods(EPOCH, millis, MILLISECOND)


def datetime_to_millis(time: datetime) -> int:
    """:func:`epoch_millis` for a Python value."""
    return (time - EPOCH) // MILLISECOND
