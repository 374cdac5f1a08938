"""Date and time expressions that do not depend on the session time zone.

Feed timestamps carry no zone (``timestamp_ntz``); all arithmetic here works on
that wall-clock value directly.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse calendar covers these days inclusive.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

_EPOCH = dt.datetime(1970, 1, 1)
_MICROS_PER_MINUTE = 60_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: dt.datetime | dt.date | str) -> Column:
    """A zoneless timestamp literal with exactly this reading. It is built from text,
    because Spark shifts a Python datetime by the time zone of the driver's machine."""
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp (bigint)."""
    return F.timestamp_diff(
        "MICROSECOND", wall_clock(_EPOCH), _c(ts).cast("timestamp_ntz")
    )


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))) / F.lit(d)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Signed count of minute boundaries crossed from start to end (bigint).

    10:00:59 to 10:01:01 crosses one boundary; equal times give 0; an end before
    the start gives a negative count; NULL if either side is NULL.
    """
    s = _floor_div(epoch_micros(start), _MICROS_PER_MINUTE)
    e = _floor_div(epoch_micros(end), _MICROS_PER_MINUTE)
    return (e - s).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start's date to end's date (bigint, signed)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")


def day_of_week_sunday0(d: Column | str) -> Column:
    """Weekday number with Sunday 0 and Saturday 6 (bigint)."""
    return (F.dayofweek(_c(d)) - F.lit(1)).cast("bigint")


def calendar_key(ts: Column | str) -> Column:
    """Midnight of the value's date as ``timestamp_ntz`` when the date lies in the
    warehouse calendar, else NULL. Equal to the calendar's ``date_key``."""
    d = F.to_date(_c(ts))
    inside = d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    return F.when(inside, d.cast("timestamp_ntz"))
