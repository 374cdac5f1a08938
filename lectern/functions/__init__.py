"""Column expressions shared by the warehouse models."""

from lectern.functions.keys import NULL_KEY_TOKEN, packed_key, surrogate_key, unpacked_key
from lectern.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    calendar_key,
    day_of_week_sunday0,
    days_between,
    epoch_micros,
    minute_boundaries,
    month_start,
    wall_clock,
)
from lectern.functions.numeric import exact_money_sum, ratio, round2

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "NULL_KEY_TOKEN",
    "calendar_key",
    "day_of_week_sunday0",
    "days_between",
    "epoch_micros",
    "exact_money_sum",
    "minute_boundaries",
    "month_start",
    "packed_key",
    "ratio",
    "round2",
    "surrogate_key",
    "unpacked_key",
    "wall_clock",
]
