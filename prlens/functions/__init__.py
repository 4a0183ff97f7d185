"""Column expressions shared by the operators."""

from prlens.functions.exprs import (
    WEEKDAY_NAMES,
    centi,
    cycle_time_hours,
    day_name,
    dow_index,
    hours,
    month_label,
    round2,
    utc_date,
)

__all__ = [
    "WEEKDAY_NAMES",
    "centi",
    "cycle_time_hours",
    "day_name",
    "dow_index",
    "hours",
    "month_label",
    "round2",
    "utc_date",
]
