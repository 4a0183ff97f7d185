"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar attributes are derived from the UTC day number of
an instant, which makes them independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first; index 0 is Sunday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round a double to hundredths, half away from zero.

    ``round(x * 100) / 100`` rounds the scaled value to a whole number, which
    agrees with SQL engines that round the binary double directly; rounding
    to two places in one step can differ for values such as 522 s in hours.
    """
    return F.round(_col(x) * 100.0, 0) / 100.0


def cycle_time_hours(created_at: Column | str, merged_at: Column | str) -> Column:
    """Hours from creation to merge, in hundredths; NULL unless both are set.

    Whole elapsed seconds are the difference of the epoch seconds, so a
    duration counts second boundaries, not sub-second remainders. Negative
    durations (merged before created) are kept.
    """
    seconds = F.unix_seconds(_col(merged_at)) - F.unix_seconds(_col(created_at))
    return round2(seconds / 3600.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    day = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(day)


def day_name(ts: Column | str) -> Column:
    """Full English weekday name of an instant in UTC, e.g. ``Sunday``."""
    return F.date_format(utc_date(ts), "EEEE")


def dow_index(ts: Column | str) -> Column:
    """Weekday index of an instant in UTC, 0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(utc_date(ts)) - 1).cast("long")


def month_label(ts: Column | str) -> Column:
    """UTC calendar month of an instant as ``YYYY-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def centi(col: Column | str = "cycle_time_hours") -> Column:
    """Cycle time in whole hundredths of an hour, as an exact integer.

    Aggregating integers keeps exact quantiles and means free of binary noise
    until the final conversion back to hours.
    """
    return F.round(_col(col) * 100.0, 0).cast("long")


def hours(centi_value: Column) -> Column:
    """Turn an aggregate of hundredths back into hours rounded to hundredths.

    The inner rounding removes binary noise of the aggregate, so a value that
    is exactly a half-hundredth rounds away from zero.
    """
    return F.round(F.round(centi_value, 4), 0) / 100.0


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole)) * 100.0
