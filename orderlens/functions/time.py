"""Time arithmetic on zone-free timestamps and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import col_of


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    Subtracting ``timestamp_ntz`` values gives a day-time interval that does not
    depend on the session time zone, unlike ``timestampdiff``.
    """
    return (col_of(end) - col_of(start)).cast("long")


def whole_minutes(seconds: Column) -> Column:
    """floor(seconds / 60) as bigint, also for negative values."""
    return F.floor(seconds / F.lit(60)).cast("long")


def minute_field(seconds: Column) -> Column:
    """The minutes part (0 to 59) of an elapsed time, negated for a negative time.

    A 75-minute wait has minute field 15; minus 75 minutes gives -15.
    """
    field = F.floor(F.abs(seconds) / F.lit(60)).cast("long") % 60
    return F.when(seconds < 0, -field).otherwise(field)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, 'Sunday' to 'Saturday', without padding."""
    return F.date_format(col_of(ts), "EEEE")


def weekday_number(ts: Column | str) -> Column:
    """Weekday number with Sunday = 0."""
    return (F.dayofweek(col_of(ts)) - 1).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(col_of(ts)).cast("long")


def monday_week_label(d: Column | str, label_offset: int = 4) -> Column:
    """The Monday on or before ``d`` plus ``label_offset`` days (4 labels a week by its Friday)."""
    return F.date_add(F.trunc(col_of(d), "week"), label_offset)


def anchored_week_start(d: Column | str, anchor: dt.date = dt.date(2021, 1, 1)) -> Column:
    """Latest date on or before ``d`` that is a whole number of weeks from ``anchor``."""
    d = F.to_date(col_of(d))
    return F.date_sub(d, F.pmod(F.datediff(d, F.lit(anchor)), F.lit(7)))


def hour_start(ts: Column | str) -> Column:
    """The full hour at or before a zone-free timestamp, also where the session's time zone skips that hour."""
    ts = col_of(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")
