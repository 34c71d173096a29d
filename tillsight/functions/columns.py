"""Built-in column expressions for dates, rounding and report text.

All of these stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, not calendar-day differences."""
    return F.timestamp_diff("DAY", start, end)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places with halves away from zero."""
    return F.round(c, digits)


def clip_at_zero(c: Column) -> Column:
    """Clip below at 0 while keeping nulls null (``greatest`` would turn null into 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def month_label(d: Column) -> Column:
    """English month name and year, such as 'Dec 2011'."""
    return F.date_format(d, "MMM yyyy")


def money_label(amount: Column, symbol: str = "£") -> Column:
    """Whole pounds, halves away from zero, with thousands separators: '£1,038,430'."""
    return F.when(amount.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit(symbol), F.format_number(F.round(amount, 0), 0)))


def short_label(text: Column, width: int = 30) -> Column:
    """Text of at most ``width`` code points, else its first ``width`` followed by '...'."""
    return F.when(F.char_length(text) <= width, text).otherwise(
        F.concat(F.substring(text, 1, width), F.lit("...")))
