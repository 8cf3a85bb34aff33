"""Date expressions: completion time, reporting month and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting months are written as four-digit year, dash, two-digit month.
PERIOD_FORMAT = "yyyy-MM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completion_days(completed, created) -> Column:
    """Whole days from creation to completion; NULL if either is NULL.

    Negative values (completion recorded before creation) are kept.
    """
    return F.datediff(_col(completed), _col(created))


def report_period(created) -> Column:
    """The reporting month of an order: its creation date as 'yyyy-MM'."""
    return F.date_format(_col(created), PERIOD_FORMAT)


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def age_in_years(birthday, as_of) -> Column:
    """Completed years from ``birthday`` to ``as_of``.

    A year is complete on the same month and day; a 29 February birthday
    completes its year on 1 March when the year has no 29 February. A
    birthday after ``as_of`` counts whole years backwards (truncation toward
    zero). NULL birthdays give NULL.
    """
    b = _col(birthday)
    a = _date_lit(as_of)
    return F.timestamp_diff("YEAR", b.cast("timestamp"), a.cast("timestamp")).cast("int")


def months_between_periods(start_period, end_period) -> Column:
    """Whole calendar months from one 'yyyy-MM' period to another."""
    return (_month_number(_col(end_period)) - _month_number(_col(start_period))).cast("int")


def _month_number(period: Column) -> Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def month_start(day: dt.date, months: int = 0) -> dt.date:
    """The first day of the month ``months`` after (or before) that of ``day``."""
    number = day.year * 12 + day.month - 1 + months
    return dt.date(number // 12, number % 12 + 1, 1)


def timestamp_literal(value) -> Column:
    """A wall-clock timestamp (``timestamp_ntz``) literal.

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
