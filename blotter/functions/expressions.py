"""Column expressions shared by the incident jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage code
generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schema import NOT_CLEARED_CODE, STATUS_REASONS, UNKNOWN_REASON


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cleared(status: str | Column = "clearance_status") -> Column:
    """True when a status is present and is not exactly the not-cleared code.

    Stray codes (``9``, ``c``, `` C``) therefore count as cleared, while NULL does not.
    """
    return F.coalesce(col(status), F.lit(NOT_CLEARED_CODE)) != F.lit(NOT_CLEARED_CODE)


def clearance_reason(status: str | Column = "clearance_status") -> Column:
    """Decode a status code into its reason; anything unrecognised, NULL included, is unknown."""
    s = col(status)
    expr = None
    for code, reason in STATUS_REASONS.items():
        expr = F.when(s == code, F.lit(reason)) if expr is None else expr.when(s == code, F.lit(reason))
    return expr.otherwise(F.lit(UNKNOWN_REASON))


def percent(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``100 * n / d`` rounded half away from zero to ``scale`` decimals, as a double.

    Computed exactly in integer arithmetic: with ``u = 10 ** (scale + 2)`` the rounded value
    in units of ``10 ** -scale`` is ``floor((2 * u * |n| + d) / (2 * d))``. NULL when ``d``
    is 0 or NULL. ``n`` and ``d`` must be whole numbers (counts), ``d`` positive.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    steps = floor_div(F.abs(n) * (2 * 10 ** (scale + 2)) + d, d * 2)
    return F.when(d != 0, (F.signum(n) * steps / F.lit(10**scale)).cast("double"))


def rounded_ratio(total: str | Column, count: str | Column, scale: int) -> Column:
    """``total / count`` of whole numbers rounded half away from zero, computed exactly."""
    t = col(total).cast("long")
    c = col(count).cast("long")
    steps = floor_div(F.abs(t) * (2 * 10**scale) + c, c * 2)
    return F.when(c != 0, (F.signum(t) * steps / F.lit(10**scale)).cast("double"))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a non-negative whole number by a positive one; NULL for zero."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def round_half_away(value: str | Column, scale: int) -> Column:
    """Round a double half away from zero (Spark's ``round`` does exactly that)."""
    return F.round(col(value), scale)


def mean_of(value: str | Column) -> Column:
    """Mean of whole numbers as ``sum / count``: exact sum, one correctly rounded division."""
    v = col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` comes first)."""
    return F.datediff(col(end), col(start))


def month_start(day: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(day), "month")


def weekday_number(day: str | Column) -> Column:
    """Day of the week with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(col(day)) - 1


def weekday_label(day: str | Column) -> Column:
    """Upper-case English day name right-padded to nine characters (``'SUNDAY   '``)."""
    return F.rpad(F.upper(F.date_format(col(day), "EEEE")), 9, " ")


def integer_text_length(value: str | Column) -> Column:
    """Characters of a whole number written as a plain decimal integer (78701 has 5)."""
    return F.length(col(value).cast("long").cast("string"))


def date_from_day_number(days: str | Column) -> Column:
    """Date from a count of days since 1970-01-01."""
    return F.date_from_unix_date(col(days).cast("int"))


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(col(day))
