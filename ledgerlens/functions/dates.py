"""Calendar arithmetic as Column expressions.

All functions are closed forms on built-in date functions, so they stay inside
whole-stage code generation and work on any dated table, not only on a date
spine. ``fy_start_month`` (``s``) is the first month of the fiscal year; the
fiscal year is named for the calendar year in which it ends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date_value(x) -> _dt.date:
    """Parse a date argument given as ``date`` or ISO text."""
    if isinstance(x, _dt.datetime):
        return x.date()
    if isinstance(x, _dt.date):
        return x
    return _dt.date.fromisoformat(str(x))


def valid_fy_start(s) -> int:
    """A fiscal start month outside 1-12 counts as January."""
    try:
        s = int(s)
    except (TypeError, ValueError):
        return 1
    return s if 1 <= s <= 12 else 1


def month_start(year: Column, month: Column) -> Column:
    """First day of ``year``/``month``; NULL when either is NULL or month is outside 1-12."""
    return F.when(year.isNotNull() & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def monday(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.trunc(d, "week")


def fiscal_year(d: Column, s: int = 7) -> Column:
    """Fiscal year number: calendar year + 1 from month ``s`` on when ``s`` > 1."""
    s = valid_fy_start(s)
    if s == 1:
        return F.year(d)
    return F.year(d) + F.when(F.month(d) >= s, 1).otherwise(0)


def fiscal_period(d: Column, s: int = 7) -> Column:
    """Fiscal period 1-12 counted from month ``s``."""
    s = valid_fy_start(s)
    return F.pmod(F.month(d) - F.lit(s), F.lit(12)) + 1


def fiscal_quarter(d: Column, s: int = 7) -> Column:
    return F.ceil(fiscal_period(d, s) / F.lit(3)).cast("int")


def fiscal_year_start(d: Column, s: int = 7) -> Column:
    """First day of the fiscal year that contains ``d``."""
    s = valid_fy_start(s)
    start_year = fiscal_year(d, s) - (1 if s > 1 else 0)
    return F.make_date(start_year, F.lit(s), F.lit(1))


def fiscal_week(d: Column, s: int = 7) -> Column:
    """Monday-based week of the fiscal year; week 1 holds the year's first day."""
    return (F.floor(F.datediff(monday(d), monday(fiscal_year_start(d, s))) / 7) + 1).cast("int")


def iso_year(d: Column) -> Column:
    """ISO 8601 year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(monday(d), 3))


def iso_quarter(d: Column) -> Column:
    """Week-based quarter: weeks 1-13, 14-26, 27-39, then 40 and later."""
    return F.least(F.lit(4), F.ceil(F.weekofyear(d) / F.lit(13))).cast("int")


def year_label(d: Column, basis: str = "FY", s: int = 7) -> Column:
    """'CY2021' on the calendar basis, 'FY2022' on any other basis."""
    if basis == "CY":
        return F.concat(F.lit("CY"), F.year(d).cast("string"))
    return F.concat(F.lit("FY"), fiscal_year(d, s).cast("string"))


def month_short(d: Column) -> Column:
    """English short month name, e.g. 'Jan'."""
    return F.date_format(d, "MMM")


def month_sort(d: Column, basis: str = "FY", s: int = 7) -> Column:
    """Month position in the year: January first on the calendar basis, else from month ``s``."""
    if basis == "CY":
        return F.month(d)
    return fiscal_period(d, s)


def prior_year_date(d: Column) -> Column:
    """Move a date forward one year; 29 February lands on 28 February."""
    return F.add_months(d, 12)
