"""Gregorian, ISO 8601 and fiscal calendar attributes.

Every attribute is a closed-form Column expression of the date and of
``as_of`` (the day that plays "today"), so the ``with_*`` transforms enrich
any dated table in place, without a join against a calendar. The date spine
itself is generated from the bounds of the data: one aggregate, then one
``sequence`` whose length is the number of days covered, which grows with the
years spanned and not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D

ZWSP = "\u200b"  # zero-width space, pads initials so that each stays unique


def _long(c: Column) -> Column:
    return c.cast("long")


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def spine_bounds(dated: DataFrame, date_col: str = "period") -> tuple[Column, Column]:
    """First and last day of the spine over ``dated``: 1 January of the earliest year, 31 December of the latest.

    Both come from one scalar subquery, so every use of them shares a single
    scan of the dated table.
    """
    span = dated.agg(F.struct(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))).scalar()
    return F.make_date(span["lo"], F.lit(1), F.lit(1)), F.make_date(span["hi"], F.lit(12), F.lit(31))


def date_spine(dated: DataFrame, date_col: str = "period") -> DataFrame:
    """Every day from 1 January of the earliest year to 31 December of the latest year (none without dates)."""
    first, last = spine_bounds(dated, date_col)
    return dated.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("date"))


def with_year_quarter(df: DataFrame, as_of, d: str = "date") -> DataFrame:
    t, x = F.lit(as_of), F.col(d)
    qs = F.trunc(x, "quarter")
    t_qend = F.last_day(F.add_months(F.trunc(t, "quarter"), 2))
    return df.withColumns({
        "year": _long(F.year(x)),
        "year_offset": _long(F.year(x) - F.year(t)),
        "year_completed": F.year(x) < F.year(t),
        "quarter_number": _long(F.quarter(x)),
        "quarter": F.concat(F.lit("Q"), F.quarter(x).cast("string")),
        "quarter_start": qs,
        "quarter_end": F.last_day(F.add_months(qs, 2)),
        "quarter_year": F.concat(F.lit("Q"), F.quarter(x).cast("string"), F.lit(" "), F.year(x).cast("string")),
        "quarter_key": _long(F.year(x) * 10 + F.quarter(x)),
        "quarter_offset": _long((F.year(x) * 4 + F.quarter(x)) - (F.year(t) * 4 + F.quarter(t))),
        "quarter_completed": F.last_day(F.add_months(qs, 2)) < t_qend,
    })


def with_month(df: DataFrame, as_of, d: str = "date") -> DataFrame:
    t, x = F.lit(as_of), F.col(d)
    name = F.date_format(x, "MMMM")
    return df.withColumns({
        "month": _long(F.month(x)),
        "month_start": F.trunc(x, "month"),
        "month_end": F.last_day(x),
        "month_year": F.date_format(x, "MMM yyyy"),
        "month_key": _long(F.year(x) * 100 + F.month(x)),
        "month_offset": _long((F.year(x) * 12 + F.month(x)) - (F.year(t) * 12 + F.month(t))),
        "month_completed": F.last_day(x) < F.last_day(t),
        "month_name": name,
        "month_short": F.date_format(x, "MMM"),
        "month_initial": F.concat(F.substring(name, 1, 1), F.repeat(F.lit(ZWSP), F.month(x))),
        "day_of_month": _long(F.dayofmonth(x)),
    })


def with_iso_week(df: DataFrame, as_of, d: str = "date") -> DataFrame:
    t, x = F.lit(as_of), F.col(d)
    wk, mon, iy = F.weekofyear(x), D.monday(x), D.iso_year(x)
    return df.withColumns({
        "week_number": _long(wk),
        "week_start": mon,
        "week_end": F.date_add(mon, 6),
        "week_year": F.concat(F.lit("W"), _pad2(wk), F.lit(" "), iy.cast("string")),
        "week_key": _long(iy * 100 + wk),
        "week_offset": _long(F.floor(F.datediff(mon, D.monday(t)) / 7)),
        "week_completed": F.date_add(mon, 6) < F.date_add(D.monday(t), 6),
    })


def with_day(df: DataFrame, as_of, weekday_base: int = 0, d: str = "date") -> DataFrame:
    base = weekday_base if weekday_base in (0, 1) else 0
    t, x = F.lit(as_of), F.col(d)
    number = F.weekday(x) + F.lit(base)
    name = F.date_format(x, "EEEE")
    return df.withColumns({
        "weekday_number": _long(number),
        "weekday_name": name,
        "weekday_initial": F.concat(F.substring(name, 1, 1), F.repeat(F.lit(ZWSP), number)),
        "date_key": _long(F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)),
        "day_offset": _long(F.datediff(x, t)),
        "after_today": x > t,
        "day_of_year": _long(F.dayofyear(x)),
    })


def holiday_dates(holidays: DataFrame | None) -> DataFrame | None:
    """Distinct holiday dates; a date listed twice counts once and names are ignored."""
    if holidays is None:
        return None
    return holidays.where(F.col("holiday").isNotNull()).select(F.col("holiday").alias("h_date")).distinct()


def with_business_days(df: DataFrame, holidays: DataFrame | None, d: str = "date") -> DataFrame:
    """Weekday, holiday and business-day flags; without a holiday list the holiday flag is NULL."""
    x = F.col(d)
    if holidays is None:
        out = df.withColumn("is_holiday", F.lit(None).cast("boolean"))
    else:
        h = holiday_dates(holidays).withColumn("h_flag", F.lit(True))
        out = df.join(h, x == h["h_date"], "left").drop("h_date")
        out = out.withColumn("is_holiday", F.coalesce(F.col("h_flag"), F.lit(False))).drop("h_flag")
    weekday = F.weekday(F.col(d)) < 5
    holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    return out.withColumns({
        "is_weekday": weekday,
        "is_business_day": weekday & ~holiday,
        "day_type": F.when(holiday, "Holiday").when(~weekday, "Weekend").otherwise("Weekday"),
    })


def with_iso_year_quarter(df: DataFrame, as_of, d: str = "date") -> DataFrame:
    t, x = F.lit(as_of), F.col(d)
    iy, iq = D.iso_year(x), D.iso_quarter(x)
    return df.withColumns({
        "iso_year": _long(iy),
        "iso_quarter_number": _long(iq),
        "iso_quarter": F.concat(F.lit("Q"), iq.cast("string")),
        "iso_quarter_year": F.concat(F.lit("Q"), iq.cast("string"), F.lit(" "), iy.cast("string")),
        "iso_quarter_key": _long(iy * 10 + iq),
        "iso_year_offset": _long(iy - D.iso_year(t)),
        "iso_quarter_offset": _long((iy * 4 + iq) - (D.iso_year(t) * 4 + D.iso_quarter(t))),
    })


def with_fiscal_periods(df: DataFrame, as_of, fy_start_month: int = 7, d: str = "date") -> DataFrame:
    s = D.valid_fy_start(fy_start_month)
    t, x = F.lit(as_of), F.col(d)
    fy, fp, fq = D.fiscal_year(x, s), D.fiscal_period(x, s), D.fiscal_quarter(x, s)
    offset = fy - D.fiscal_year(t, s)
    return df.withColumns({
        "fiscal_year": F.concat(F.lit("FY"), fy.cast("string")),
        "fiscal_year_offset": _long(offset),
        "fiscal_year_completed": offset < 0,
        "fiscal_period_number": _long(fp),
        "fiscal_period": F.concat(F.lit("FP"), _pad2(fp), F.lit(" "), fy.cast("string")),
        "fiscal_period_key": _long(fy * 100 + fp),
        "fiscal_quarter": F.concat(F.lit("FQ"), fq.cast("string"), F.lit(" "), fy.cast("string")),
        "fiscal_quarter_key": _long(fy * 10 + fq),
    })


def with_fiscal_weeks(df: DataFrame, fy_start_month: int = 7, d: str = "date") -> DataFrame:
    s = D.valid_fy_start(fy_start_month)
    x = F.col(d)
    fy, fw = D.fiscal_year(x, s), D.fiscal_week(x, s)
    return df.withColumns({
        "fiscal_week_number": _long(fw),
        "fiscal_week": F.concat(F.lit("FW"), _pad2(fw), F.lit(" "), fy.cast("string")),
        "fiscal_week_key": _long(fy * 100 + fw),
    })


def with_current_period_flags(df: DataFrame, as_of, fy_start_month: int = 7, d: str = "date") -> DataFrame:
    s = D.valid_fy_start(fy_start_month)
    t, x = F.lit(as_of), F.col(d)

    def keys(c):
        fy = D.fiscal_year(c, s)
        return fy, fy * 10 + D.fiscal_quarter(c, s), fy * 100 + D.fiscal_period(c, s), fy * 100 + D.fiscal_week(c, s)

    mine, today = keys(x), keys(t)
    names = ["is_current_fy", "is_current_fq", "is_current_fp", "is_current_fw"]
    return df.withColumns({n: F.coalesce(a == b, F.lit(False)) for n, a, b in zip(names, mine, today)})


def with_prior_ytd_flag(df: DataFrame, as_of, d: str = "date") -> DataFrame:
    t, x = F.lit(as_of), F.col(d)
    flag = (F.year(x) == F.year(t) - 1) & (F.dayofyear(x) <= F.dayofyear(t))
    return df.withColumn("is_pytd", F.coalesce(flag, F.lit(False)))


def prior_fiscal_ytd(x: Column, as_of, fy_start_month: int = 7) -> Column:
    """Last fiscal year, up to the same number of days into it as ``as_of`` is into its own."""
    s = D.valid_fy_start(fy_start_month)
    t = F.lit(as_of)
    flag = ((D.fiscal_year(x, s) - D.fiscal_year(t, s)) == -1) & (
        F.datediff(x, D.fiscal_year_start(x, s)) <= F.datediff(t, D.fiscal_year_start(t, s)))
    return F.coalesce(flag, F.lit(False))


def with_prior_fiscal_ytd_flag(df: DataFrame, as_of, fy_start_month: int = 7, d: str = "date") -> DataFrame:
    return df.withColumn("is_pfytd", prior_fiscal_ytd(F.col(d), as_of, fy_start_month))


_MONDAY_1900 = "1900-01-01"


def _weekdays_through(x: Column) -> Column:
    """Monday-to-Friday days from 1900-01-01 (a Monday) up to ``x`` inclusive."""
    k = F.datediff(x, F.lit(_MONDAY_1900).cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)) + 1, F.lit(5))


def with_network_days(df: DataFrame, holidays: DataFrame | None, start: Column, d: str = "date") -> DataFrame:
    """Business days from ``start`` to the date, both included.

    Computed per row, with no window over the whole calendar: weekdays come
    from week arithmetic, and weekday holidays in range are counted in a
    sorted array of the (bounded) holiday list, taken once as a scalar.
    """
    x, first = F.col(d), F.col("_nd_start")
    out = df.withColumn("_nd_start", start)
    weekdays = _weekdays_through(x) - _weekdays_through(F.date_sub(first, 1))
    if holidays is None:
        count = weekdays
    else:
        h = holiday_dates(holidays).where(F.weekday("h_date") < 5)
        arr = h.agg(F.coalesce(F.array_sort(F.collect_list("h_date")), F.array().cast("array<date>"))).scalar()
        out = out.withColumn("_nd_holidays", arr)
        in_range = F.size(F.filter(F.col("_nd_holidays"), lambda v: (v >= first) & (v <= x)))
        count = weekdays - in_range
    out = out.withColumn("network_days", _long(F.when(x >= first, count).otherwise(F.lit(0))))
    return out.drop("_nd_start", "_nd_holidays")


FULL_CALENDAR_COLUMNS = [
    "date",
    "year", "year_offset", "year_completed",
    "quarter_number", "quarter", "quarter_start", "quarter_end", "quarter_year", "quarter_key",
    "quarter_offset", "quarter_completed",
    "month", "month_start", "month_end", "month_year", "month_key", "month_offset", "month_completed",
    "month_name", "month_short", "month_initial", "day_of_month",
    "week_number", "week_start", "week_end", "week_year", "week_key", "week_offset", "week_completed",
    "weekday_number", "weekday_name", "weekday_initial", "date_key", "day_offset", "after_today", "day_of_year",
    "is_weekday", "is_holiday", "is_business_day", "day_type",
    "iso_year", "iso_quarter_number", "iso_quarter", "iso_quarter_year", "iso_quarter_key",
    "iso_year_offset", "iso_quarter_offset",
    "fiscal_year", "fiscal_year_offset", "fiscal_year_completed",
    "fiscal_quarter", "fiscal_quarter_key", "fiscal_period_number", "fiscal_period", "fiscal_period_key",
    "fiscal_week_number", "fiscal_week", "fiscal_week_key",
    "is_current_fy", "is_current_fq", "is_current_fp", "is_current_fw",
    "is_pytd", "is_pfytd",
]
FISCAL_COLUMNS = {
    "fiscal_year", "fiscal_year_offset", "fiscal_year_completed", "fiscal_quarter", "fiscal_quarter_key",
    "fiscal_period_number", "fiscal_period", "fiscal_period_key", "fiscal_week_number", "fiscal_week",
    "fiscal_week_key", "is_current_fy", "is_current_fq", "is_current_fp", "is_current_fw", "is_pfytd",
}


def full_calendar(
    spine: DataFrame,
    as_of,
    fy_start_month: int | None = 7,
    holidays: DataFrame | None = None,
    weekday_base: int = 0,
    network_days: bool = True,
    first_day: Column | None = None,
) -> DataFrame:
    """The complete calendar: every attribute above, with final types and column order.

    Without a fiscal start the fiscal columns are left out entirely.
    ``first_day`` is where the business-day count starts (the spine's first
    day when not given).
    """
    s = D.valid_fy_start(fy_start_month) if fy_start_month is not None else 1
    df = (spine.transform(with_year_quarter, as_of).transform(with_month, as_of)
          .transform(with_iso_week, as_of).transform(with_day, as_of, weekday_base)
          .transform(with_business_days, holidays).transform(with_iso_year_quarter, as_of)
          .transform(with_prior_ytd_flag, as_of))
    cols = list(FULL_CALENDAR_COLUMNS)
    if fy_start_month is not None:
        df = (df.transform(with_fiscal_periods, as_of, s).transform(with_fiscal_weeks, s)
              .transform(with_current_period_flags, as_of, s).transform(with_prior_fiscal_ytd_flag, as_of, s))
    else:
        cols = [c for c in cols if c not in FISCAL_COLUMNS]
    if network_days:
        start = first_day if first_day is not None else spine.agg(F.min("date")).scalar()
        df = with_network_days(df, holidays, start)
        cols.append("network_days")
    return df.select(cols)


REPORTING_DATE_COLUMNS = [
    "date", "cy_sort", "cy", "cy_offset", "cy_completed", "fy_sort", "fy", "fy_offset", "fy_completed",
    "month_cy_sort", "month_cy", "month_fy_sort", "month_fy",
]


def reporting_dates(spine: DataFrame, as_of, fy_start_month: int = 7, d: str = "date") -> DataFrame:
    """The narrow calendar the dashboard filters on: year labels, offsets, completion, month sorts."""
    s = D.valid_fy_start(fy_start_month)
    t, x = F.lit(as_of), F.col(d)
    fy = D.fiscal_year(x, s)
    cy_off = F.year(x) - F.year(t)
    fy_off = fy - D.fiscal_year(t, s)
    return spine.select(
        x.alias("date"),
        _long(F.year(x)).alias("cy_sort"),
        F.concat(F.lit("CY"), F.year(x).cast("string")).alias("cy"),
        _long(cy_off).alias("cy_offset"),
        (cy_off < 0).alias("cy_completed"),
        _long(fy).alias("fy_sort"),
        F.concat(F.lit("FY"), fy.cast("string")).alias("fy"),
        _long(fy_off).alias("fy_offset"),
        (fy_off < 0).alias("fy_completed"),
        _long(F.month(x)).alias("month_cy_sort"),
        F.date_format(x, "MMM").alias("month_cy"),
        _long(D.fiscal_period(x, s)).alias("month_fy_sort"),
        F.date_format(x, "MMM").alias("month_fy"),
    )


def latest_actual(ledger: DataFrame) -> Column:
    """Scalar: the latest period of an AC row in the whole ledger (NULL when there is none)."""
    return ledger.where((F.col("scenario") == "AC") & F.col("period").isNotNull()).agg(F.max("period")).scalar()


def with_has_actuals(date_dim: DataFrame, ledger: DataFrame, d: str = "date") -> DataFrame:
    """Flag days on or before the latest actual date of the whole ledger; false without actuals."""
    return date_dim.withColumn("has_actuals", F.coalesce(F.col(d) <= latest_actual(ledger), F.lit(False)))
