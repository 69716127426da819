"""Calendar jobs over the date spine of the exported ledger.

The spine runs from 1 January of the ledger's earliest year to 31 December of
its latest, actuals and forecasts alike; ``as_of`` plays today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import to_date_value
from ..operators import calendar as CAL
from ..operators import rules as R
from ..sources.tables import read_source
from .ledger_jobs import CSV_LEDGER_LOAD_SQL, typed_ledger


def spine(spark: SparkSession, base: str) -> DataFrame:
    return CAL.date_spine(typed_ledger(spark, base), "period")


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(["date"] + cols)


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free days covering every ledger period."""
    return spine(spark, base)


def calendar_year_quarter(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Calendar year and quarter attributes with offsets and completion flags."""
    df = CAL.with_year_quarter(spine(spark, base), to_date_value(as_of))
    return _select(df, ["year", "year_offset", "year_completed", "quarter_number", "quarter", "quarter_start",
                        "quarter_end", "quarter_year", "quarter_key", "quarter_offset", "quarter_completed"])


def calendar_month(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Month bounds, labels, keys, offsets, completion and unique initials."""
    df = CAL.with_month(spine(spark, base), to_date_value(as_of))
    return _select(df, ["month", "month_start", "month_end", "month_year", "month_key", "month_offset",
                        "month_completed", "month_name", "month_short", "month_initial", "day_of_month"])


def calendar_iso_week(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """ISO 8601 weeks labelled on the ISO year, with offsets and completion."""
    df = CAL.with_iso_week(spine(spark, base), to_date_value(as_of))
    return _select(df, ["week_number", "week_start", "week_end", "week_year", "week_key", "week_offset",
                        "week_completed"])


def calendar_day(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, weekday_base: int = 0) -> DataFrame:
    """Weekday number, name and initial, integer date key and offset from today."""
    df = CAL.with_day(spine(spark, base), to_date_value(as_of), weekday_base)
    return _select(df, ["weekday_number", "weekday_name", "weekday_initial", "date_key", "day_offset",
                        "after_today"])


def business_days(spark: SparkSession, base: str, use_holidays: bool = True) -> DataFrame:
    """Weekday, holiday and business-day flags and day type."""
    holidays = read_source(spark, base, "holidays") if use_holidays else None
    df = CAL.with_business_days(spine(spark, base), holidays)
    return _select(df, ["is_weekday", "is_holiday", "is_business_day", "day_type"])


def calendar_iso_year_quarter(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """ISO year and week-based quarter with offsets from today."""
    df = CAL.with_iso_year_quarter(spine(spark, base), to_date_value(as_of))
    return _select(df, ["iso_year", "iso_quarter_number", "iso_quarter", "iso_quarter_year", "iso_quarter_key",
                        "iso_year_offset", "iso_quarter_offset"])


def fiscal_periods(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, fy_start_month: int = 7) -> DataFrame:
    """Fiscal year, quarter and period attributes."""
    df = CAL.with_fiscal_periods(spine(spark, base), to_date_value(as_of), fy_start_month)
    return _select(df, ["fiscal_year", "fiscal_year_offset", "fiscal_year_completed", "fiscal_period_number",
                        "fiscal_period", "fiscal_period_key", "fiscal_quarter", "fiscal_quarter_key"])


def fiscal_weeks(spark: SparkSession, base: str, fy_start_month: int = 7) -> DataFrame:
    """Monday-based fiscal weeks restarting each fiscal year."""
    df = CAL.with_fiscal_weeks(spine(spark, base), fy_start_month)
    return _select(df, ["fiscal_week_number", "fiscal_week", "fiscal_week_key"])


def current_period_flags(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, fy_start_month: int = 7) -> DataFrame:
    """Days in today's fiscal year, quarter, period and week."""
    df = CAL.with_current_period_flags(spine(spark, base), to_date_value(as_of), fy_start_month)
    return _select(df, ["is_current_fy", "is_current_fq", "is_current_fp", "is_current_fw"])


def prior_ytd_flag(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Days of last calendar year up to today's day of year."""
    return _select(CAL.with_prior_ytd_flag(spine(spark, base), to_date_value(as_of)), ["is_pytd"])


def prior_fiscal_ytd_flag(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, fy_start_month: int = 7) -> DataFrame:
    """Days of last fiscal year up to today's day of the fiscal year."""
    df = CAL.with_prior_fiscal_ytd_flag(spine(spark, base), to_date_value(as_of), fy_start_month)
    return _select(df, ["is_pfytd"])


def network_days(spark: SparkSession, base: str, use_holidays: bool = True) -> DataFrame:
    """Running count of business days from the first calendar day."""
    ledger = typed_ledger(spark, base)
    holidays = read_source(spark, base, "holidays") if use_holidays else None
    first, _ = CAL.spine_bounds(ledger)
    return _select(CAL.with_network_days(CAL.date_spine(ledger), holidays, first), ["network_days"])


def full_calendar(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, fy_start_month: int | None = 7,
                  use_holidays: bool = True, weekday_base: int = 0) -> DataFrame:
    """The complete Gregorian, ISO and fiscal calendar with final types and column order."""
    holidays = read_source(spark, base, "holidays") if use_holidays else None
    ledger = typed_ledger(spark, base)
    first, _ = CAL.spine_bounds(ledger)
    return CAL.full_calendar(CAL.date_spine(ledger), to_date_value(as_of), fy_start_month, holidays, weekday_base,
                             first_day=first)


def reporting_dates(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """The narrow reporting calendar of the dashboard."""
    return CAL.reporting_dates(spine(spark, base), to_date_value(as_of))


def has_actuals(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Reporting calendar flagged up to the latest actual date of the whole ledger."""
    ledger = typed_ledger(spark, base)
    dates = CAL.reporting_dates(CAL.date_spine(ledger, "period"), to_date_value(as_of))
    return CAL.with_has_actuals(dates, ledger)


# ---------------------------------------------------------------- SQL twins
# The same calendars in plain SQL over the typed export, for the tests (DuckDB
# dialect). Defaults: as of 2024-06-20, July fiscal start, weekday base 0.


SPINE_CTE = """
typed AS ({typed}),
bounds AS (SELECT min(year(period)) AS lo, max(year(period)) AS hi FROM typed WHERE period IS NOT NULL),
spine AS (
  SELECT CAST(g.d AS DATE) AS date
  FROM bounds, generate_series(make_date(bounds.lo, 1, 1), make_date(bounds.hi, 12, 31), INTERVAL 1 DAY) AS g(d)
  WHERE bounds.lo IS NOT NULL),
p AS (SELECT DATE '2024-06-20' AS t)
""".format(typed=CSV_LEDGER_LOAD_SQL)

DATE_SPINE_SQL = "WITH " + SPINE_CTE + "SELECT date FROM spine"

CALENDAR_YEAR_QUARTER_SQL = "WITH " + SPINE_CTE + """
SELECT date, year(date) AS year, year(date) - year(t) AS year_offset, year(date) < year(t) AS year_completed,
  quarter(date) AS quarter_number, 'Q' || quarter(date) AS quarter,
  CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
  CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
  'Q' || quarter(date) || ' ' || year(date) AS quarter_year,
  year(date) * 10 + quarter(date) AS quarter_key,
  (4 * year(date) + quarter(date)) - (4 * year(t) + quarter(t)) AS quarter_offset,
  CAST(date_trunc('quarter', date) AS DATE) < CAST(date_trunc('quarter', t) AS DATE) AS quarter_completed
FROM spine, p
"""

CALENDAR_MONTH_SQL = "WITH " + SPINE_CTE + """
SELECT date, month(date) AS month, CAST(date_trunc('month', date) AS DATE) AS month_start,
  last_day(date) AS month_end, strftime(date, '%b %Y') AS month_year,
  year(date) * 100 + month(date) AS month_key,
  (12 * year(date) + month(date)) - (12 * year(t) + month(t)) AS month_offset,
  last_day(date) < last_day(t) AS month_completed,
  strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_short,
  left(strftime(date, '%B'), 1) || repeat(chr(8203), month(date)) AS month_initial,
  day(date) AS day_of_month
FROM spine, p
"""

CALENDAR_ISO_WEEK_SQL = "WITH " + SPINE_CTE + """
SELECT date, week(date) AS week_number,
  CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
  CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS week_end,
  'W' || lpad(CAST(week(date) AS VARCHAR), 2, '0') || ' ' || isoyear(date) AS week_year,
  isoyear(date) * 100 + week(date) AS week_key,
  ((date - CAST(isodow(date) - 1 AS INTEGER)) - (t - CAST(isodow(t) - 1 AS INTEGER))) // 7 AS week_offset,
  (date + CAST(7 - isodow(date) AS INTEGER)) < (t + CAST(7 - isodow(t) AS INTEGER)) AS week_completed
FROM spine, p
"""

CALENDAR_DAY_SQL = "WITH " + SPINE_CTE + """
SELECT date, isodow(date) - 1 AS weekday_number, strftime(date, '%A') AS weekday_name,
  left(strftime(date, '%A'), 1) || repeat(chr(8203), isodow(date) - 1) AS weekday_initial,
  CAST(strftime(date, '%Y%m%d') AS BIGINT) AS date_key,
  date - t AS day_offset, date > t AS after_today
FROM spine, p
"""

BUSINESS_DAYS_SQL = "WITH " + SPINE_CTE + """
SELECT date, isodow(date) <= 5 AS is_weekday,
  date IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL) AS is_holiday,
  isodow(date) <= 5 AND date NOT IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL) AS is_business_day,
  CASE WHEN date IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL) THEN 'Holiday'
       WHEN isodow(date) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM spine
"""

CALENDAR_ISO_YEAR_QUARTER_SQL = "WITH " + SPINE_CTE + """,
x AS (SELECT date, isoyear(date) AS iy, CASE WHEN week(date) <= 13 THEN 1 WHEN week(date) <= 26 THEN 2
                                            WHEN week(date) <= 39 THEN 3 ELSE 4 END AS iq,
             isoyear(t) AS ty, CASE WHEN week(t) <= 13 THEN 1 WHEN week(t) <= 26 THEN 2
                                    WHEN week(t) <= 39 THEN 3 ELSE 4 END AS tq
      FROM spine, p)
SELECT date, iy AS iso_year, iq AS iso_quarter_number, 'Q' || iq AS iso_quarter,
  'Q' || iq || ' ' || iy AS iso_quarter_year, iy * 10 + iq AS iso_quarter_key,
  iy - ty AS iso_year_offset, (4 * iy + iq) - (4 * ty + tq) AS iso_quarter_offset
FROM x
"""

_FISCAL_CTE = """,
f AS (SELECT date, year(date) + CASE WHEN month(date) >= 7 THEN 1 ELSE 0 END AS fy,
             (month(date) + 5) % 12 + 1 AS fp, t,
             year(t) + CASE WHEN month(t) >= 7 THEN 1 ELSE 0 END AS tfy,
             (month(t) + 5) % 12 + 1 AS tfp
      FROM spine, p),
g AS (SELECT *, (fp + 2) // 3 AS fq, (tfp + 2) // 3 AS tfq,
             make_date(fy - 1, 7, 1) AS fstart, make_date(tfy - 1, 7, 1) AS tstart FROM f),
w AS (SELECT *,
        ((date - CAST(isodow(date) - 1 AS INTEGER)) - (fstart - CAST(isodow(fstart) - 1 AS INTEGER))) // 7 + 1 AS fw,
        ((t - CAST(isodow(t) - 1 AS INTEGER)) - (tstart - CAST(isodow(tstart) - 1 AS INTEGER))) // 7 + 1 AS tfw
      FROM g)
"""

FISCAL_PERIODS_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """
SELECT date, 'FY' || fy AS fiscal_year, fy - tfy AS fiscal_year_offset, fy < tfy AS fiscal_year_completed,
  fp AS fiscal_period_number, 'FP' || lpad(CAST(fp AS VARCHAR), 2, '0') || ' ' || fy AS fiscal_period,
  fy * 100 + fp AS fiscal_period_key, 'FQ' || fq || ' ' || fy AS fiscal_quarter, fy * 10 + fq AS fiscal_quarter_key
FROM w
"""

FISCAL_WEEKS_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """
SELECT date, fw AS fiscal_week_number, 'FW' || lpad(CAST(fw AS VARCHAR), 2, '0') || ' ' || fy AS fiscal_week,
  fy * 100 + fw AS fiscal_week_key
FROM w
"""

CURRENT_PERIOD_FLAGS_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """
SELECT date, fy = tfy AS is_current_fy, fy = tfy AND fq = tfq AS is_current_fq,
  fy = tfy AND fp = tfp AS is_current_fp, fy = tfy AND fw = tfw AS is_current_fw
FROM w
"""

PRIOR_YTD_FLAG_SQL = "WITH " + SPINE_CTE + """
SELECT date, year(date) = year(t) - 1 AND dayofyear(date) <= dayofyear(t) AS is_pytd FROM spine, p
"""

PRIOR_FISCAL_YTD_FLAG_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """
SELECT date, fy = tfy - 1 AND (date - fstart) <= (t - tstart) AS is_pfytd FROM w
"""

NETWORK_DAYS_SQL = "WITH " + SPINE_CTE + """
SELECT date, sum(CASE WHEN isodow(date) <= 5 AND date NOT IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL)
                      THEN 1 ELSE 0 END) OVER (ORDER BY date) AS network_days
FROM spine
"""

REPORTING_DATES_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """
SELECT date, year(date) AS cy_sort, 'CY' || year(date) AS cy, year(date) - year(t) AS cy_offset,
  year(date) < year(t) AS cy_completed, fy AS fy_sort, 'FY' || fy AS fy, fy - tfy AS fy_offset,
  fy < tfy AS fy_completed, month(date) AS month_cy_sort, strftime(date, '%b') AS month_cy,
  fp AS month_fy_sort, strftime(date, '%b') AS month_fy
FROM w
"""

HAS_ACTUALS_SQL = "WITH " + SPINE_CTE + _FISCAL_CTE + """,
m AS (SELECT max(period) AS last_ac FROM typed WHERE scenario = 'AC' AND period IS NOT NULL)
SELECT date, year(date) AS cy_sort, 'CY' || year(date) AS cy, year(date) - year(t) AS cy_offset,
  year(date) < year(t) AS cy_completed, fy AS fy_sort, 'FY' || fy AS fy, fy - tfy AS fy_offset,
  fy < tfy AS fy_completed, month(date) AS month_cy_sort, strftime(date, '%b') AS month_cy,
  fp AS month_fy_sort, strftime(date, '%b') AS month_fy, coalesce(date <= m.last_ac, false) AS has_actuals
FROM w, m
"""

_PARTS = {
    "yq": CALENDAR_YEAR_QUARTER_SQL, "m": CALENDAR_MONTH_SQL, "w": CALENDAR_ISO_WEEK_SQL, "d": CALENDAR_DAY_SQL,
    "b": BUSINESS_DAYS_SQL, "iq": CALENDAR_ISO_YEAR_QUARTER_SQL, "fp": FISCAL_PERIODS_SQL, "fw": FISCAL_WEEKS_SQL,
    "cf": CURRENT_PERIOD_FLAGS_SQL, "py": PRIOR_YTD_FLAG_SQL, "pf": PRIOR_FISCAL_YTD_FLAG_SQL, "nd": NETWORK_DAYS_SQL,
}

# The complete calendar: every topic above side by side, in the table's column order.
FULL_CALENDAR_SQL = (
    "SELECT date, year, year_offset, year_completed, quarter_number, quarter, quarter_start, quarter_end, "
    "quarter_year, quarter_key, quarter_offset, quarter_completed, month, month_start, month_end, month_year, "
    "month_key, month_offset, month_completed, month_name, month_short, month_initial, day_of_month, "
    "week_number, week_start, week_end, week_year, week_key, week_offset, week_completed, "
    "weekday_number, weekday_name, weekday_initial, date_key, day_offset, after_today, dayofyear(date) AS day_of_year, "
    "is_weekday, is_holiday, is_business_day, day_type, "
    "iso_year, iso_quarter_number, iso_quarter, iso_quarter_year, iso_quarter_key, iso_year_offset, iso_quarter_offset, "
    "fiscal_year, fiscal_year_offset, fiscal_year_completed, fiscal_quarter, fiscal_quarter_key, "
    "fiscal_period_number, fiscal_period, fiscal_period_key, fiscal_week_number, fiscal_week, fiscal_week_key, "
    "is_current_fy, is_current_fq, is_current_fp, is_current_fw, is_pytd, is_pfytd, network_days\nFROM "
    + "\nJOIN ".join(f"({sql}) AS {alias}" + ("" if i == 0 else " USING (date)")
                     for i, (alias, sql) in enumerate(_PARTS.items()))
)
