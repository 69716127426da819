"""Reporting-model jobs: the star, the measures and the dashboard views.

They all read the exported ledger (typed on load) and, for display order, the
facility register; nothing is read from the raw sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import to_date_value
from ..operators import calendar as CAL
from ..operators import measures as M
from ..operators import rules as R
from ..operators import star as ST
from ..sources.sinks import replace_table, run_folder
from ..sources.tables import read_source
from .ledger_jobs import CSV_LEDGER_LOAD_SQL as _TYPED
from .ledger_jobs import typed_ledger


def _dim(spark: SparkSession, base: str) -> DataFrame:
    return ST.series_dim(typed_ledger(spark, base), read_source(spark, base, "facility_register"))


def series_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Account, group and series dimension with display sort keys."""
    return _dim(spark, base)


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Series ids that are NULL or carry several label sets."""
    return ST.key_violations(ST.label_sets(typed_ledger(spark, base)))


def fact_table(spark: SparkSession, base: str) -> DataFrame:
    """The fact: typed ledger rows without their three labels, not re-aggregated."""
    return ST.fact(typed_ledger(spark, base))


def display_sort_keys(spark: SparkSession, base: str) -> DataFrame:
    """Sort position of every account, group and series label found in the ledger (99 when unlisted)."""
    return ST.label_sort_keys(_dim(spark, base))


def _sums(spark: SparkSession, base: str) -> DataFrame:
    """The typed ledger with one row per key and period, written once.

    Measures look at their rows several times; this way the text export is read and parsed only once.
    """
    return replace_table(M.one_row_per_key(typed_ledger(spark, base)), run_folder(spark, "ledger_sums"))


def star_join(spark: SparkSession, base: str) -> DataFrame:
    """Every dated fact with its labels, sort keys and year labels; blank member when ambiguous."""
    # Once written, the dimension's size is known, and Spark broadcasts it if it is small.
    dim = replace_table(_dim(spark, base), run_folder(spark, "series_dimension"))
    return ST.star(typed_ledger(spark, base), dim)


def actuals_exist(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """1 for dimension members with any actual row in the selection, else 0; a selected scenario counts too."""
    return ST.label_sets(typed_ledger(spark, base), M.selection(filters))


def total_value(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """Sum over all scenarios per account and fiscal year."""
    return M.total_value(_sums(spark, base), filters)


def actual_vs_forecast(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """AC and FC side by side per account and fiscal year."""
    return M.actual_vs_forecast(_sums(spark, base), filters)


def prior_year(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """PY per account and fiscal year from actuals moved forward a year."""
    return M.prior_year(_sums(spark, base), filters)


def completed_years(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, filters: M.Filters = None) -> DataFrame:
    """AC and FC of completed fiscal years only."""
    return M.completed_years(_sums(spark, base), to_date_value(as_of), filters)


def year_basis(spark: SparkSession, base: str, basis: str | None = "CY", filters: M.Filters = None) -> DataFrame:
    """Monthly AC and FC per account on a calendar or fiscal basis."""
    return M.year_basis(_sums(spark, base), basis, filters)


def actuals_span(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """'Actuals: <first> - <last>' caption per account, over the selected members and dates."""
    return M.actuals_span(typed_ledger(spark, base), filters)


def selected_measures(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR, groups=("Central", "Private")) -> DataFrame:
    """All dashboard measures for the selected groups and year, under each selection of scenario."""
    return M.selected_measures(typed_ledger(spark, base), year, {"series_group": list(groups)})


def selection_labels(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR, basis: str = "FY") -> DataFrame:
    """Titles and subtitles for each hierarchy selection."""
    return M.selection_labels(replace_table(_dim(spark, base), run_folder(spark, "series_dimension")), year, basis)


def fiscal_week_totals(spark: SparkSession, base: str, filters: M.Filters = None) -> DataFrame:
    """AC and FC per account and fiscal week, for the weekly operations view."""
    return M.fiscal_week_totals(typed_ledger(spark, base), filters=filters)


def kpi_overview(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR, filters: M.Filters = None,
                 basis: str | None = "FY") -> DataFrame:
    """Flagship view: AC, PY and FC per account for one year, optionally for selected members."""
    return M.kpi_overview(typed_ledger(spark, base), year, filters, basis)


def date_range_comparison(spark: SparkSession, base: str, first_day="2023-11-01", last_day="2024-02-29") -> DataFrame:
    """AC, FC and PY per series for any range of dates, both days included."""
    return M.date_range_comparison(typed_ledger(spark, base), to_date_value(first_day), to_date_value(last_day))


def measures_by_level(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Every measure of every account, group and series by month, calendar year and fiscal year."""
    return M.measures_by_level(_sums(spark, base), to_date_value(as_of))


def monthly_trend(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR, basis: str = "FY",
                  filters: M.Filters = None) -> DataFrame:
    """AC and FC per account and month of one year."""
    return M.monthly_trend(typed_ledger(spark, base), year, basis, filters)


def previous_years(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, basis: str = "FY",
                   filters: M.Filters = None) -> DataFrame:
    """AC and FC per account for every completed year."""
    return M.previous_years(_sums(spark, base), to_date_value(as_of), basis, filters)


def component_drilldown(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR,
                        filters: M.Filters = None, actuals_only: bool = False,
                        basis: str | None = "FY") -> DataFrame:
    """PY, AC and FC at account, group and series level with account subtotals."""
    return M.component_drilldown(typed_ledger(spark, base), year, filters, actuals_only, basis)


def display_order(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR,
                  basis: str | None = "FY") -> DataFrame:
    """Component drilldown rows with sort keys and their dashboard display rank."""
    report = M.component_drilldown(typed_ledger(spark, base), year, basis=basis)
    return M.display_order(report, read_source(spark, base, "facility_register"))


def kpi_variance(spark: SparkSession, base: str, year: str = R.DEFAULT_YEAR, elapsed_only: bool = False,
                 filters: M.Filters = None) -> DataFrame:
    """AC versus FC and AC versus PY, absolute and relative, per account."""
    ledger = typed_ledger(spark, base)
    return M.kpi_variance(ledger, year, elapsed_only, CAL.latest_actual(ledger), filters)


def refresh_audit(spark: SparkSession, base: str, instant: str = "2024-06-20T12:00:00Z",
                  zone: str = "America/Los_Angeles") -> DataFrame:
    """Pacific local refresh stamp, last-refresh caption and the number of rows loaded."""
    from ..operators.audit import refresh_stamp
    from ..sources.ledger_text import read_ledger_text
    from ..sources.tables import table_path

    return refresh_stamp(read_ledger_text(spark, table_path(base, "ledger_export")), instant, zone)


# ---------------------------------------------------------------- SQL twins
# The same reports in plain SQL (DuckDB dialect) over the typed export, for the
# tests: FILTER clauses and GROUPING SETS instead of the DataFrame plans.
# Defaults: FY2024, as of 2024-06-20, July fiscal start.


_ROWS = """typed AS ({typed}),
r AS (SELECT *, year(period) + CASE WHEN month(period) >= 7 THEN 1 ELSE 0 END AS fyn,
             CAST(period + INTERVAL 12 MONTH AS DATE) AS py_date
      FROM typed WHERE period IS NOT NULL),
b AS (SELECT min(year(period)) AS lo, max(year(period)) AS hi FROM r),
acc AS (SELECT DISTINCT account FROM r)""".format(typed=_TYPED)

_FY_GRID = """,
grid AS (SELECT acc.account, t.y AS fyn FROM acc, b, range(b.lo, b.hi + 2) AS t(y)),
s AS (SELECT account, fyn, sum(value) AS total_value,
             sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc
      FROM r GROUP BY account, fyn),
py AS (SELECT account, year(py_date) + CASE WHEN month(py_date) >= 7 THEN 1 ELSE 0 END AS fyn, sum(value) AS py
       FROM r, b WHERE scenario = 'AC' AND py_date <= make_date(b.hi, 12, 31) GROUP BY ALL)
"""

TOTAL_VALUE_SQL = "WITH " + _ROWS + _FY_GRID + """
SELECT grid.account, 'FY' || grid.fyn AS fy, s.total_value FROM grid LEFT JOIN s USING (account, fyn)
"""

ACTUAL_VS_FORECAST_SQL = "WITH " + _ROWS + _FY_GRID + """
SELECT grid.account, 'FY' || grid.fyn AS fy, s.ac, s.fc FROM grid LEFT JOIN s USING (account, fyn)
"""

PRIOR_YEAR_SQL = "WITH " + _ROWS + _FY_GRID + """
SELECT grid.account, 'FY' || grid.fyn AS fy, py.py FROM grid LEFT JOIN py USING (account, fyn)
"""

MEASURES_BY_LEVEL_SQL = "WITH " + _ROWS + """,
v AS (SELECT account, series_group, series, period AS d, value AS total, CASE WHEN scenario = 'AC' THEN value END AS ac,
        CASE WHEN scenario = 'FC' THEN value END AS fc, CAST(NULL AS DOUBLE) AS py FROM r
      UNION ALL SELECT account, series_group, series, py_date, NULL, NULL, NULL, value
      FROM r, b WHERE scenario = 'AC' AND py_date <= make_date(b.hi, 12, 31)),
s AS (SELECT *, 'month' AS span, CAST(date_trunc('month', d) AS DATE) AS start, DATE '2024-06-01' AS today FROM v
      UNION ALL SELECT *, 'CY', make_date(year(d), 1, 1), DATE '2024-01-01' FROM v
      UNION ALL SELECT *, 'FY', make_date(year(d) - CASE WHEN month(d) < 7 THEN 1 ELSE 0 END, 7, 1), DATE '2023-07-01' FROM v)
SELECT CASE GROUPING(series_group, series) WHEN 3 THEN 'account' WHEN 1 THEN 'group' ELSE 'series' END AS level,
  account, series_group, series, span, start, sum(total) AS total, sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py,
  start < today AS completed
FROM s GROUP BY GROUPING SETS ((account, span, start, today), (account, series_group, span, start, today),
  (account, series_group, series, span, start, today))
HAVING count(total) + count(py) > 0
"""

COMPLETED_YEARS_SQL = "WITH " + _ROWS + _FY_GRID + """
SELECT grid.account, 'FY' || grid.fyn AS fy,
  CASE WHEN grid.fyn < 2024 THEN s.ac END AS ac_completed, CASE WHEN grid.fyn < 2024 THEN s.fc END AS fc_completed
FROM grid LEFT JOIN s USING (account, fyn)
"""

PREVIOUS_YEARS_SQL = "WITH " + _ROWS + _FY_GRID + """
SELECT grid.account, 'FY' || grid.fyn AS year, s.ac, s.fc
FROM grid LEFT JOIN s USING (account, fyn) WHERE grid.fyn < 2024
"""

YEAR_BASIS_SQL = "WITH " + _ROWS + """,
months AS (SELECT CAST(g.m AS DATE) AS m FROM b,
           generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 1), INTERVAL 1 MONTH) AS g(m)),
s AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS m,
             sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc
      FROM r GROUP BY ALL)
SELECT acc.account, 'CY' || year(months.m) AS year, strftime(months.m, '%b') AS month, month(months.m) AS month_sort,
  s.ac, s.fc
FROM acc CROSS JOIN months LEFT JOIN s ON s.account = acc.account AND s.m = months.m
"""

_SELECTED = """,
sel AS (SELECT account,
          sum(value) FILTER (WHERE scenario = 'AC' AND period >= DATE '2023-07-01' AND period < DATE '2024-07-01') AS ac,
          sum(value) FILTER (WHERE scenario = 'AC' AND py_date >= DATE '2023-07-01' AND py_date < DATE '2024-07-01') AS py,
          sum(value) FILTER (WHERE scenario = 'FC' AND period >= DATE '2023-07-01' AND period < DATE '2024-07-01') AS fc
        FROM r GROUP BY account)
"""

KPI_OVERVIEW_SQL = "WITH " + _ROWS + _SELECTED + """
SELECT account, 'FY2024' AS year, ac, py, fc FROM sel
"""

KPI_VARIANCE_SQL = "WITH " + _ROWS + _SELECTED + """
SELECT account, ac, fc, py, ac - fc AS ac_minus_fc,
  CASE WHEN fc <> 0 THEN (ac - fc) / abs(fc) END AS ac_vs_fc,
  ac - py AS ac_minus_py, CASE WHEN py <> 0 THEN (ac - py) / abs(py) END AS ac_vs_py
FROM sel
"""

MONTHLY_TREND_SQL = "WITH " + _ROWS + """,
months AS (SELECT i AS month_sort, CAST(DATE '2023-07-01' + to_months(CAST(i - 1 AS INTEGER)) AS DATE) AS m
           FROM range(1, 13) AS t(i)),
s AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS m,
             sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc
      FROM r GROUP BY ALL)
SELECT acc.account, strftime(months.m, '%b') AS month, months.month_sort, s.ac, s.fc
FROM acc CROSS JOIN months LEFT JOIN s ON s.account = acc.account AND s.m = months.m
"""

COMPONENT_DRILLDOWN_SQL = "WITH " + _ROWS + """
SELECT CASE grouping(account, series_group, series) WHEN 0 THEN 'series' WHEN 1 THEN 'group' ELSE 'account' END
         AS level,
  account, series_group, series,
  sum(value) FILTER (WHERE scenario = 'AC' AND py_date >= DATE '2023-07-01' AND py_date < DATE '2024-07-01') AS py,
  sum(value) FILTER (WHERE scenario = 'AC' AND period >= DATE '2023-07-01' AND period < DATE '2024-07-01') AS ac,
  sum(value) FILTER (WHERE scenario = 'FC' AND period >= DATE '2023-07-01' AND period < DATE '2024-07-01') AS fc
FROM r
GROUP BY GROUPING SETS ((account), (account, series_group), (account, series_group, series))
"""

ACTUALS_SPAN_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + """
SELECT account, 'Actuals: ' || coalesce(strftime(min(period) FILTER (WHERE scenario = 'AC'), '%b %Y'), '')
  || ' - ' || coalesce(strftime(max(period) FILTER (WHERE scenario = 'AC'), '%b %Y'), '') AS caption
FROM typed GROUP BY account
"""

SELECTED_MEASURES_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + """,
r AS (SELECT *, period >= DATE '2023-07-01' AND period < DATE '2024-07-01' AS here,
        period >= DATE '2022-07-01' AND period < DATE '2023-07-01' AS before
      FROM typed WHERE period IS NOT NULL AND series_group IN ('Central', 'Private'))
SELECT account, s.selected_scenario,
  sum(value) FILTER (WHERE here AND (s.selected_scenario = 'any' OR scenario = s.selected_scenario)) AS total,
  sum(value) FILTER (WHERE here AND scenario = 'AC') AS ac, sum(value) FILTER (WHERE here AND scenario = 'FC') AS fc,
  sum(value) FILTER (WHERE before AND scenario = 'AC') AS py,
  CAST(count(*) FILTER (WHERE here AND scenario = 'AC' AND s.selected_scenario <> 'FC') > 0 AS INTEGER) AS actuals_exist,
  concat('Actuals: ', strftime(min(period) FILTER (WHERE here AND scenario = 'AC'), '%b %Y'), ' - ',
    strftime(max(period) FILTER (WHERE here AND scenario = 'AC'), '%b %Y')) AS caption
FROM r, (VALUES ('AC'), ('FC'), ('any')) AS s(selected_scenario) GROUP BY account, s.selected_scenario
"""

_SORT_LISTS = """,
ao(label, pos) AS (VALUES ('Waste Generation', 1), ('Fee and Tax', 2), ('Metro Tonnage', 3), ('Metro Loads', 4),
                          ('Wet Allocation', 5), ('Com Enhancement', 6)),
go(label, pos) AS (VALUES ('Wet', 1), ('Dry', 2), ('Central', 3), ('South', 4), ('Metro', 5), ('Private', 6)),
so_all AS (
  SELECT * FROM (VALUES ('Central', 1), ('South', 2), ('Metro', 3), ('Private', 4), ('MSW', 5),
                        ('Res Organics', 6), ('Com Organics', 7), ('Clean wood', 8), ('Yard debris', 9),
                        ('Staffed', 10), ('Automated', 11), ('Minimum', 12)) AS v(label, pos)
  UNION ALL SELECT series_label, 12 + row_number() OVER (ORDER BY series_id) FROM facility_register
  UNION ALL SELECT 'Special', 13 + count(*) FROM facility_register),
so AS (SELECT label, min(pos) AS pos FROM so_all GROUP BY label)
"""

_KEYED_DIM = """,
dim AS (SELECT DISTINCT series_id, account, series_group, series FROM typed),
keyed AS (
  SELECT dim.*, coalesce(ao.pos, 99) AS account_sort, coalesce(go.pos, 99) AS group_sort,
         coalesce(so.pos, 99) AS series_sort
  FROM dim LEFT JOIN ao ON dim.account = ao.label LEFT JOIN go ON dim.series_group = go.label
           LEFT JOIN so ON dim.series = so.label)
"""

_ORDER_TABLES = _SORT_LISTS + _KEYED_DIM

FACT_TABLE_SQL = "SELECT scenario, period, series_id, value FROM ({typed})".format(typed=_TYPED)

DISPLAY_SORT_KEYS_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + _ORDER_TABLES + """
SELECT DISTINCT 'account' AS level, account AS label, account_sort AS sort FROM keyed
UNION SELECT DISTINCT 'group', series_group, group_sort FROM keyed
UNION SELECT DISTINCT 'series', series, series_sort FROM keyed
"""

SERIES_DIMENSION_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + _ORDER_TABLES + """
SELECT series_id, account, series_group, series, account_sort, group_sort, series_sort FROM keyed
"""

DIMENSION_KEY_CHECK_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + """,
dim AS (SELECT DISTINCT series_id, account, series_group, series FROM typed)
SELECT series_id, count(*) AS label_sets FROM dim GROUP BY series_id HAVING series_id IS NULL OR count(*) > 1
"""

ACTUALS_EXIST_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + """
SELECT series_id, account, series_group, series,
  CAST(max(CASE WHEN scenario = 'AC' THEN 1 ELSE 0 END) AS INTEGER) AS actuals_exist
FROM typed GROUP BY series_id, account, series_group, series
"""

STAR_JOIN_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + _ORDER_TABLES + """,
single AS (SELECT * FROM keyed WHERE series_id IN (
             SELECT series_id FROM keyed WHERE series_id IS NOT NULL GROUP BY series_id HAVING count(*) = 1))
SELECT t.scenario, t.period, t.series_id, t.value, s.account, s.series_group, s.series,
  s.account_sort, s.group_sort, s.series_sort, 'CY' || year(t.period) AS cy,
  'FY' || (year(t.period) + CASE WHEN month(t.period) >= 7 THEN 1 ELSE 0 END) AS fy
FROM typed t LEFT JOIN single s ON t.series_id = s.series_id
WHERE t.period IS NOT NULL
"""

SELECTION_LABELS_SQL = "WITH typed AS ({typed})".format(typed=_TYPED) + """,
dim AS (SELECT DISTINCT account, series_group, series FROM typed),
sel AS (
  SELECT NULL::VARCHAR AS account, NULL::VARCHAR AS series_group, NULL::VARCHAR AS series
  UNION SELECT account, NULL, NULL FROM dim WHERE account IS NOT NULL
  UNION SELECT account, series_group, NULL FROM dim WHERE account IS NOT NULL AND series_group IS NOT NULL
  UNION SELECT account, series_group, series FROM dim
        WHERE account IS NOT NULL AND series_group IS NOT NULL AND series IS NOT NULL)
SELECT account, series_group, series,
  coalesce(account, 'All') || coalesce('>' || series_group, '') || coalesce('>' || series, '') AS title,
  'FY2024 Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)' AS overview_subtitle,
  'FY2024 Components: (PY, AC and FC)' AS components_subtitle,
  'FY2024 X month: (AC, FC)' AS curr_year_subtitle,
  'Previous Fiscal Years: (AC, FC)' AS all_year_subtitle
FROM sel
"""

DISPLAY_ORDER_SQL = "WITH " + _ROWS + _SORT_LISTS + """,
d AS (""" + COMPONENT_DRILLDOWN_SQL.split("WITH " + _ROWS, 1)[1] + """),
k AS (
  SELECT d.*, coalesce(ao.pos, 99) AS account_sort,
    CASE WHEN level = 'account' THEN 0 ELSE coalesce(go.pos, 99) END AS group_sort,
    CASE WHEN level <> 'series' THEN 0 ELSE coalesce(so.pos, 99) END AS series_sort
  FROM d LEFT JOIN ao ON d.account = ao.label LEFT JOIN go ON d.series_group = go.label
         LEFT JOIN so ON d.series = so.label)
SELECT *, row_number() OVER (ORDER BY account_sort, account NULLS FIRST, group_sort, series_group NULLS FIRST,
                                      series_sort, series NULLS FIRST) AS display_rank
FROM k
"""

REFRESH_AUDIT_SQL = """
SELECT timezone('America/Los_Angeles', TIMESTAMPTZ '2024-06-20 12:00:00+00') AS refreshed_at,
  CAST(timezone('America/Los_Angeles', TIMESTAMPTZ '2024-06-20 12:00:00+00') AS DATE) AS refresh_date,
  strftime(timezone('America/Los_Angeles', TIMESTAMPTZ '2024-06-20 12:00:00+00'), '%H:%M:%S') AS refresh_time,
  'Last refresh: ' || strftime(timezone('America/Los_Angeles', TIMESTAMPTZ '2024-06-20 12:00:00+00'),
                               '%-m/%-d/%Y %-I:%M:%S %p') AS caption,
  count(*) AS rows_loaded
FROM ledger_export
"""

FISCAL_WEEK_TOTALS_SQL = "WITH " + _ROWS + """,
w AS (SELECT account, scenario, value, fyn,
             ((period - CAST(isodow(period) - 1 AS INTEGER))
              - (make_date(fyn - 1, 7, 1) - CAST(isodow(make_date(fyn - 1, 7, 1)) - 1 AS INTEGER))) // 7 + 1 AS fw
      FROM r)
SELECT account, fyn * 100 + fw AS fiscal_week_key, 'FW' || lpad(CAST(fw AS VARCHAR), 2, '0') || ' ' || fyn AS fiscal_week,
  sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc
FROM w GROUP BY ALL
"""
