"""Refresh jobs of the reporting model and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..operators import calendar as CAL
from ..operators import measures as M
from ..operators import rules as R
from ..operators import star as ST
from ..operators.audit import refresh_stamp
from ..sources.ledger_text import read_ledger_text, type_ledger
from ..sources.sinks import replace_table, run_folder
from ..sources.tables import read_source, table_path
from ..streaming import store
from .ledger_jobs import EXPORT_HEADER, KPI_LEDGER_SQL, build_from_folder, write_ledger_csv


def model_refresh(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, instant: str = "2024-06-20T12:00:00Z",
                  folder: str | None = None) -> DataFrame:
    """Reload the reporting model from the ledger export.

    Writes the typed ledger, the series dimension, the fact, the key report,
    the reporting calendar with its actuals flag and the refresh stamp under
    ``folder``; returns the calendar. The typed ledger is written first and
    every later table reads it back, so the export text is parsed once.
    """
    ledger = type_ledger(read_ledger_text(spark, table_path(base, "ledger_export")))
    register = read_source(spark, base, "facility_register")
    return write_model(ledger, register, as_of, instant, folder or run_folder(spark, "model_refresh"))


def write_model(ledger: DataFrame, register: DataFrame, as_of, instant: str, folder: str) -> DataFrame:
    """Write the tables of the reporting model for a typed ledger; returns the calendar."""
    as_of = to_date_value(as_of)
    ledger = replace_table(ledger, f"{folder}/ledger")
    dim = replace_table(ST.series_dim(ledger, register), f"{folder}/series_dim")
    replace_table(ST.fact(ledger), f"{folder}/fact")
    replace_table(ST.key_violations(dim), f"{folder}/dimension_key_check")
    replace_table(refresh_stamp(ledger, instant), f"{folder}/refresh_stamp")
    dates = CAL.with_has_actuals(CAL.reporting_dates(CAL.date_spine(ledger, "period"), as_of), ledger)
    return replace_table(dates, f"{folder}/dates")


def csv_model_refresh(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, instant: str = "2024-06-20T12:00:00Z",
                      folder: str | None = None) -> DataFrame:
    """The nightly chain: build the ledger, hand it over as comma-separated text, refresh the model from that text.

    Returns AC, FC and PY per account and fiscal year, taken from the refreshed model.
    """
    folder = folder or run_folder(spark, "csv_model_refresh")
    ledger = write_ledger_csv(build_from_folder(spark, base, as_of), f"{folder}/ledger_csv", EXPORT_HEADER)
    write_model(ledger, read_source(spark, base, "facility_register"), as_of, instant, folder)
    model = store.read_version(spark, f"{folder}/ledger")
    return M.on_grid(model).select("account", F.col("year").alias("fy"), "ac", "fc", "py")


CSV_MODEL_REFRESH_SQL = f"""
WITH r AS (SELECT *, year(period + INTERVAL 6 MONTH) AS fy, CAST(period + INTERVAL 12 MONTH AS DATE) AS moved
           FROM ({KPI_LEDGER_SQL})),
b AS (SELECT min(year(period)) AS lo, max(year(period)) AS hi FROM r),
grid AS (SELECT a.account, t.y AS fy FROM (SELECT DISTINCT account FROM r) a, b, range(b.lo, b.hi + 2) AS t(y)),
s AS (SELECT account, fy, sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc
      FROM r GROUP BY ALL),
p AS (SELECT account, fy + 1 AS fy, sum(value) AS py FROM r, b WHERE scenario = 'AC' AND year(moved) <= b.hi GROUP BY ALL)
SELECT grid.account, 'FY' || grid.fy AS fy, s.ac, s.fc, p.py
FROM grid LEFT JOIN s USING (account, fy) LEFT JOIN p USING (account, fy)
"""


def dashboard_refresh(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, year: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Nightly refresh of every dashboard view for the current fiscal year.

    Writes the overview, monthly trend, previous years, components (in
    display order), variances (all dates and elapsed dates only) and the
    selection captions, each as its own table; returns one row per view with
    its row count and subtitle.
    """
    folder = folder or run_folder(spark, "dashboard_refresh")
    as_of = to_date_value(as_of)
    year = year or f"FY{_fiscal_year_number(as_of)}"
    text = read_ledger_text(spark, table_path(base, "ledger_export"))
    ledger = replace_table(type_ledger(text), f"{folder}/ledger")
    register = read_source(spark, base, "facility_register")
    latest = CAL.latest_actual(ledger)
    views = {
        "kpi_overview": (M.kpi_overview(ledger, year), f"{year} Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)"),
        "monthly_trend": (M.monthly_trend(ledger, year), f"{year} X month: (AC, FC)"),
        "previous_years": (M.previous_years(ledger, as_of), "Previous Fiscal Years: (AC, FC)"),
        "component_drilldown": (M.display_order(M.component_drilldown(ledger, year), register),
                                f"{year} Components: (PY, AC and FC)"),
        "kpi_variance": (M.kpi_variance(ledger, year), f"{year} Variances: (AC - FC, AC - PY)"),
        "kpi_variance_elapsed": (M.kpi_variance(ledger, year, True, latest),
                                 f"{year} Variances over elapsed dates: (AC - FC, AC - PY)"),
        "selection_labels": (M.selection_labels(ST.series_dim(ledger, register), year), "Titles and subtitles"),
    }
    index = None
    for name, (df, caption) in views.items():
        if name != "component_drilldown":
            df = M.in_display_order(df, register)
        written = replace_table(df, f"{folder}/{name}")
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view"), F.lit(year).alias("year"), F.col("rows"), F.lit(caption).alias("caption"))
        index = row if index is None else index.unionByName(row)
    return index


def _fiscal_year_number(d, s: int = R.FY_START_MONTH) -> int:
    return d.year + 1 if s > 1 and d.month >= s else d.year
