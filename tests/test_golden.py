"""A hand-worked example: ledger rows, dimension, calendar and measures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import calendar as CAL
from ledgerlens.operators import ledger as L
from ledgerlens.operators import measures as M
from ledgerlens.operators import star as ST
from tests.fixtures import AS_OF, frames

D = dt.date


@pytest.fixture(scope="module")
def built(spark):
    d, f, v, fc, reg = frames(spark)
    ledger = L.build_ledger(d, f, v, fc, reg, AS_OF).cache()
    return ledger, reg


def test_ledger_rows(built):
    ledger, _ = built
    got = {(r.scenario, r.period, r.series_id): r.value for r in ledger.collect()}
    want = {
        ("AC", D(2020, 7, 1), "A1a"): 100, ("AC", D(2020, 7, 1), "E1a"): 100,
        ("AC", D(2020, 10, 1), "A1a"): 90, ("AC", D(2020, 10, 1), "E1a"): 90,
        ("AC", D(2021, 7, 1), "A1a"): 120, ("AC", D(2021, 7, 1), "A2c"): 40, ("AC", D(2021, 7, 1), "B3b"): 7,
        ("AC", D(2021, 7, 1), "C2d"): 5, ("AC", D(2021, 7, 1), "D1a"): 30, ("AC", D(2021, 7, 1), "E1a"): 110,
        ("AC", D(2021, 8, 1), "F2d"): 12,
        ("FC", D(2022, 6, 1), "A2c"): 50,
    }
    for sid in ["A1a", "B1a", "C1a", "E1a", "F1a"]:
        want[("FC", D(2020, 7, 1), sid)] = 95
        want[("FC", D(2021, 7, 1), sid)] = 125
    assert ledger.count() == 22
    assert got == want


def test_dimension_and_calendar(built):
    ledger, reg = built
    assert ST.series_dim(ledger, reg).count() == 10
    spine = CAL.date_spine(ledger)
    assert spine.count() == 1096
    assert spine.agg(F.min("date"), F.max("date")).first() == (D(2020, 1, 1), D(2022, 12, 31))
    flags = CAL.with_has_actuals(CAL.reporting_dates(spine, AS_OF), ledger)
    assert flags.where("has_actuals").agg(F.max("date")).first()[0] == D(2021, 8, 1)
    spans = {r.account: r.caption for r in M.actuals_span(ledger).collect()}
    assert spans["Waste Generation"] == "Actuals: Jul 2020 - Jul 2021"
    assert spans["Com Enhancement"] == "Actuals: Aug 2021 - Aug 2021"


def _wg(df, year_col="year"):
    return {r[year_col]: r for r in df.where(F.col("account") == "Waste Generation").collect()}


def test_waste_generation_measures(built):
    ledger, _ = built
    for year, ac, fc, py in [("FY2021", 190, 95, None), ("FY2022", 160, 175, 190), ("FY2023", None, None, 160),
                             ("CY2020", 190, 95, None), ("CY2021", 160, 125, 190), ("CY2022", None, 50, 160)]:
        r = _wg(M.kpi_overview(ledger, year))[year]
        assert (r.ac, r.fc, r.py) == (ac, fc, py), year
    latest = CAL.latest_actual(ledger)
    r = M.kpi_variance(ledger, "FY2022", True, latest).where(F.col("account") == "Waste Generation").first()
    assert (r.ac, r.fc, r.py) == (160, 125, 100)
    done = {r.fy: (r.ac_completed, r.fc_completed)
            for r in M.completed_years(ledger, AS_OF).where(F.col("account") == "Waste Generation").collect()}
    assert done["FY2021"] == (190, 95) and done["FY2022"] == (None, None)
    py = {r.fy: r.py for r in M.prior_year(ledger).where(F.col("account") == "Waste Generation").collect()}
    assert py == {"FY2020": None, "FY2021": None, "FY2022": 190, "FY2023": 160}


def test_calendar_values(spark):
    spine = spark.createDataFrame(
        [(D(2020, 2, 29),), (D(2021, 1, 3),), (D(2021, 6, 30),), (D(2021, 7, 4),), (D(2021, 7, 5),),
         (D(2021, 10, 15),)], "date date")
    cal = CAL.full_calendar(spine, AS_OF, 7, None, 0, network_days=False)
    got = {r.date: (r.week_year, r.fiscal_quarter, r.fiscal_period, r.fiscal_week, r.fiscal_year_offset)
           for r in cal.collect()}
    assert got == {
        D(2020, 2, 29): ("W09 2020", "FQ3 2020", "FP08 2020", "FW35 2020", -2),
        D(2021, 1, 3): ("W53 2020", "FQ3 2021", "FP07 2021", "FW27 2021", -1),
        D(2021, 6, 30): ("W26 2021", "FQ4 2021", "FP12 2021", "FW53 2021", -1),
        D(2021, 7, 4): ("W26 2021", "FQ1 2022", "FP01 2022", "FW01 2022", 0),
        D(2021, 7, 5): ("W27 2021", "FQ1 2022", "FP01 2022", "FW02 2022", 0),
        D(2021, 10, 15): ("W41 2021", "FQ2 2022", "FP04 2022", "FW16 2022", 0),
    }


def test_member_filters(built):
    ledger, _ = built
    wet = M.kpi_overview(ledger, "FY2022", {"series_group": ["Wet"], "scenario": ["FC"]})
    r = wet.where(F.col("account") == "Waste Generation").first()
    # AC, PY and FC each set their own scenario, so a scenario selection changes nothing
    assert (r.ac, r.py, r.fc) == (120, 190, 125)
    central = M.component_drilldown(ledger, "FY2022", {"series": ["Central"]})
    assert {(x.level, x.account) for x in central.where("level = 'account'").collect()} == {
        ("account", a) for a in ["Waste Generation", "Wet Allocation", "Com Enhancement"]}
    nulls = M.total_value(ledger, {"series_id": [None]})
    assert nulls.count() == 0


def test_views_in_display_order(built):
    ledger, reg = built
    trend = M.in_display_order(M.monthly_trend(ledger, "FY2022"), reg).collect()
    assert [r.account for r in trend[:12]] == ["Waste Generation"] * 12
    assert [r.month for r in trend[:3]] == ["Jul", "Aug", "Sep"]
    years = M.in_display_order(M.actual_vs_forecast(ledger), reg).collect()
    assert [r.fy for r in years[:4]] == ["FY2020", "FY2021", "FY2022", "FY2023"]
    assert years[-1].account == "Com Enhancement"


def test_filters_keep_the_whole_spine(built):
    ledger, _ = built
    fees_only = M.prior_year(ledger, {"account": ["Fee and Tax"]})
    assert sorted(r.fy for r in fees_only.collect()) == ["FY2020", "FY2021", "FY2022", "FY2023"]


def test_actuals_only_hides_forecast_only_series(built):
    ledger, _ = built
    everything = {(r.level, r.series_group, r.series) for r in
                  M.component_drilldown(ledger, "FY2022").where("account = 'Fee and Tax'").collect()}
    shown = {(r.level, r.series_group, r.series) for r in
             M.component_drilldown(ledger, "FY2022", actuals_only=True).where("account = 'Fee and Tax'").collect()}
    # B1a (Central MSW) only has forecasts; B3b (Private Special) has an actual
    assert ("series", "Central", "MSW") in everything and ("series", "Central", "MSW") not in shown
    assert ("series", "Private", "Special") in shown
