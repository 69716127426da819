"""One test per tricky rule of the warehouse and the reporting model."""

import datetime as dt
import os
import tempfile

from ledgerlens.operators import calendar as CAL
from ledgerlens.operators import ledger as L
from ledgerlens.operators import star as ST
from ledgerlens.operators.audit import refresh_stamp
from ledgerlens.sources.ledger_text import read_ledger_csv, type_ledger
from tests.fixtures import AS_OF, FEES, FORECASTS, VINTAGES, frames

D = dt.date


def _labels(df):
    return {(r.account, r.series_id, r.series_group, r.series) for r in df.collect()}


def test_overlapping_editions_both_count(spark):
    vintages = VINTAGES + [(4, "Fall 2020", D(2020, 11, 1))]
    forecasts = FORECASTS + [(4, D(2021, 7, 1), 1, 5.0)]
    d, f, v, fc, reg = frames(spark, vintages=vintages, forecasts=forecasts)
    ledger = L.build_ledger(d, f, v, fc, reg, AS_OF)
    r = ledger.where("scenario = 'FC' AND series_id = 'A1a' AND period = DATE'2021-07-01'").first()
    assert r.value == 130


def test_fee_dates_are_not_moved_to_the_month_start(spark):
    fees = FEES + [(20, D(2021, 7, 20), "Metro South", "Tonnage Fee", "Clean wood", 2.0)]
    d, f, v, fc, reg = frames(spark, fees=fees)
    ledger = L.build_ledger(d, f, v, fc, reg, AS_OF)
    assert ledger.where("series_id = 'C2d'").select("period").orderBy("period").collect() == [
        (D(2021, 7, 1),), (D(2021, 7, 20),)]


def test_code_one_feeds_five_accounts(spark):
    from ledgerlens.operators import forecast as FC
    from ledgerlens.operators import rules as R

    _, _, _, fc, reg = frames(spark, forecasts=[(2, D(2021, 7, 1), 1, 1.0)])
    got = {r.account for r in FC.map_codes(fc, R.crosswalk(spark, reg)).collect()}
    assert got == {"Waste Generation", "Fee and Tax", "Metro Tonnage", "Wet Allocation", "Com Enhancement"}


def test_fiscal_flags_follow_their_intent(spark):
    days = spark.createDataFrame([(D(2021, 10, 11) + dt.timedelta(i),) for i in range(-1, 8)], "date date")
    wk = CAL.with_current_period_flags(days, AS_OF)
    assert {r.date for r in wk.where("is_current_fw").collect()} == {
        D(2021, 10, 11) + dt.timedelta(i) for i in range(7)}
    fy = CAL.with_fiscal_periods(spark.createDataFrame([(AS_OF,)], "date date"), AS_OF)
    assert fy.first().fiscal_year_completed is False
    jan = CAL.with_prior_fiscal_ytd_flag(spark.createDataFrame([(D(2020, 3, 1),)], "date date"), AS_OF, 1)
    assert jan.first().is_pfytd is True


def test_refresh_stamp_uses_zone_rules(spark):
    one = spark.createDataFrame([("x",)], "a string")
    r = refresh_stamp(one, "2021-10-15T12:00:00Z").first()
    assert (r.refresh_time, r.caption, r.rows_loaded) == ("05:00:00", "Last refresh: 10/15/2021 5:00:00 AM", 1)
    r = refresh_stamp(one, "2021-12-15T12:00:00Z").first()
    assert r.refresh_time == "04:00:00"


def test_missing_holiday_list_gives_null_flag(spark):
    days = spark.createDataFrame([(D(2021, 7, 4),), (D(2021, 7, 5),)], "date date")
    got = {r.date: (r.is_holiday, r.is_business_day, r.day_type)
           for r in CAL.with_business_days(days, None).collect()}
    assert got == {D(2021, 7, 4): (None, False, "Weekend"), D(2021, 7, 5): (None, True, "Weekday")}


def test_no_actuals(spark):
    ledger = spark.createDataFrame([("FC", D(2021, 7, 1), "A1a", "Waste Generation", "Wet", "Central", 1.0)],
                                   "scenario string, period date, series_id string, account string, "
                                   "series_group string, series string, value double")
    flags = CAL.with_has_actuals(CAL.reporting_dates(CAL.date_spine(ledger), AS_OF), ledger)
    assert flags.where("has_actuals").count() == 0
    assert ST.label_sets(ledger).first().actuals_exist == 0


def test_csv_cells_become_null_and_cp1252_is_decoded(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "ledger.csv")
    # Made-up export rows: a bad date, a bad value, a quoted comma and a cp1252 euro sign (byte 0x80).
    text = ("Type,Date,SeriesID,Account,Group,Series,Value\r\n"
            "AC,oops,A1a,Waste Generation,Wet,Central,x\r\n"
            'FC,7/1/2021,A1a,"Waste, Generation",Wet,Central\x80,"1,234.50"\r\n')
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = type_ledger(read_ledger_csv(spark, path)).collect()
    assert rows[0].period is None and rows[0].value is None
    assert rows[1].period == D(2021, 7, 1) and rows[1].value == 1234.5
    assert rows[1].account == "Waste, Generation" and rows[1].series == "Central€"


def test_closed_month_cutoff(spark):
    ledger = spark.createDataFrame(
        [("AC", D(2021, 9, 30), 1.0), ("AC", D(2021, 10, 1), 2.0), ("ac ", D(2021, 10, 2), 3.0),
         ("FC", D(2021, 12, 1), 4.0), (None, D(2021, 1, 1), 5.0), ("AC", None, 6.0), ("", None, 7.0)],
        "scenario string, period date, value double")
    got = sorted(r.value for r in L.closed_months(ledger, AS_OF).collect())
    assert got == [1.0, 4.0, 7.0]


def test_csv_line_breaks_inside_quotes_are_not_honoured(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "ledger.csv")
    # Made-up export rows: the second one has a line break inside a quoted label.
    text = ("Type,Date,SeriesID,Account,Group,Series,Value\n"
            "AC,2021-07-01,A1a,Waste Generation,Wet,Central,1\n"
            'AC,2021-07-01,A1a,"Waste\nGeneration",Wet,Central,2\n')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = type_ledger(read_ledger_csv(spark, path, encoding="UTF-8")).collect()
    assert len(rows) == 3
    assert rows[0].value == 1.0
