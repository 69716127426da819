"""Ledger jobs over several runs, exact text hand-over and date selections, with rows worked out by hand."""

import datetime as dt

from ledgerlens.operators import measures as M
from ledgerlens.operators.trends import vintage_revision
from ledgerlens.plans import incremental, report_jobs
from ledgerlens.sources.ledger_text import parse_value
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_source

RUNS = ["2024-06-20", "2024-07-20"]


def rows(df, digits=4):
    return sorted((tuple(str(v) for v in r[:-1]), None if r[-1] is None else round(r[-1], digits)) for r in df.collect())


def test_changed_forecasts_reach_the_next_merge(spark, sf0001, tmp_path):
    base = tmp_path / "tables"
    for name in ["deliveries", "fees", "vintages", "facility_register"]:
        read_source(spark, sf0001, name).write.parquet(f"{base}/{name}.parquet")
    forecasts = read_source(spark, sf0001, "forecasts")
    totals = []
    for factor in (1, 2):
        forecasts.withColumn("series_value", forecasts.series_value * factor).write.mode("overwrite").parquet(f"{base}/forecasts.parquet")
        merged = incremental.ledger_incremental_merge(spark, str(base), folder=str(tmp_path / "ledger"))
        totals.append(merged.where("scenario = 'FC'").groupBy().sum("value").first()[0])
    assert abs(totals[1] - 2 * totals[0]) < 1e-6 * abs(totals[1])


def test_line_break_after_a_number_is_not_a_number(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("1,234.5",)], "cell string")
    assert [r[0] for r in cells.select(parse_value(cells.cell)).collect()] == [12.0, None, 1234.5]


def ledger(spark):
    data = [
        ("AC", dt.date(2022, 8, 1), "A1", "a", "g", "s", 5.0), ("AC", dt.date(2023, 8, 1), "A1", "a", "g", "s", 7.0),
        ("FC", dt.date(2023, 8, 1), "A1", "a", "g", "s", 6.0), ("AC", dt.date(2023, 9, 1), "A1", "a", "g", "s", 100.0),
        ("AC", dt.date(2024, 2, 29), "A1", "a", "g", "s", 1.0),
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_selected_dates_move_back_a_year_for_prior_year(spark):
    august = {"period": [dt.date(2023, 8, 1)]}
    assert [tuple(r) for r in M.kpi_overview(ledger(spark), "FY2024", august).collect()] == [("a", "FY2024", 7.0, 5.0, 6.0)]
    assert [tuple(r) for r in M.kpi_overview(ledger(spark), "FY2023", basis="CY").collect()] == [("a", "CY2023", 107.0, 5.0, 6.0)]
    compared = M.date_range_comparison(ledger(spark), dt.date(2023, 8, 1), dt.date(2023, 8, 31)).collect()
    assert [tuple(r) for r in compared] == [("a", "g", "s", 7.0, 6.0, 5.0)]


def test_editions_without_a_value_are_skipped(spark):
    month = dt.date(2024, 1, 1)
    mapped = spark.createDataFrame([(1, "a", month, 10.0), (2, "a", month, None), (3, "a", month, 14.0)], "vintage_id long, account string, forecast_date date, series_value double")
    editions = spark.createDataFrame([(i, dt.date(2020 + i, 1, 1)) for i in (1, 2, 3)], "vintage_id long, start_date date")
    found = {r.vintage_id: (r.previous_vintage_id, r.change) for r in vintage_revision(mapped, editions).collect()}
    assert found == {1: (None, None), 2: (1, None), 3: (1, 4.0)}


def test_total_follows_a_selected_scenario(spark):
    for scenarios, total in ((None, 113.0 + 1), (["AC"], 108.0), (["FC"], 6.0)):
        found = M.total_value(ledger(spark), scenarios and {"scenario": scenarios}).where("fy = 'FY2024'")
        assert [r.total_value for r in found.collect()] == [total]


def test_text_export_is_read_once_per_measure(spark, sf0001):
    for job in (report_jobs.total_value, report_jobs.previous_years, report_jobs.year_basis, report_jobs.selection_labels, report_jobs.star_join):
        assert job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().count("ledger_export.parquet") <= 1
