"""Measures under a viewer's selection, the forecast backtest, and publishing from named tables."""

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import measures as M
from ledgerlens.operators import star as ST
from ledgerlens.operators.trends import forecast_backtest
from ledgerlens.plans import report_jobs as J
from ledgerlens.plans.warehouse import publish_warehouse
from ledgerlens.sources.tables import LEDGER_SCHEMA
from tests.fixtures import AS_OF, frames
from tests.sqlcheck import check

D = dt.date


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_selected_measures_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    check(J.selected_measures(spark, base), J.SELECTED_MEASURES_SQL, base)


def test_flag_keeps_a_selected_scenario_and_caption_replaces_it(spark):
    rows = [("AC", D(2021, 1, 1), "x", "a", "g", "s", None), ("FC", D(2021, 3, 1), "x", "a", "g", "s", 1.0),
            ("AC", D(2021, 2, 1), "y", "a", None, "t", 1.0), ("FC", None, "z", "b", "g", "s", 1.0)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    flags = lambda filters: {r.series_id: r.actuals_exist for r in ST.label_sets(ledger, M.selection(filters)).collect()}
    assert flags(None) == {"x": 1, "y": 1, "z": 0}
    assert flags({"scenario": ["FC"]}) == {"x": 0, "y": 0, "z": 0}
    assert flags({"series_group": [None]}) == {"x": 0, "y": 1, "z": 0}
    captions = lambda filters: {r.account: r.caption for r in M.actuals_span(ledger, filters).collect()}
    assert captions(None) == captions({"scenario": ["FC"]}) == {"a": "Actuals: Jan 2021 - Feb 2021", "b": "Actuals:  - "}
    assert captions({"series_group": ["g"]}) == {"a": "Actuals: Jan 2021 - Jan 2021", "b": "Actuals:  - "}


def test_backtest_fits_only_what_was_known(spark):
    rng, months = np.random.default_rng(5), [D(2015 + m // 12, m % 12 + 1, 1) for m in range(60)]
    y = {m: float(100 + i + 9 * (m.month == 7) + rng.normal()) for i, m in enumerate(months)}
    del y[months[3]]
    editions = [(1, "a", D(2018, 2, 14)), (2, "b", D(2016, 6, 1)), (3, "c", None)]
    lines = [(e, "acc", m, 110.0) for e in (1, 2) for m in months[40:52]] + [(1, "acc", months[41], None), (1, "acc", D(2030, 1, 1), 1.0)]

    def run(values):
        ledger = spark.createDataFrame([("AC", m, "s", "acc", "g", "s", v) for m, v in values.items()], LEDGER_SCHEMA)
        found = forecast_backtest(ledger, spark.createDataFrame(lines, "vintage_id long, account string, forecast_date date, series_value double"),
                                  spark.createDataFrame(editions, "vintage_id long, vintage_name string, start_date date"))
        return {r.vintage_id: r for r in found.collect()}

    found = run(y)
    assert set(found) == {1}  # the second edition had too few months before it
    row = lambda m: [float((m.year - 2015) * 12 + m.month), *(float(m.month == k) for k in range(1, 13))]
    known = [m for m in y if m < D(2018, 2, 1)]
    fit = np.linalg.lstsq(np.array([row(m) for m in known]), np.array([y[m] for m in known]), rcond=None)[0]
    wanted = np.mean([abs(y[m] - np.dot(row(m), fit)) / y[m] for m in months[40:52]])
    assert found[1].n_months == 12 and found[1].baseline_error == pytest.approx(wanted)
    assert found[1].official_error == pytest.approx(np.mean([abs(y[m] - 110) / y[m] for m in months[40:52]]))


def test_publishing_replaces_tables_in_full(spark):
    deliveries, fees, vintages, forecasts, register = frames(spark)
    for database, tables in {"ops_test": {"deliveries": deliveries, "fees": fees, "facility_register": register},
                             "plan_test": {"vintages": vintages, "forecasts": forecasts}}.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, df in tables.items():
            df.createOrReplaceTempView(f"rows_{name}")
            spark.sql(f"CREATE VIEW {database}.{name} AS SELECT * FROM VALUES " + ", ".join(
                "(" + ", ".join("NULL" if v is None else f"TIMESTAMP '{v}'" if isinstance(v, dt.datetime) else f"DATE '{v}'" if isinstance(v, D) else repr(v) for v in r) + ")"
                for r in df.collect()) + f" AS t({', '.join(df.columns)})")
    runs = [{r.table_name: (r.row_count, r.value_total) for r in publish_warehouse(spark, "ops_test", "plan_test", "report_test", day).collect()}
            for day in (AS_OF, AS_OF, D(2021, 8, 2))]
    assert runs[0] == runs[1] and runs[0]["ledger"] == runs[0]["facts"] and runs[0]["series"][0] > 0 < runs[0]["dates"][0]
    # An earlier day hides August: nothing of the run before is left.
    assert runs[2]["ledger"][0] == runs[0]["ledger"][0] - 1 == spark.table("report_test.ledger").count()
    assert runs[2]["ledger"][1] == runs[0]["ledger"][1] - 12.0
