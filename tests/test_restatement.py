"""Published actuals, their expected final values, and misspelled entity names."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ledger as L
from ledgerlens.operators.restatement import expected_final_actuals
from ledgerlens.operators.spelling import misspelled_entities
from ledgerlens.plans import quality_jobs as J
from ledgerlens.sources.tables import read_source

D = dt.date


@pytest.mark.parametrize("as_of, published", [("2024-06-20", D(2023, 2, 20)), ("2024-05-31", D(2023, 2, 28))])
def test_a_publication_is_the_ledger_of_that_day(spark, sf0001, as_of, published):
    found = J.actuals_restatement(spark, sf0001, as_of).where(F.col("published_on") == F.lit(published))
    tables = {t: read_source(spark, sf0001, t) for t in ["deliveries", "fees", "vintages", "forecasts", "facility_register"]}
    for t in ["deliveries", "fees"]:
        tables[t] = tables[t].where(F.col("loaded_at") < F.lit(published).cast("timestamp"))
    ledger = L.build_ledger(*tables.values(), published).where("scenario = 'AC'")
    wanted = ledger.groupBy("account", F.trunc("period", "month").alias("month")).agg(F.sum("value"))
    wanted = {(r[0], r[1]): r[2] for r in wanted.collect()}
    found = {(r.account, r.month): r.value for r in found.collect()}
    assert found.keys() == wanted.keys() and found
    assert all(found[k] == pytest.approx(v) for k, v in wanted.items())


def test_expected_values_follow_the_growth_of_older_months(spark):
    months = [D(2023, m, 1) for m in (1, 2, 3)]
    rows = [("a", months[0], D(2023, 2, 20), 10.0), ("a", months[0], D(2023, 3, 20), 20.0), ("a", months[0], D(2023, 4, 20), 22.0),
            ("a", months[1], D(2023, 3, 20), 10.0), ("a", months[1], D(2023, 4, 20), 10.0),
            ("a", months[2], D(2023, 4, 20), 8.0), ("b", months[2], D(2023, 4, 20), None), ("c", months[2], D(2023, 4, 20), 5.0)]
    restated = spark.createDataFrame(rows, "account string, month date, published_on date, value double")
    got = {(r.account, r.month): (r.age, r.reported, round(r.expected, 6)) for r in expected_final_actuals(restated, D(2023, 4, 20)).collect()}
    # Ages one to two grew from 20 to 30, two to three from 20 to 22.
    assert got == {("a", months[0]): (3, 22.0, 22.0), ("a", months[1]): (2, 10.0, 11.0),
                   ("a", months[2]): (1, 8.0, 13.2), ("c", months[2]): (1, 5.0, 5.0)}


def test_expected_values_of_the_tables(spark, sf0001):
    restated = J.actuals_restatement(spark, sf0001).collect()
    number = lambda d: 12 * d.year + d.month
    value = {(r.account, r.month, number(r.published_on) - number(r.month)): r.value for r in restated}
    sums = defaultdict(lambda: [0.0, 0.0])
    for (account, month, age), v in value.items():
        if v is not None and value.get((account, month, age + 1)) is not None:
            sums[account, age][0] += v
            sums[account, age][1] += value[account, month, age + 1]
    got = J.expected_final_actuals(spark, sf0001).collect()
    assert got
    for r in got:
        wanted = value[r.account, r.month, r.age]
        for age in range(r.age, 12):
            before, after = sums[r.account, age]
            wanted *= after / before if before else 1.0
        assert r.expected == pytest.approx(wanted)


def test_misspelled_names(spark):
    # Names made up for the test.
    register = spark.createDataFrame([("North Yard",), ("Nort Yards",)], "facility_name string")
    rows = [("x", "Metro Centrl", 1.0), ("x", "Metro Centrl", None), ("x", "METRO CENTRAL  ", 1.0), ("x", " metro  south", 2.0),
            ("x", "Nort Yard", 3.0), ("x", "Metro", 1.0), ("x", None, 1.0), ("y", "Metro Centrl", None), ("y", "z" * 100_000, 1.0)]
    lines = spark.createDataFrame(rows, "account string, entity string, amount double")
    got = {tuple(r) for r in misspelled_entities(lines, register).collect()}
    assert got == {("x", "Metro Centrl", "Metro Central", 2, 1.0), ("x", " metro  south", "Metro South", 1, 2.0),
                   ("x", "Nort Yard", "Nort Yards", 1, 3.0), ("y", "Metro Centrl", "Metro Central", 1, None)}
