"""Past forecasts and labels, running totals and drivers of change."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.drivers import change_drivers
from ledgerlens.operators.forecast import vintage_windows
from ledgerlens.operators.history import forecast_known_at, label_history
from ledgerlens.operators.running import running_totals
from ledgerlens.plans import history_jobs as J
from tests.sqlcheck import check

CASES = {
    "forecast_known_at": J.FORECAST_KNOWN_AT_SQL, "label_history": J.LABEL_HISTORY_SQL,
    "running_entity_totals": J.RUNNING_ENTITY_TOTALS_SQL, "variance_drivers": J.VARIANCE_DRIVERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    check(getattr(J, name)(spark, base), CASES[name], base)


def utc(*at):
    return dt.datetime(*at, tzinfo=dt.timezone.utc)


def test_a_forecast_is_carried_on_until_the_next_load(spark):
    june = dt.date(2021, 6, 1)
    rows = [("a", dt.date(2021, 6, 9), 5.0, utc(2021, 1, 31, 23, 59)), ("a", june, None, utc(2021, 1, 2)), ("a", june, -2.0, utc(2021, 4, 1)),
            ("a", june, -2.0, utc(2021, 4, 1)), ("a", june, 99.0, utc(2021, 6, 1)), ("b", june, None, utc(2021, 4, 30))]
    found = forecast_known_at(spark.createDataFrame(rows, "account string, forecast_date date, series_value double, loaded_at timestamp"))
    got = {(r.account, r.known_at.month): r.value for r in found.collect()}
    # A load at the very start of a month only counts from the next one on; one in June never does.
    assert got == {("a", 2): 5.0, ("a", 3): 5.0, ("a", 4): 5.0, ("a", 5): 1.0, ("a", 6): 1.0, ("b", 5): None, ("b", 6): None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_labels_that_return_open_a_new_span(spark):
    day = lambda d: utc(2022, 7, d)
    rows = [("x", "a", None, "s", day(1)), ("x", "a", None, "t", day(1)), ("x", "a", None, "s", day(2)), ("x", "a", None, "s", day(2)),
            (None, "a", "g", "s", day(3)), ("x", "b", None, "s", day(4)), ("x", "a", None, "s", day(5)), ("x", "a", None, "s", day(9))]
    found = label_history(spark.createDataFrame(rows, "series_id string, account string, series_group string, series string, loaded_at timestamp"))
    local = lambda t: t and t.astimezone().replace(tzinfo=None)
    assert {tuple(r) for r in found.collect()} == {
        ("x", "a", None, "s", local(day(1)), local(day(4)), 3), ("x", "a", None, "t", local(day(1)), local(day(2)), 1),
        ("x", "b", None, "s", local(day(4)), local(day(5)), 1), ("x", "a", None, "s", local(day(5)), None, 2),
        (None, "a", "g", "s", local(day(3)), None, 1)}


def test_a_common_key_is_summed_by_many_tasks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["big"] * 8 + [None, "b", "c"]), rng.randrange(3000), rng.choice([None, 1.0, 2.0, -0.5]), i) for i in range(5000)]
    rows += [("none", i, None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, at int, x double, id int")
    found = running_totals(df, "k", ["at"], "x", part_rows=200).collect()
    assert len(found) == len(rows)
    for key in {r[0] for r in rows}:
        total, seen = 0.0, False
        mine = sorted((r for r in found if r.k == key), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1)) and [r["at"] for r in mine] == sorted(r["at"] for r in mine)
        for r in mine:
            total, seen = total + (r.x or 0), seen or r.x is not None
            assert r.running_x == (pytest.approx(total) if seen else None)
    assert running_totals(df.limit(0), "k", ["at"], "x").count() == 0


@pytest.mark.parametrize("share", [0.0, 0.02, 0.3])
def test_drivers_equal_all_combinations_counted_in_full(spark, share):
    rng = random.Random(int(share * 100))
    rows = [(rng.choice([None, *"abcdefghij"]), rng.choice([None, "u", "v"]), rng.choice("xy"), rng.random() < 0.5, rng.choice([None, 0.0, 1.0, 5.0, -3.0])) for _ in range(400)]
    found = change_drivers(spark.createDataFrame(rows, "p string, q string, r string, late boolean, x double"), ["p", "q", "r"], F.col("late"), "x", share)
    wanted = {}
    for *labels, late, x in rows:
        for fixed in range(1, 8):
            key = tuple(("pqr"[i], labels[i]) for i in range(3) if fixed >> i & 1)
            wanted.setdefault(key, [0.0, 0.0])[not late] += x or 0
    least = share * abs(sum(x or 0 for *_, late, x in rows if not late))
    wanted = {k: tuple(v) for k, v in wanted.items() if abs(v[0] - v[1]) >= least}
    assert {tuple((d, r[d]) for d in r.fixed_by.split("+")): (r.now, r.before) for r in found.collect()} == wanted and wanted


def test_a_fiscal_year_from_january_ends_in_december(spark):
    editions = spark.createDataFrame([(1, "Annual", dt.date(2020, 10, 1))], "vintage_id long, vintage_name string, start_date date")
    for first, last in ((1, dt.date(2021, 12, 1)), (2, dt.date(2022, 1, 1)), (7, dt.date(2022, 6, 1))):
        row = vintage_windows(editions, first).first()
        assert (row.window_start, row.window_end) == (dt.date(2021, first, 1), last)
