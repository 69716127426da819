"""Names grouped by spelling, stored sketches, baselines that add up, and level shifts."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from ledgerlens.operators import names
from ledgerlens.operators.levels import adding_up_baselines
from ledgerlens.operators.names import name_groups, similar_forms
from ledgerlens.plans import quality_jobs as J
from ledgerlens.sources.tables import read_source
from tests.sqlcheck import check


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_name_groups_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    check(J.entity_name_groups(spark, base), J.ENTITY_NAME_GROUPS_SQL, base)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.6, 0.8, 1.0])
def test_no_link_is_lost_against_all_pairs(spark, threshold):
    rng = random.Random(int(10 * threshold))
    word = lambda: "".join(rng.choices("abc", k=rng.randrange(1, 6)))
    forms = {" ".join(word() for _ in range(rng.choice([1, 2, 4, 40]))) for _ in range(120)} | {"a", "b", "é1"}
    forms |= {f[: rng.randrange(1, len(f) + 1)].strip() + "x" for f in sorted(forms)} | {f + " inc" for f in sorted(forms)}
    cut = {f: {f" {f} "[i : i + 3] for i in range(len(f))} for f in forms}
    wanted = {(a, b) for a, b in itertools.combinations(sorted(forms), 2) if len(cut[a] & cut[b]) / len(cut[a] | cut[b]) >= threshold}
    found = similar_forms(spark.createDataFrame([(f,) for f in forms], "plain string"), threshold).collect()
    assert {(r.u, r.v) for r in found} == wanted and len(found) == len(wanted)
    assert wanted or threshold == 1


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_no_link_is_lost_where_pieces_are_in_many_forms(spark, monkeypatch, threshold):
    monkeypatch.setattr(names, "OFTEN", 4)
    test_no_link_is_lost_against_all_pairs(spark, threshold)


def _most_joined_rows(df):
    """The most rows that a join in the plan of ``df`` gave when it last ran."""
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        nodes += [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
        if "Join" in kind:
            most = max(most, node.metrics().apply("numOutputRows").value())
    return most


def test_names_that_are_not_alike_are_left_out_where_they_meet(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("bdfgklmnrst") + rng.choice("aeiou") for _ in range(3))
    forms = [f"{word()} {word()} hauling" for _ in range(3000)]
    forms += [f + " inc" for f in forms[:500]]
    found = similar_forms(spark.createDataFrame([(f,) for f in forms], "plain string"), 0.6)
    assert len(found.collect()) >= 500
    assert 500 <= _most_joined_rows(found) < 20 * len(forms)


def test_names_without_letters_stay_alone(spark):
    rows = [("A-1 Haul", 1.0), ("a 1 haul", None), ("a 1 haul", None), ("-", 2.0), ("", None), (" ", 1.0), (None, 5.0), ("form", 1.0), ("ACME", 1.0)]
    found = name_groups(spark.createDataFrame(rows, "who string, x double"), "who", "x").collect()
    assert {r.name: (r.group_name, r.rows, r.x) for r in found} == {
        "A-1 Haul": ("a 1 haul", 1, 1.0), "a 1 haul": ("a 1 haul", 2, None), "-": ("-", 1, 2.0), "": ("", 1, None), " ": (" ", 1, 1.0),
        "form": ("form", 1, 1.0), "ACME": ("ACME", 1, 1.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_months_are_close_to_all_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {(r.last_month, r.length): r for r in J.stored_entity_sketches(spark, base, (1, 3, 40)).collect()}
    rows = read_source(spark, base, "deliveries").where("year is not null and month between 1 and 12").collect()
    number = lambda r: 12 * r.year + r.month - 1
    months = range(min(map(number, rows)), max(map(number, rows)) + 1)
    expected = 0
    for last, length in itertools.product(months, (1, 3, 40)):
        span = [r for r in rows if last - length < number(r) <= last]
        expected += bool(span)
        if span and last % 7 == 0:
            got = found[dt.date(last // 12, last % 12 + 1, 1), length]
            entities, tons = len({r.entity for r in span} - {None}), np.sort([r.tons for r in span if r.tons is not None])
            assert got.reports == len(span) and abs(got.distinct_entities - entities) <= 0.05 * entities
            for q, value in ((0.5, got.p50), (0.95, got.p95)):
                low, high = np.searchsorted(tons, value, "left") + 1, np.searchsorted(tons, value, "right")
                assert value in tons and low - 1 <= (q + 0.01) * len(tons) and high + 1 >= (q - 0.01) * len(tons)
    assert len(found) == expected


def test_adjusted_baselines_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(2)
    series = [("a", g, s) for g, n in (("g", 3), ("h", 1), (None, 2)) for s in [None, "x", "y"][:n]] + [("b", "g", "x")]
    rows = [(*labels, dt.date(2021 + m // 12, m % 12 + 1, 1), float(rng.integers(0, 50)) if rng.random() < 0.8 else None) for labels in series for m in range(40)]
    rows += [("b", "g", "x", dt.date(2021, 12, 9), 4.0)]
    actuals = spark.createDataFrame(rows, "account string, series_group string, series string, period date, value double")
    found = adding_up_baselines(actuals, dt.date(2023, 3, 20)).collect()
    assert len(found) == 12 * (6 + 3 + 1 + 1 + 1 + 1) and {r.month for r in found} == {dt.date(2023 + (m + 2) // 12, (m + 2) % 12 + 1, 1) for m in range(12)}
    y = lambda r, month: sum(v or 0 for *its, p, v in rows if tuple(its)[: {"account": 1, "group": 2, "series": 3}[r.level]] == (r.account, r.series_group, r.series)[: {"account": 1, "group": 2, "series": 3}[r.level]] and (p.year, p.month) == month)
    months = [(2021 + m // 12, m % 12 + 1) for m in range(2, 26)]
    for month in (dt.date(2023, 3, 1), dt.date(2023, 12, 1), dt.date(2024, 2, 1)):
        members = [r for r in found if r.account == "a" and r.month == month]
        leaves = [r for r in members if r.level == "series"]
        for r in members:
            early, late = (sum(y(r, m) for m in part) for part in (months[:12], months[12:]))
            assert r.baseline == pytest.approx(y(r, (month.year - 1, month.month)) * (late / early if early else 1))
        adds = np.array([[r.level == "account" or (r.series_group == s.series_group and (r.level == "group" or r.series == s.series)) for s in leaves] for r in members], float)
        best = adds @ np.linalg.lstsq(adds, np.array([r.baseline for r in members]), rcond=None)[0]
        assert [r.adjusted for r in members] == pytest.approx(best.tolist())
