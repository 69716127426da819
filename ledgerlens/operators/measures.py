"""Dashboard measures over the typed ledger.

Rows are ledger rows with a period, each under its own account label.

* AC / FC: the value of one scenario; every other scenario counts in neither.
* PY: actuals re-dated one year forward (29 February becomes 28 February), so
  the prior year lines up with the selected dates and months can be missing.
* Sums ignore NULLs and are NULL, never 0, when nothing is added.
* Accounts mix tons and loads, so no total across accounts is produced.

A selection of a year is a label such as ``FY2024`` or ``CY2023``; the basis
argument says which calendar the labels use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D
from . import rules as R

def is_ac() -> Column:
    return F.col("scenario") == "AC"


def is_fc() -> Column:
    return F.col("scenario") == "FC"


Filters = dict[str, list] | None


def member_filter(column: str, values: list) -> Column:
    """Keep rows whose ``column`` is one of ``values``; a None in ``values`` selects NULL members."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return cond | F.col(column).isNull() if None in values else cond


def selection(filters: Filters) -> Column:
    """Whether a row is selected in every filtered column, ``scenario`` included."""
    chosen = F.lit(True)
    for column, values in (filters or {}).items():
        chosen = chosen & F.coalesce(member_filter(column, list(values)), F.lit(False))
    return chosen


def dated(ledger: DataFrame, filters: Filters = None) -> DataFrame:
    """Rows with a period, narrowed by dashboard selections.

    ``filters`` maps a column (account, series_group, series, series_id, or a
    date column such as period) to the selected values. A selection on
    ``scenario`` is ignored: AC, FC and PY each set their own scenario.
    """
    rows = ledger.where(F.col("period").isNotNull())
    for column, values in (filters or {}).items():
        if column != "scenario":
            rows = rows.where(member_filter(column, list(values)))
    return rows


def split_dates(filters: Filters) -> tuple[Filters, Filters]:
    """Selections of members and of dates apart: for PY, dates select the date a row is moved to."""
    filters = filters or {}
    return {c: v for c, v in filters.items() if c != "period"}, {c: v for c, v in filters.items() if c == "period"}


def on_dates(date: Column, dates: Filters) -> Column:
    """Whether ``date`` is among the selected dates; all are if none is selected."""
    chosen = (dates or {}).get("period")
    return F.lit(True) if chosen is None else date.isin(list(chosen))


def selected_year(year: str, basis: str | None = "FY") -> str:
    """The year label on the asked basis: calendar years if either the basis or the label says so."""
    return f"CY{year[2:]}" if basis_of(basis) == "CY" else year


def basis_of(basis: str | None) -> str:
    """'CY' selects calendar years; anything else, none included, means fiscal."""
    return "CY" if basis == "CY" else "FY"


def year_bounds(year: str, fy_start_month: int = R.FY_START_MONTH) -> tuple[_dt.date, _dt.date]:
    """First day and the day after the last day of a year label such as 'FY2024' or 'CY2023'."""
    n = int(year[2:])
    if year.upper().startswith("CY"):
        return _dt.date(n, 1, 1), _dt.date(n + 1, 1, 1)
    s = D.valid_fy_start(fy_start_month)
    first = _dt.date(n - 1, s, 1) if s > 1 else _dt.date(n, 1, 1)
    return first, _dt.date(first.year + 1, first.month, 1)


def in_year(d: Column, year: str) -> Column:
    lo, hi = year_bounds(year)
    return (d >= F.lit(lo)) & (d < F.lit(hi))


def csum(cond: Column, value: str = "value") -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when there are none."""
    return F.sum(F.when(cond, F.col(value)))


def one_row_per_key(ledger: DataFrame) -> DataFrame:
    """Add up rows with the same scenario, period and labels; every measure stays the same."""
    return ledger.groupBy([c for c in ledger.columns if c != "value"]).agg(F.sum("value").alias("value")).select(ledger.columns)


def accounts(rows: DataFrame) -> DataFrame:
    return rows.select("account").distinct()


def year_span(rows: DataFrame) -> tuple[Column, Column]:
    """First and last calendar year of the rows' periods, as one scalar subquery used twice."""
    span = rows.agg(F.struct(F.min(F.year("period")).alias("lo"), F.max(F.year("period")).alias("hi"))).scalar()
    return span["lo"], span["hi"]


def spine_year_grid(rows: DataFrame, basis: str = "FY", completed_before: _dt.date | None = None,
                    spine_rows: DataFrame | None = None) -> DataFrame:
    """Every account of ``rows`` times every year of the date spine, as a year label ``year``.

    The spine runs from 1 January of the first to 31 December of the last
    year, so on the fiscal basis it touches one more fiscal year. The bounds
    are scalar subqueries and the years are generated per account, so no
    cross join is planned. ``spine_rows`` (all dated rows, before member
    filters) sets the spine; ``rows`` sets the accounts.
    """
    lo, hi = year_span(rows if spine_rows is None else spine_rows)
    last = hi if basis == "CY" else hi + 1
    grid = accounts(rows).select("account", F.explode(F.sequence(lo, last)).alias("year_number"))
    if completed_before is not None:
        today = completed_before.year if basis == "CY" else D.fiscal_year(F.lit(completed_before))
        grid = grid.where(F.col("year_number") < today)
    return grid.select("account", F.concat(F.lit(basis), F.col("year_number").cast("string")).alias("year"))


def by_year(rows: DataFrame, basis: str = "FY", spine_rows: DataFrame | None = None) -> DataFrame:
    """AC, FC, total and PY sums per account and year label, in one aggregate."""
    ac_py = rows.where(is_ac()).select(
        "account", F.lit("py").alias("kind"), D.prior_year_date(F.col("period")).alias("period"), "value")
    spine_end = F.make_date(year_span(rows if spine_rows is None else spine_rows)[1], F.lit(12), F.lit(31))
    ac_py = ac_py.where(F.col("period") <= spine_end)
    own = rows.select("account", F.when(is_ac(), "ac").when(is_fc(), "fc").otherwise("other").alias("kind"),
                      "period", "value")
    both = own.unionByName(ac_py).withColumn("year", D.year_label(F.col("period"), basis))
    k = F.col("kind")
    return both.groupBy("account", "year").agg(
        csum(k == "ac").alias("ac"), csum(k == "fc").alias("fc"), csum(k == "py").alias("py"),
        csum(k != "py").alias("total_value"),
    )


def on_grid(ledger: DataFrame, filters: Filters = None, basis: str = "FY",
            completed_before: _dt.date | None = None) -> DataFrame:
    """Year sums of the selected rows on every year of the whole ledger's spine."""
    rows, everything = dated(ledger, filters), dated(ledger)
    grid = spine_year_grid(rows, basis, completed_before, everything)
    return grid.join(by_year(rows, basis, everything), ["account", "year"], "left")


def total_value(ledger: DataFrame, filters: Filters = None) -> DataFrame:
    """Sum over the selected scenarios, all by default, per account and fiscal year."""
    scenarios = (filters or {}).get("scenario")
    chosen = F.lit(True) if scenarios is None else F.coalesce(member_filter("scenario", list(scenarios)), F.lit(False))
    # Rows of other scenarios count for the years and accounts, not for the sum.
    g = on_grid(ledger.withColumn("value", F.when(chosen, F.col("value"))), filters)
    return g.select("account", F.col("year").alias("fy"), "total_value")


def actual_vs_forecast(ledger: DataFrame, filters: Filters = None) -> DataFrame:
    g = on_grid(ledger, filters)
    return g.select("account", F.col("year").alias("fy"), "ac", "fc")


def prior_year(ledger: DataFrame, filters: Filters = None) -> DataFrame:
    g = on_grid(ledger, filters)
    return g.select("account", F.col("year").alias("fy"), "py")


def completed_years(ledger: DataFrame, as_of, filters: Filters = None) -> DataFrame:
    g = on_grid(ledger, filters)
    done = F.substring("year", 3, 8).cast("int") < D.fiscal_year(F.lit(as_of))
    return g.select("account", F.col("year").alias("fy"),
                    F.when(done, F.col("ac")).alias("ac_completed"),
                    F.when(done, F.col("fc")).alias("fc_completed"))


def previous_years(ledger: DataFrame, as_of, basis: str = "FY", filters: Filters = None) -> DataFrame:
    b = basis_of(basis)
    g = on_grid(ledger, filters, b, completed_before=as_of)
    return g.select("account", "year", "ac", "fc")


def year_basis(ledger: DataFrame, basis: str | None = "CY", filters: Filters = None) -> DataFrame:
    """Monthly AC and FC per account on the chosen basis, for every month of the spine."""
    b = basis_of(basis)
    rows = dated(ledger, filters)
    lo, hi = year_span(dated(ledger))
    months = F.sequence(F.make_date(lo, F.lit(1), F.lit(1)), F.make_date(hi, F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = accounts(rows).select("account", F.explode(months).alias("m"))
    grid = grid.select("account", "m", D.year_label(F.col("m"), b).alias("year"),
                       D.month_short(F.col("m")).alias("month"), D.month_sort(F.col("m"), b).cast("long").alias("month_sort"))
    sums = rows.groupBy("account", F.trunc("period", "month").alias("m")).agg(
        csum(is_ac()).alias("ac"), csum(is_fc()).alias("fc"))
    return grid.join(sums, ["account", "m"], "left").select("account", "year", "month", "month_sort", "ac", "fc")


def selected_year_sums(rows: DataFrame, year: str, elapsed_until: Column | None = None,
                       by: list[str] | None = None, dates: Filters = None) -> DataFrame:
    """AC, PY and FC of one selected year per ``by`` group, in one aggregate over all rows."""
    by = by or ["account"]
    py_date = D.prior_year_date(F.col("period"))
    own = in_year(F.col("period"), year) & on_dates(F.col("period"), dates)
    ac, fc = is_ac() & own, is_fc() & own
    py = is_ac() & in_year(py_date, year) & on_dates(py_date, dates)
    if elapsed_until is not None:
        fc = fc & (F.col("period") <= elapsed_until)
        py = py & (py_date <= elapsed_until)
    return rows.groupBy(*by).agg(csum(ac).alias("ac"), csum(py).alias("py"), csum(fc).alias("fc"))


def kpi_overview(ledger: DataFrame, year: str = R.DEFAULT_YEAR, filters: Filters = None,
                 basis: str | None = "FY") -> DataFrame:
    members, dates = split_dates(filters)
    year = selected_year(year, basis)
    sums = selected_year_sums(dated(ledger, members), year, dates=dates)
    return sums.select("account", F.lit(year).alias("year"), "ac", "py", "fc")


def date_range_comparison(ledger: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """AC, FC and PY per series for a range of dates; PY is the same range a year earlier."""
    rows, moved = dated(ledger), D.prior_year_date(F.col("period"))
    spine_end = F.make_date(year_span(rows)[1], F.lit(12), F.lit(31))
    here = F.col("period").between(F.lit(first_day), F.lit(last_day))
    before = moved.between(F.lit(first_day), F.lit(last_day)) & (moved <= spine_end)
    return rows.groupBy("account", "series_group", "series").agg(
        csum(is_ac() & here).alias("ac"), csum(is_fc() & here).alias("fc"), csum(is_ac() & before).alias("py"))


def span_starts(date: Column) -> dict[str, Column]:
    """First day of the month, calendar year and fiscal year that ``date`` lies in."""
    shift = (13 - R.FY_START_MONTH) % 12
    return {"month": F.trunc(date, "month").cast("date"), "CY": F.trunc(date, "year"),
            "FY": F.add_months(F.trunc(F.add_months(date, shift), "year"), -shift)}


def measures_by_level(ledger: DataFrame, as_of) -> DataFrame:
    """Total, AC, FC and PY of every account, group and series in every month, calendar year and fiscal year.

    Rows are summed by series and month once. Moving a date by twelve months keeps
    its month, so PY, levels and spans all follow from those sums, whose number depends
    on the calendar and the labels, not on the data.
    """
    rows, none = dated(ledger), F.lit(None).cast("double")
    monthly = rows.groupBy("account", "series_group", "series", F.trunc("period", "month").alias("month")).agg(
        F.sum("value").alias("total"), csum(is_ac()).alias("ac"), csum(is_fc()).alias("fc"))
    own = F.struct("month", "total", "ac", "fc", none.alias("py"))
    next_year = F.struct(F.add_months("month", 12).alias("month"), none.alias("total"), none.alias("ac"),
                         none.alias("fc"), F.col("ac").alias("py"))
    shown = monthly.select("account", "series_group", "series", F.inline(F.array(own, next_year)))
    shown = shown.where(F.year("month") <= year_span(rows)[1])
    spans = F.array(*[F.struct(F.lit(k).alias("span"), v.alias("start")) for k, v in span_starts(F.col("month")).items()])
    shown = shown.select("*", F.inline(spans))
    group, series, blank = F.col("series_group"), F.col("series"), F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(k).alias("level"), g.alias("in_group"), s.alias("in_series"))
                       for k, g, s in [("account", blank, blank), ("group", group, blank), ("series", group, series)]])
    shown = shown.select("account", "span", "start", "total", "ac", "fc", "py", F.inline(levels))
    sums = shown.groupBy("level", "account", "in_group", "in_series", "span", "start").agg(
        *[F.sum(c).alias(c) for c in ["total", "ac", "fc", "py"]])
    done = F.coalesce(*[F.when(F.col("span") == k, F.col("start") < v) for k, v in span_starts(F.lit(as_of)).items()])
    return sums.where(F.coalesce("total", "py").isNotNull()).select(
        "level", "account", F.col("in_group").alias("series_group"), F.col("in_series").alias("series"), "span", "start",
        "total", "ac", "fc", "py", done.alias("completed"))


def monthly_trend(ledger: DataFrame, year: str = R.DEFAULT_YEAR, basis: str = "FY",
                  filters: Filters = None) -> DataFrame:
    """AC and FC per account and month of the selected year; all twelve months appear."""
    rows = dated(ledger, filters)
    year = selected_year(year, basis)
    first, _ = year_bounds(year)
    grid = accounts(rows).select("account", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_sort"))
    grid = grid.withColumn("m", F.add_months(F.lit(first), F.col("month_sort") - 1))
    sums = rows.where(in_year(F.col("period"), year)).groupBy(
        "account", F.trunc("period", "month").alias("m")).agg(csum(is_ac()).alias("ac"), csum(is_fc()).alias("fc"))
    return grid.join(sums, ["account", "m"], "left").select(
        "account", D.month_short(F.col("m")).alias("month"), F.col("month_sort").cast("long"), "ac", "fc")


def with_actuals_only(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose label set has at least one AC row anywhere in the ledger (a left semi join).

    This is the dashboard's way of hiding empty series; labels match with
    NULLs equal to NULLs, and the other side is one row per label set.
    """
    labels = ["series_id", "account", "series_group", "series"]
    members = ledger.where(F.col("scenario") == "AC").select(*labels).distinct()
    cond = [rows[c].eqNullSafe(members[c]) for c in labels]
    return rows.join(members, cond, "left_semi")


def component_drilldown(ledger: DataFrame, year: str = R.DEFAULT_YEAR, filters: Filters = None,
                        actuals_only: bool = False, basis: str | None = "FY") -> DataFrame:
    """PY, AC and FC at account, group and series level; subtotals per account, no grand total.

    Rows are summed once at series level, then rolled up; the level comes from
    ``grouping_id`` so a NULL label of a real row never passes for a subtotal.
    With ``actuals_only``, series without any actual row are hidden.
    """
    members, dates = split_dates(filters)
    rows = dated(ledger, members)
    if actuals_only:
        rows = with_actuals_only(rows, ledger)
    leaf = selected_year_sums(rows, selected_year(year, basis), by=["account", "series_group", "series"], dates=dates)
    rolled = leaf.rollup("account", "series_group", "series").agg(
        F.grouping_id().alias("gid"), F.sum("py").alias("py"), F.sum("ac").alias("ac"), F.sum("fc").alias("fc"))
    level = F.when(F.col("gid") == 0, "series").when(F.col("gid") == 1, "group").when(F.col("gid") == 3, "account")
    return rolled.where(F.col("gid") != 7).select(
        level.alias("level"), "account", "series_group", "series", "py", "ac", "fc")


def kpi_variance(ledger: DataFrame, year: str = R.DEFAULT_YEAR, elapsed_only: bool = False,
                 latest_actual: Column | None = None, filters: Filters = None) -> DataFrame:
    members, dates = split_dates(filters)
    until = latest_actual if elapsed_only else None
    s = selected_year_sums(dated(ledger, members), year, until, dates=dates)

    def rel(delta: Column, base: Column) -> Column:
        return F.when(base.isNotNull() & (base != 0), delta / F.abs(base))

    d_fc, d_py = F.col("ac") - F.col("fc"), F.col("ac") - F.col("py")
    return s.select("account", "ac", "fc", "py", d_fc.alias("ac_minus_fc"), rel(d_fc, F.col("fc")).alias("ac_vs_fc"),
                    d_py.alias("ac_minus_py"), rel(d_py, F.col("py")).alias("ac_vs_py"))


def span_caption(rows: Column) -> Column:
    """'Actuals: Jul 2015 - Jun 2024' as an aggregate over those of ``rows`` that are AC rows with a period."""
    period = F.when(rows & is_ac(), F.col("period"))
    month = lambda date: F.coalesce(F.date_format(date, "MMM yyyy"), F.lit(""))
    return F.concat(F.lit("Actuals: "), month(F.min(period)), F.lit(" - "), month(F.max(period)))


def actuals_span(ledger: DataFrame, filters: Filters = None) -> DataFrame:
    """The first and last month with actuals per account; a selection on ``scenario`` is replaced by AC."""
    chosen = selection({c: v for c, v in (filters or {}).items() if c != "scenario"})
    return ledger.groupBy("account").agg(span_caption(chosen).alias("caption"))


def selected_measures(ledger: DataFrame, year: str, filters: Filters = None) -> DataFrame:
    """Every measure per account under each selection of scenario: AC, FC, or none (``any``).

    ``total`` and ``actuals_exist`` keep to the selected scenario. AC, FC, PY and the caption set their own,
    so they are the same under all three.
    """
    rows, moved = dated(ledger, filters), D.prior_year_date(F.col("period"))
    here = in_year(F.col("period"), year)
    spine_end = F.make_date(year_span(rows)[1], F.lit(12), F.lit(31))
    sums = rows.groupBy("account").agg(
        csum(here).alias("total"), csum(is_ac() & here).alias("ac"), csum(is_fc() & here).alias("fc"),
        csum(is_ac() & in_year(moved, year) & (moved <= spine_end)).alias("py"),
        F.coalesce(F.max(F.when(here & is_ac(), 1)), F.lit(0)).alias("has_actuals"), span_caption(here).alias("caption"))
    cases = [("AC", F.col("ac"), F.col("has_actuals")), ("FC", F.col("fc"), F.lit(0)), ("any", F.col("total"), F.col("has_actuals"))]
    shown = F.array(*[F.struct(F.lit(s).alias("selected_scenario"), t.alias("total"), a.alias("actuals_exist")) for s, t, a in cases])
    return sums.select("account", F.inline(shown), "ac", "fc", "py", "caption").select(
        "account", "selected_scenario", "total", "ac", "fc", "py", "actuals_exist", "caption")


def selection_labels(dim: DataFrame, year: str = R.DEFAULT_YEAR, basis: str = "FY") -> DataFrame:
    """Titles and subtitles for each hierarchy selection and the chosen year."""
    spark = dim.sparkSession
    s = F.lit(None).cast("string")
    a_ok, g_ok, s_ok = (F.col(c).isNotNull() for c in ("account", "series_group", "series"))
    parts = [
        spark.range(1).select(s.alias("account"), s.alias("series_group"), s.alias("series")),
        dim.where(a_ok).select("account", s.alias("series_group"), s.alias("series")).distinct(),
        dim.where(a_ok & g_ok).select("account", "series_group", s.alias("series")).distinct(),
        dim.where(a_ok & g_ok & s_ok).select("account", "series_group", "series").distinct(),
    ]
    sel = parts[0]
    for p in parts[1:]:
        sel = sel.unionByName(p)
    y = F.lit(year or "")
    all_years = "Previous Calendar Years: (AC, FC)" if basis == "CY" else "Previous Fiscal Years: (AC, FC)"
    return sel.select(
        "account", "series_group", "series",
        F.concat_ws(">", F.coalesce(F.col("account"), F.lit("All")), F.col("series_group"), F.col("series")).alias("title"),
        F.concat(y, F.lit(" Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)")).alias("overview_subtitle"),
        F.concat(y, F.lit(" Components: (PY, AC and FC)")).alias("components_subtitle"),
        F.concat(y, F.lit(" X month: (AC, FC)")).alias("curr_year_subtitle"),
        F.lit(all_years).alias("all_year_subtitle"),
    )


def display_order(report: DataFrame, register: DataFrame) -> DataFrame:
    """Add sort keys (0 for subtotal blanks, so they lead their members) and a 1-based display rank.

    The rank is a single ordering over the report, whose size is the number of
    hierarchy members, not the data volume.
    """
    from .star import with_sort_keys
    from pyspark.sql import Window

    keyed = with_sort_keys(report, register)
    blank_group = F.col("level") == "account"
    blank_series = F.col("level") != "series"
    keyed = keyed.withColumns({
        "group_sort": F.when(blank_group, F.lit(0).cast("long")).otherwise(F.col("group_sort")),
        "series_sort": F.when(blank_series, F.lit(0).cast("long")).otherwise(F.col("series_sort")),
    })
    order = Window.orderBy(
        F.col("account_sort").asc(), F.col("account").asc_nulls_first(), F.col("group_sort").asc(),
        F.col("series_group").asc_nulls_first(), F.col("series_sort").asc(), F.col("series").asc_nulls_first())
    return keyed.withColumn("display_rank", F.row_number().over(order).cast("long"))


def in_display_order(view: DataFrame, register: DataFrame) -> DataFrame:
    """Add the hidden sort keys of whichever display columns a view has, and order it by them.

    Labels sort by the display lists (account, group, series), year labels by
    their number, months by ``month_sort``; the keys stay in the result so
    the order survives a round trip through storage.
    """
    from .star import label_sort_columns

    keyed = view.withColumns(label_sort_columns(view.columns, register))
    order = []
    for label, key in [("account", "account_sort"), ("series_group", "group_sort"), ("series", "series_sort")]:
        if key in keyed.columns:
            order += [F.col(key).asc(), F.col(label).asc_nulls_first()]
    for year_col in ["year", "fy", "cy"]:
        if year_col in view.columns:
            keyed = keyed.withColumn(f"{year_col}_sort", F.substring(year_col, 3, 8).cast("long"))
            order.append(F.col(f"{year_col}_sort").asc())
    if "month_sort" in view.columns:
        order.append(F.col("month_sort").asc())
    # Views are report-sized (members times periods): one sorted partition, no range-partition sampling.
    return keyed.coalesce(1).sortWithinPartitions(*order) if order else keyed


def fiscal_week_totals(ledger: DataFrame, fy_start_month: int = R.FY_START_MONTH, filters: Filters = None) -> DataFrame:
    """AC and FC per account and fiscal week, keyed and labelled like the calendar's fiscal weeks.

    The week is computed from each row's period in closed form, so no join with
    a calendar table is needed.
    """
    rows = dated(ledger, filters)
    fy, fw = D.fiscal_year(F.col("period"), fy_start_month), D.fiscal_week(F.col("period"), fy_start_month)
    keyed = rows.withColumns({"fiscal_week_key": (fy * 100 + fw).cast("long"),
                              "fiscal_week": F.concat(F.lit("FW"), F.lpad(fw.cast("string"), 2, "0"), F.lit(" "),
                                                      fy.cast("string"))})
    return keyed.groupBy("account", "fiscal_week_key", "fiscal_week").agg(
        csum(is_ac()).alias("ac"), csum(is_fc()).alias("fc"))
