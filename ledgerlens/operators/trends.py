"""Trend and forecast-quality analytics over the ledger.

Heavy lifting (classification, sums by month) is done by Spark aggregates;
series-level recursions and fits then work on at most one row per month and
group, so a group's size is bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates as D
from ..operators.calendar import prior_fiscal_ytd


def monthly(rows: DataFrame, by: list[str]) -> DataFrame:
    """Sum of value per ``by`` and first day of the period's month, with a row-presence flag."""
    return rows.groupBy(*by, F.trunc("period", "month").alias("month")).agg(F.sum("value").alias("ac"))


def months_of_each(per_key: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Explode one aggregated row per key into every month from its first to its last, gaps included.

    ``per_key`` holds ``lo``, ``hi`` and a map ``by_month`` from month to a
    struct of ``fields``; months without an entry get NULL fields. The work
    per key is one row per month, bounded by the calendar.
    """
    exploded = per_key.select(*keys, "by_month", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    entry = F.element_at(F.col("by_month"), F.col("month"))
    return exploded.select(*keys, "month", *[entry[f].alias(f) for f in fields])


def per_month_map(rows: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate ``rows`` by key and month, then keep each key's months as one map (one entry per month)."""
    m = rows.groupBy(*keys, F.trunc("period", "month").alias("month")).agg(
        *[c.alias(n) for n, c in aggs.items()])
    return m.groupBy(*keys).agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*aggs.keys())))).alias("by_month"))


def rolling_twelve_months(ac_rows: DataFrame) -> DataFrame:
    """Trailing twelve-month actual totals per account and month."""
    per_account = per_month_map(ac_rows, ["account"], {"ac": F.sum("value"), "has_rows": F.lit(1)})
    grid = months_of_each(per_account, ["account"], ["ac", "has_rows"])
    w = Window.partitionBy("account").orderBy("month").rowsBetween(-11, 0)
    return grid.select(
        "account", "month", "ac", F.sum("ac").over(w).alias("r12_ac"),
        F.coalesce(F.sum("has_rows").over(w), F.lit(0)).cast("long").alias("months_with_data"))


def fiscal_ytd_vs_prior(ledger: DataFrame, as_of, fy_start_month: int = 7) -> DataFrame:
    """Fiscal year-to-date actuals against the same span of the previous fiscal year."""
    t = F.lit(as_of)
    ac = (F.col("scenario") == "AC") & F.col("period").isNotNull()
    ytd = ac & F.col("period").between(D.fiscal_year_start(t, fy_start_month), t)
    prior = ac & prior_fiscal_ytd(F.col("period"), as_of, fy_start_month)
    s = ledger.groupBy("account").agg(F.sum(F.when(ytd, F.col("value"))).alias("ytd_ac"),
                                      F.sum(F.when(prior, F.col("value"))).alias("prior_ytd_ac"))
    change = F.col("ytd_ac") - F.col("prior_ytd_ac")
    base = F.col("prior_ytd_ac")
    return s.select("account", "ytd_ac", "prior_ytd_ac", change.alias("change"),
                    F.when(base.isNotNull() & (base != 0), change / F.abs(base)).alias("change_pct"))


def variance_alerts(ledger: DataFrame, as_of, threshold: float = 0.10) -> DataFrame:
    """Series whose actuals of the last closed month miss forecast by more than ``threshold``."""
    start = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    rows = ledger.where((F.col("period") >= start) & (F.col("period") < F.trunc(F.lit(as_of), "month")))
    s = rows.groupBy("account", "series_id", "series").agg(
        F.sum(F.when(F.col("scenario") == "AC", F.col("value"))).alias("ac"),
        F.sum(F.when(F.col("scenario") == "FC", F.col("value"))).alias("fc"))
    s = s.where(F.col("ac").isNotNull() & F.col("fc").isNotNull() & (F.col("fc") != 0))
    s = s.withColumn("variance", (F.col("ac") - F.col("fc")) / F.abs(F.col("fc")))
    return s.where(F.abs("variance") > F.lit(threshold)).select("account", "series_id", "series", "ac", "fc", "variance")


def smoothed(ac_rows: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponential smoothing of monthly actuals per account; months without actuals count as 0.

    The recursion s(t) = alpha*y(t) + (1-alpha)*s(t-1), s(first) = y(first),
    is a fold over each account's months in date order. One aggregate per
    account keeps its monthly sums as a map (one entry per month); the months
    from first to last, gaps included, are generated and folded with the SQL
    ``aggregate`` function, so the work stays in the JVM and the sources are
    read once.
    """
    m = monthly(ac_rows, ["account"])
    per_account = m.groupBy("account").agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", F.coalesce(F.col("ac"), F.lit(0.0))))).alias("ys"))
    a = F.lit(float(alpha))
    months = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))
    ys = F.transform(months, lambda mth: F.struct(
        mth.alias("month"), F.coalesce(F.element_at(F.col("ys"), mth), F.lit(0.0)).alias("actual")))

    def step(acc: Column, y: Column) -> Column:
        prev = F.try_element_at(acc, F.lit(-1))["smoothed"]
        nxt = F.struct(y["month"].alias("month"), y["actual"].alias("actual"),
                       F.when(prev.isNull(), y["actual"]).otherwise(a * y["actual"] + (F.lit(1.0) - a) * prev)
                       .alias("smoothed"))
        return F.concat(acc, F.array(nxt))

    empty = F.array().cast("array<struct<month:date,actual:double,smoothed:double>>")
    folded = per_account.select("account", F.aggregate(ys, empty, step).alias("s"))
    return folded.select("account", F.inline("s"))


def seasonal_fits(m: DataFrame, keys: list[str], min_months: int) -> DataFrame:
    """Trend plus month-of-year effects fitted by least squares to ``m(*keys, month, y)``, one row per key.

    Model: y(t) = a + b*t + c(month of year), the twelve c summing to 0, t
    counting months from the series' first month; only months with rows are
    used and series with fewer than ``min_months`` are skipped. With one free
    level per month of year, the least-squares slope is the pooled
    within-month slope and each month's level is its mean less the slope
    times its mean t (Frisch-Waugh):

        b   = sum((t - tbar_m)(y - ybar_m)) / sum((t - tbar_m)^2)
        d_m = ybar_m - b * tbar_m,  a = mean of d_m,  c_m = d_m - a

    A month of year without data gets c = 0. The monthly series is computed
    once; windows partitioned by series (one row per month each) give the
    means and the slope, and one aggregate per series keeps the twelve levels
    as a map for the projection.
    """
    m = m.withColumn("moy", F.month("month"))
    per_series = Window.partitionBy(*keys)
    per_moy = Window.partitionBy(*keys, "moy")
    obs = m.withColumns({"first": F.min("month").over(per_series), "n": F.count(F.lit(1)).over(per_series)})
    obs = obs.where(F.col("n") >= min_months).withColumn("t", F.months_between("month", "first").cast("int"))
    obs = obs.withColumns({"tbar": F.avg("t").over(per_moy), "ybar": F.avg("y").over(per_moy),
                           "n_moy": F.count(F.lit(1)).over(per_moy)})
    dt_ = F.col("t") - F.col("tbar")
    obs = obs.withColumn("b", F.sum(dt_ * (F.col("y") - F.col("ybar"))).over(per_series)
                         / F.sum(dt_ * dt_).over(per_series))
    obs = obs.withColumn("d", F.col("ybar") - F.col("b") * F.col("tbar"))
    fits = obs.groupBy(*keys).agg(
        F.first("first").alias("first"), F.first("b").alias("b"),
        (F.sum(F.col("d") / F.col("n_moy")) / F.sum(F.lit(1.0) / F.col("n_moy"))).alias("a"),
        F.map_from_entries(F.collect_set(F.struct("moy", "d"))).alias("levels"))
    return fits


def seasonal_value(month: Column) -> Column:
    """What a fit of :func:`seasonal_fits` says about a month."""
    return F.col("b") * F.months_between(month, "first") + F.coalesce(F.element_at("levels", F.month(month)), F.col("a"))


def seasonal_baseline(ac_rows: DataFrame, as_of, min_months: int = 24, horizon: int = 12) -> DataFrame:
    """Trend plus month-of-year baseline per series, projected ``horizon`` months from ``as_of``'s month.

    Series with fewer than ``min_months`` months of rows are skipped.
    """
    keys = ["account", "series_id"]
    m = monthly(ac_rows.where(F.col("series_id").isNotNull()), keys).where(F.col("ac").isNotNull())
    fits = seasonal_fits(m.withColumnRenamed("ac", "y"), keys, min_months)
    start = F.lit(D.to_date_value(as_of).replace(day=1))
    months = F.sequence(start, F.add_months(start, horizon - 1), F.expr("INTERVAL 1 MONTH"))
    future = fits.select("*", F.explode(months).alias("month"))
    return future.select(*keys, "month", seasonal_value(F.col("month")).alias("baseline"))


def forecast_backtest(actual_ledger: DataFrame, edition_lines: DataFrame, editions: DataFrame, min_months: int = 24) -> DataFrame:
    """Mean relative error of each edition, and of a seasonal baseline that only knew what was known then.

    The baseline of an edition is fitted to the account's months before the edition's start, and skipped
    unless these are ``min_months`` and hold every month of the year. Both are judged on the same months.
    """
    a = monthly(actual_ledger.where(F.col("scenario") == "AC"), ["account"]).where(F.col("ac").isNotNull())
    started = editions.agg(F.collect_set(F.struct("vintage_id", F.trunc("start_date", "month").alias("start")))).scalar()
    known = a.withColumn("started", started)
    known = known.select("*", F.explode(F.filter("started", lambda e: e["start"] > F.col("month"))).alias("edition"))
    fits = seasonal_fits(known.select("account", "edition.vintage_id", "month", F.col("ac").alias("y")), ["vintage_id", "account"], min_months)
    f = edition_lines.groupBy("vintage_id", "account", F.trunc("forecast_date", "month").alias("month")).agg(F.sum("series_value").alias("fc"))
    judged = f.join(a, ["account", "month"]).where(F.col("fc").isNotNull() & (F.col("ac") != 0))
    judged = judged.join(fits.where(F.size("levels") == 12), ["vintage_id", "account"])
    error = lambda forecast: F.avg(F.abs(F.col("ac") - forecast) / F.abs("ac"))
    return judged.groupBy("vintage_id", "account").agg(
        F.count(F.lit(1)).alias("n_months"), error(F.col("fc")).alias("official_error"), error(seasonal_value(F.col("month"))).alias("baseline_error"))


def forecast_error(actual_ledger: DataFrame, edition_lines: DataFrame) -> DataFrame:
    """MAPE and bias of each edition against actuals, per account, over months where both exist."""
    a = actual_ledger.where(F.col("scenario") == "AC").groupBy(
        "account", F.trunc("period", "month").alias("month")).agg(F.sum("value").alias("A"))
    f = edition_lines.groupBy("vintage_id", "account", F.trunc("forecast_date", "month").alias("month")).agg(
        F.sum("series_value").alias("F"))
    j = f.join(a, ["account", "month"], "inner").where(
        F.col("A").isNotNull() & F.col("F").isNotNull() & (F.col("A") != 0))
    return j.groupBy("vintage_id", "account").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(F.abs(F.col("A") - F.col("F")) / F.abs("A")).alias("mape"),
        F.avg((F.col("F") - F.col("A")) / F.abs("A")).alias("bias"))


def vintage_revision(mapped: DataFrame, editions: DataFrame) -> DataFrame:
    """Each edition's monthly account forecast against the nearest earlier edition with a value.

    Editions whose sum is null are skipped when looking back.
    """
    v = mapped.join(editions, "vintage_id", "inner").groupBy(
        "vintage_id", "start_date", "account", F.trunc("forecast_date", "month").alias("month")).agg(
        F.sum("series_value").alias("value"))
    w = Window.partitionBy("account", "month").orderBy("start_date", "vintage_id")
    valued = F.when(F.col("value").isNotNull(), F.struct("vintage_id", "value"))
    previous = F.last(valued, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_id, prev_val = previous["vintage_id"], previous["value"]
    return v.select("vintage_id", "account", "month", "value", prev_id.alias("previous_vintage_id"),
                    F.when(prev_id.isNotNull(), F.col("value") - prev_val).alias("change"))


def reconcile(built: DataFrame, exported: DataFrame) -> DataFrame:
    """Monthly sums per scenario and account on both sides, side by side."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("scenario", "account", F.trunc("period", "month").alias("month")).agg(
            F.sum("value").alias(name))

    j = side(built, "built_value").join(side(exported, "export_value"), ["scenario", "account", "month"], "full")
    return j.select("scenario", "account", "month", "built_value", "export_value",
                    (F.col("built_value") - F.col("export_value")).alias("difference"))


def edition_overlaps(windows: DataFrame, mapped_governing: DataFrame) -> DataFrame:
    """Fiscal years governed by more than one qualifying edition, with each edition's amount per account.

    Overlapping editions are both summed into the ledger; this shows by how much.
    """
    per_year = windows.groupBy("window_start").agg(F.count(F.lit(1)).alias("editions")).where(F.col("editions") > 1)
    shared = windows.join(per_year, "window_start").select("vintage_id", "window_start", "editions")
    amounts = mapped_governing.join(shared, "vintage_id").groupBy("window_start", "editions", "vintage_id", "account").agg(
        F.sum("series_value").alias("value"))
    return amounts.select(
        F.concat(F.lit("FY"), (F.year("window_start") + 1).cast("string")).alias("fy"),
        "vintage_id", "account", F.col("editions").cast("long"), "value")


def coverage(ledger: DataFrame) -> DataFrame:
    """Per account and month of its span, the AC and FC sums and whether each exists."""
    per_account = per_month_map(ledger, ["account"], {
        "ac": F.sum(F.when(F.col("scenario") == "AC", F.col("value"))),
        "fc": F.sum(F.when(F.col("scenario") == "FC", F.col("value"))),
        "has_a": F.max(F.col("scenario") == "AC"),
        "has_f": F.max(F.col("scenario") == "FC"),
    })
    grid = months_of_each(per_account, ["account"], ["ac", "fc", "has_a", "has_f"])
    has_a, has_f = F.coalesce(F.col("has_a"), F.lit(False)), F.coalesce(F.col("has_f"), F.lit(False))
    status = (F.when(has_a & has_f, "both").when(has_a, "actual only").when(has_f, "forecast only")
              .otherwise("neither"))
    return grid.select("account", "month", "ac", "fc", status.alias("status"))
