"""Baselines that add up across the levels of the hierarchy, and months in which a series moved to a new level."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABELS = ["account", "series_group", "series"]


def adding_up_baselines(actuals: DataFrame, as_of: _dt.date) -> DataFrame:
    """Last year's months times last year's growth for accounts, groups and series, adjusted so that levels add up.

    Each member's own ``baseline`` usually contradicts those below it. ``adjusted`` are the values
    that add up with the smallest sum of squared differences from all baselines of an account. For
    a tree of three levels these have a closed form: a group's total is first drawn between its
    own baseline and its series' sum, then towards what the account still lacks, and each
    series takes an equal part of the difference. ``actuals`` are ledger rows; null labels are values.
    """
    first = F.trunc(F.lit(as_of), "month")
    age = F.months_between(first, F.trunc("period", "month")).cast("int")
    rows = actuals.select(*LABELS, age.alias("age"), "value").where(F.col("age").between(1, 24))
    # Position k of the result is twelve months after the month of age 12 - k.
    latest = F.array(*[F.coalesce(F.sum(F.when(F.col("age") == 12 - k, F.col("value"))), F.lit(0.0)) for k in range(12)])
    before = F.coalesce(F.sum(F.when(F.col("age") > 12, F.col("value"))), F.lit(0.0))
    level = F.when(F.grouping("series") == 0, "series").when(F.grouping("series_group") == 0, "group").otherwise("account")
    members = rows.groupingSets([[F.col(c) for c in LABELS[:n]] for n in (3, 2, 1)], *LABELS).agg(
        level.alias("level"), latest.alias("latest"), before.alias("before"))
    growth = F.when(F.col("before") != 0, F.aggregate("latest", F.lit(0.0), lambda a, b: a + b) / F.col("before")).otherwise(1.0)
    members = members.select("level", *LABELS, growth.alias("growth"), F.posexplode("latest").alias("k", "y"))
    members = members.withColumn("baseline", F.col("y") * F.col("growth"))

    is_level = lambda name: F.col("level") == name
    of = lambda name, value, window: F.sum(F.when(is_level(name), value)).over(window)
    group = Window.partitionBy("account", "k", is_level("account"), "series_group")
    account = Window.partitionBy("account", "k")
    members = members.withColumns({
        "n": of("series", F.lit(1), group), "parts": of("series", F.col("baseline"), group), "own": of("group", F.col("baseline"), group)})
    members = members.withColumn("weight", 1 + 1 / F.col("n")).withColumn("drawn", (F.col("parts") / F.col("n") + F.col("own")) / F.col("weight"))
    members = members.withColumns({"all": of("group", F.col("drawn"), account), "give": of("group", 1 / F.col("weight"), account)})
    members = members.withColumn("lacks", (of("account", F.col("baseline"), account) - F.col("all")) / (1 + F.col("give")))
    total = F.col("drawn") + F.col("lacks") / F.col("weight")
    adjusted = (F.when(is_level("account"), F.col("all") + F.col("lacks") * F.col("give")).when(is_level("group"), total)
                .otherwise(F.col("baseline") + (total - F.col("parts")) / F.col("n")))
    return members.select("level", *LABELS, F.add_months(first, F.col("k")).alias("month"), "baseline", adjusted.alias("adjusted"))


def best_runs(y: np.ndarray, shortest: int = 12) -> list[int]:
    """Where to cut ``y`` into runs of at least ``shortest`` values: the first position of each run but the first.

    The cuts have the smallest sum of squared differences from the runs' means, plus a price per run that
    grows with the noise. Costs that differ by rounding alone count as equal; then fewer runs win, and
    then the earlier first cut. The best cuts of each tail are found once and used by all longer ones.
    """
    n = len(y)
    if n < 2 * shortest:
        return []
    y = y - y.mean()
    price = 3 * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    sums, squares = np.r_[0, np.cumsum(y)], np.r_[0, np.cumsum(y * y)]
    cost, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - shortest, -1, -1):
        ends = np.r_[np.arange(i + shortest, n - shortest + 1), n]
        whole = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + price + cost[ends]
        equal = np.flatnonzero(whole <= whole.min() + 1e-9 * squares[n])
        best = min(equal, key=lambda k: (runs[ends[k]], ends[k]))
        cost[i], runs[i], cut[i] = whole[best], runs[ends[best]] + 1, ends[best]
    found, at = [], cut[0]
    while at < n:
        found.append(int(at))
        at = cut[at]
    return found


def level_shifts(actuals: DataFrame, as_of: _dt.date) -> DataFrame:
    """Months in which a series' monthly actuals moved to a new level, with the mean before and after.

    A series runs from its first month with rows to the month before ``as_of``'s; months without rows are 0.
    Only these few sums per series reach Python.
    """
    last = (as_of.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)
    monthly = actuals.where(F.col("series_id").isNotNull()).groupBy("account", "series_id", F.trunc("period", "month").alias("month")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("y"))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        months = pd.date_range(min(series["month"]), last, freq="MS")
        y = pd.Series(series["y"].to_numpy(), pd.to_datetime(series["month"])).reindex(months, fill_value=0.0).to_numpy()
        cuts = best_runs(y)
        means = [float(part.mean()) for part in np.split(y, cuts)]
        return pd.DataFrame({"account": series["account"].iloc[0], "series_id": series["series_id"].iloc[0],
                             "month": pd.Series([months[c].date() for c in cuts], dtype=object), "level_before": means[:-1], "level_after": means[1:]})

    return monthly.groupBy("account", "series_id").applyInPandas(
        shifts, "account string, series_id string, month date, level_before double, level_after double")
