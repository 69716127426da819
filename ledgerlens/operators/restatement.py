"""How published actuals grow as late source rows arrive, and where recent months will end up.

The ledger is published once a month, on the same day. A publication shows the
months closed by then, from the source rows loaded before that day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date

FINAL_AGE = 12  # months after which a month's actuals count as final


def publication_day(month: Column, day: int) -> Column:
    """The ``day`` of a month, or its last day if the month is shorter."""
    return F.least(F.date_add(month, day - 1), F.last_day(month))


def actuals_restatement(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows and value of each account and month on every publication day up to ``as_of``.

    ``lines`` are ledger lines with ``loaded_at``. They are summed by the first
    publication that shows them, and those few sums are repeated for the later ones.
    """
    last, month = F.trunc(F.lit(as_of), "month"), F.trunc("period", "month")
    loaded = utc_date(F.col("loaded_at"))
    loaded_month = F.trunc(loaded, "month")
    in_time = loaded < publication_day(loaded_month, as_of.day)
    seen = F.when(in_time, loaded_month).otherwise(F.add_months(loaded_month, 1))
    arrived = lines.select("account", month.alias("month"), F.greatest(seen, F.add_months(month, 1)).alias("first"), "amount")
    arrived = arrived.where(F.col("first") <= last).groupBy("account", "month", "first").agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum("amount").alias("value"))
    months = F.sequence(F.col("first"), last, F.expr("INTERVAL 1 MONTH"))
    shown = arrived.select("account", "month", "source_rows", "value", F.explode(months).alias("published"))
    sums = shown.groupBy("account", "month", "published").agg(
        F.sum("source_rows").alias("source_rows"), F.sum("value").alias("value"))
    final = F.max(F.when(F.col("published") == last, F.col("value"))).over(Window.partitionBy("account", "month"))
    return sums.withColumn("final", final).select(
        "account", "month", publication_day(F.col("published"), as_of.day).alias("published_on"), "source_rows", "value",
        F.when(F.col("final") != 0, F.col("value") / F.col("final")).alias("share"))


def expected_final_actuals(restated: DataFrame, as_of: _dt.date) -> DataFrame:
    """Scale up the latest value of months younger than a year by how much older months grew from that age on.

    Growth from one age to the next is taken per account over all months that have
    a value at both ages. Without such a month, or with a zero sum, it is 1.
    """
    number = lambda date: 12 * F.year(date) + F.month(date)
    aged = restated.withColumn("age", number("published_on") - number("month"))
    later = F.lead("value").over(Window.partitionBy("account", "month").orderBy("age"))
    pairs = aged.withColumn("later", later).where(
        F.col("value").isNotNull() & F.col("later").isNotNull() & (F.col("age") < FINAL_AGE))
    growth = pairs.groupBy("account", "age").agg(F.sum("later").alias("later"), F.sum("value").alias("value"))
    factor = F.when(F.col("value") != 0, F.col("later") / F.col("value")).otherwise(1.0)
    growth = growth.groupBy("account").agg(F.map_from_entries(F.collect_list(F.struct("age", factor))).alias("growth"))
    recent = aged.where((F.col("published_on") == F.lit(as_of)) & (F.col("age") < FINAL_AGE) & F.col("value").isNotNull())
    whole = F.aggregate(F.sequence("age", F.lit(FINAL_AGE - 1)), F.lit(1.0),
                        lambda product, age: product * F.coalesce(F.try_element_at("growth", age), F.lit(1.0)))
    return recent.join(growth, "account", "left").select(
        "account", "month", "age", F.col("value").alias("reported"), (F.col("value") * whole).alias("expected"))
