"""What was known when: forecasts as they stood in the past, and the labels that series ids once carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date

LABELS = ["account", "series_group", "series"]


def forecast_known_at(lines: DataFrame) -> DataFrame:
    """The forecast of each account and month as it stood at the start of every month until then.

    ``lines(account, forecast_date, series_value, loaded_at)`` may repeat; each row counts. Loads are
    summed by the first month start that sees them. These few sums lie in one order of time with
    the month starts, so each total is carried on until the next load changes it, and nothing is
    compared with anything but its neighbour.
    """
    month = F.trunc("forecast_date", "month")
    seen = F.add_months(F.trunc(utc_date(F.col("loaded_at")), "month"), 1)
    loads = lines.select("account", month.alias("month"), seen.alias("seen"), "series_value").where(F.col("seen") <= F.col("month"))
    loads = loads.groupBy("account", "month", "seen").agg(F.sum("series_value").alias("value"))
    in_time = Window.partitionBy("account", "month").orderBy("seen")
    totals = loads.select(
        "account", "month", "seen", F.sum("value").over(in_time).alias("value"),
        F.coalesce(F.add_months(F.lead("seen").over(in_time), -1), "month").alias("until"),
    )
    starts = F.sequence("seen", "until", F.expr("INTERVAL 1 MONTH"))
    return totals.select("account", "month", F.explode(starts).alias("known_at"), "value")


def label_history(changes: DataFrame) -> DataFrame:
    """From when to when each series id carried which labels, with the rows exported meanwhile.

    ``changes`` has one ``loaded_at`` per export. An export sets the labels of the ids it lists and
    leaves other ids alone. Null ids and labels count as values. Rows are counted per export
    first, so the windows see a handful of rows per id and export however long it is.
    """
    listed = changes.groupBy("series_id", *LABELS, "loaded_at").agg(F.count(F.lit(1)).alias("facts"))
    by_id, by_labels = Window.partitionBy("series_id"), Window.partitionBy("series_id", *LABELS)
    later = by_id.orderBy(F.desc(F.unix_micros("loaded_at"))).rangeBetween(Window.unboundedPreceding, -1)
    place = F.dense_rank().over(by_id.orderBy("loaded_at"))
    listed = listed.withColumns({"next": F.min("loaded_at").over(later), "place": place})
    # Successive exports of the id that list these labels keep the same distance to their own count.
    spans = listed.withColumn("span", F.col("place") - F.row_number().over(by_labels.orderBy("loaded_at")))
    return spans.groupBy("series_id", *LABELS, "span").agg(
        F.min("loaded_at").alias("valid_from"), F.max_by("next", "loaded_at").alias("valid_to"), F.sum("facts").alias("facts"),
    ).drop("span")
