"""The monthly KPI ledger: twelve account branches in one plan.

Actual lines come from one scan of deliveries and one of fees; forecast lines
from one scan of forecasts joined to the (broadcast) edition windows and
crosswalk. All lines are summed in a single aggregate, keyed by scenario,
period and labels, whose partial phase combines rows map-side before the
shuffle; a hot entity or month therefore never reaches one reducer as raw
rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import LEDGER_COLUMNS
from . import rules as R
from .classify import delivery_lines, fee_lines
from .forecast import forecast_lines

KEY = ["scenario", "period", "series_id", "account", "series_group", "series"]


def sum_lines(lines: DataFrame, scenario: str | None = None) -> DataFrame:
    """Sum line amounts into ledger rows; empty or all-NULL sums stay NULL."""
    if scenario is not None:
        lines = lines.withColumn("scenario", F.lit(scenario))
    return (
        lines.groupBy(*KEY).agg(F.sum("amount").alias("value")).select(LEDGER_COLUMNS)
    )


def actual_lines(deliveries: DataFrame, fees: DataFrame, register: DataFrame,
                 floor: _dt.date = R.HISTORY_FLOOR, accounts: list[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    parts = []
    if accounts is None or set(accounts) & {R.WASTE_GENERATION, R.WET_ALLOCATION}:
        parts.append(delivery_lines(deliveries, floor, accounts, keep))
    if accounts is None or set(accounts) - {R.WASTE_GENERATION, R.WET_ALLOCATION}:
        parts.append(fee_lines(fees, register, floor, accounts, keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def closed_months(ledger: DataFrame, as_of) -> DataFrame:
    """Hide actuals of the open month: keep non-AC rows and AC rows before as_of's month.

    The scenario test ignores case and trailing spaces; a NULL scenario, and an
    AC row without a period, are dropped.
    """
    cut = F.trunc(F.lit(as_of), "month")
    is_ac = F.lower(F.rtrim("scenario")) == "ac"
    return ledger.where(F.col("scenario").isNotNull() & (~is_ac | (F.col("period") < cut)))


def build_ledger(
    deliveries: DataFrame,
    fees: DataFrame,
    vintages: DataFrame,
    forecasts: DataFrame,
    register: DataFrame,
    as_of,
    floor: _dt.date = R.HISTORY_FLOOR,
) -> DataFrame:
    """All twelve branches, then the open-month cutoff on actuals."""
    spark = deliveries.sparkSession
    cut = F.trunc(F.lit(as_of), "month")
    ac = actual_lines(deliveries, fees, register, floor).where(F.col("period") < cut)
    ac = ac.withColumn("scenario", F.lit("AC"))
    fc = forecast_lines(forecasts, vintages, R.crosswalk(spark, register)).withColumn("scenario", F.lit("FC"))
    return sum_lines(ac.unionByName(fc))
