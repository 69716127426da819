"""Forecast editions: which edition governs which dates, and how codes map to series.

An edition qualifies when its name contains ``Annual`` or ``Fall`` (any case)
and it has a start date. An edition starting in year Y governs the fiscal year
from Y+1-07-01 to Y+2-06-01, both inclusive. Two qualifying editions of one
year both count, and forecasts dated 2-30 June of the last year fall outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import rules as R

FORECAST_COLUMNS = ["vintage_id", "forecast_date", "series_code", "series_value"]


def vintage_windows(vintages: DataFrame, fy_start_month: int = R.FY_START_MONTH) -> DataFrame:
    """Qualifying editions with the window of dates each one governs."""
    start_year = F.year("start_date")
    return vintages.where(
        (F.col("vintage_name").ilike("%annual%") | F.col("vintage_name").ilike("%fall%"))
        & F.col("start_date").isNotNull()
    ).select(
        "vintage_id",
        F.make_date(start_year + 1, F.lit(fy_start_month), F.lit(1)).alias("window_start"),
        # A year that begins in January also ends in the year in which it starts.
        (F.make_date(start_year + 2, F.lit(fy_start_month - 1), F.lit(1)) if fy_start_month > 1
         else F.make_date(start_year + 1, F.lit(12), F.lit(1))).alias("window_end"),
    )


def governing_forecasts(forecasts: DataFrame, windows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forecast rows of a qualifying edition dated inside that edition's window, with source columns ``keep``."""
    w = windows.withColumnRenamed("vintage_id", "w_vintage_id")
    joined = forecasts.join(
        w,
        (forecasts["vintage_id"] == w["w_vintage_id"])
        & forecasts["forecast_date"].between(w["window_start"], w["window_end"]),
        "inner",
    )
    return joined.select(*FORECAST_COLUMNS, *keep)


def map_codes(forecasts: DataFrame, code_map: DataFrame, accounts: list[str] | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per forecast row and mapped series, with source columns ``keep``; unmapped and NULL codes drop out."""
    cw = code_map if accounts is None else code_map.where(F.col("account").isin(accounts))
    return forecasts.join(cw, "series_code", "inner").select(
        "vintage_id", "forecast_date", "series_code", "account", "series_id",
        "series_group", "series", "series_value", *keep,
    )


def forecast_lines(
    forecasts: DataFrame, vintages: DataFrame, code_map: DataFrame, accounts: list[str] | None = None
) -> DataFrame:
    """Ledger lines of the governing forecasts, in the same shape as the actual lines."""
    gov = governing_forecasts(forecasts, vintage_windows(vintages))
    return map_codes(gov, code_map, accounts).select(
        F.lit(None).cast("long").alias("record_id"),
        F.col("forecast_date").alias("period"),
        "account", "series_id", "series_group", "series",
        F.col("series_value").alias("amount"),
    )
