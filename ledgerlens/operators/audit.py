"""Refresh stamps for model loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_wall_clock(instant: str | _dt.datetime) -> _dt.datetime:
    """A naive UTC datetime from an ISO instant such as '2024-06-20T12:00:00Z'."""
    if isinstance(instant, str):
        instant = _dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is not None:
        instant = instant.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return instant


def refresh_stamp(loaded: DataFrame, instant, zone: str = "America/Los_Angeles") -> DataFrame:
    """One row: local refresh time, its date and time of day, the caption and the rows loaded.

    The conversion runs on TIMESTAMP_NTZ values with named zones, so daylight
    time follows the zone's rules and the session time zone plays no part.
    """
    utc = F.lit(utc_wall_clock(instant)).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        local.alias("refreshed_at"),
        F.to_date(local).alias("refresh_date"),
        F.date_format(local, "HH:mm:ss").alias("refresh_time"),
        F.concat(F.lit("Last refresh: "), F.date_format(local, "M/d/yyyy h:mm:ss a")).alias("caption"),
        F.col("rows_loaded").cast("long"),
    )
