"""Tables kept up to date from the source rows loaded after a watermark.

A stored table has versions and a watermark record (the latest ``loaded_at``
applied and the version it produced). A run reads only rows loaded after the
watermark, merges them with the stored version in one aggregate by ledger key, and writes
a new version and only then the new watermark. A crash between the two writes
applies the same rows to the same old version on the next run, so nothing is
counted twice.

* The merged ledger stores the actuals of every month. The open month is left out of
  what is returned, never of what is stored, so its rows appear once it closes.
  ``forecasts`` carry no arrival time, so its forecast rows are built anew each time.
* The merged forecasts store sums, to which later rows add.
* The refreshed model stores ledger rows, which later exports replace.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..operators import calendar as CAL
from ..operators import ledger as L
from ..operators import rules as R
from ..operators import star as ST
from ..operators.forecast import forecast_lines
from ..sources.ledger_text import parse_period, parse_value
from ..sources.sinks import run_folder
from ..sources.tables import LEDGER_COLUMNS, read_source
from ..streaming import store
from .ledger_jobs import (ALLOCATION_FORECAST_SQL, CSV_LEDGER_LOAD_SQL, ENHANCEMENT_FORECAST_SQL,
                          FEE_TAX_FORECAST_SQL, GENERATION_FORECAST_SQL, LOADS_FORECAST_SQL, TONNAGE_FORECAST_SQL)

DEFAULT_WATERMARK = "2023-01-01T00:00:00Z"


def _instant(x) -> _dt.datetime:
    if isinstance(x, _dt.datetime):
        return x if x.tzinfo else x.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.fromisoformat(str(x).replace("Z", "+00:00"))


def read_watermark(spark: SparkSession, folder: str):
    """The stored (watermark, version) record, or None before the first run."""
    versions = store.committed_versions(spark, f"{folder}/watermark")
    if not versions:
        return None
    row = spark.read.parquet(store.version_path(f"{folder}/watermark", versions[-1])).first()
    return row["watermark"], row["version"]


def write_watermark(spark: SparkSession, folder: str, watermark, version: int) -> None:
    rec = spark.range(1).select(F.lit(watermark).cast("timestamp").alias("watermark"),
                                F.lit(version).cast("long").alias("version"))
    rec.write.mode("overwrite").parquet(store.version_path(f"{folder}/watermark", version))


def merge_new_rows(spark: SparkSession, folder: str, table: str, sources: list[DataFrame], merged: Callable,
                   upto=None, follow: Callable | None = None) -> DataFrame:
    """Bring the stored ``table`` up to date with source rows loaded after its watermark, up to ``upto`` if given.

    ``merged(stored, *new)`` makes the next version; ``stored`` is None on the first run.
    ``follow(rows, version)`` writes what depends on it, before the watermark moves.
    """
    record = read_watermark(spark, folder)
    loaded, version = F.col("loaded_at"), record[1] if record else -1
    new = F.lit(True) if record is None else loaded > F.lit(record[0])
    if upto is not None:
        new = new & (loaded <= F.lit(upto))
    rows = [s.where(new) for s in sources]
    newest = reduce(DataFrame.unionByName, [r.select("loaded_at") for r in rows]).agg(F.max("loaded_at")).first()[0]
    stored = store.read_version(spark, f"{folder}/{table}", version) if record else None
    if record and newest is None:
        return stored
    merged(stored, *rows).write.mode("overwrite").parquet(store.version_path(f"{folder}/{table}", version + 1))
    result = store.read_version(spark, f"{folder}/{table}", version + 1)
    if follow:
        follow(result, version + 1)
    write_watermark(spark, folder, upto if upto is not None else newest, version + 1)
    return result


def up_to_date(spark: SparkSession, folder: str, table: str, sources: list[DataFrame], merged: Callable, watermark,
               follow: Callable | None = None) -> DataFrame:
    """The stored ``table`` with all source rows; the first run starts it with the rows loaded up to ``watermark``."""
    if read_watermark(spark, folder) is None:
        merge_new_rows(spark, folder, table, sources, merged, _instant(watermark), follow)
    return merge_new_rows(spark, folder, table, sources, merged, follow=follow)


def added(lines: DataFrame, scenario: str, stored: DataFrame | None) -> DataFrame:
    """New ledger lines summed together with the stored sums."""
    lines = lines.withColumn("scenario", F.lit(scenario)).select(*L.KEY, "amount")
    if stored is not None:
        lines = lines.unionByName(stored.withColumnRenamed("value", "amount").select(*L.KEY, "amount"))
    return L.sum_lines(lines)


def ledger_incremental_merge(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF,
                             watermark=DEFAULT_WATERMARK, folder: str | None = None) -> DataFrame:
    """Bring the stored ledger in ``folder`` up to date; bootstrap it at ``watermark`` on first use."""
    folder = folder or run_folder(spark, "ledger_incremental_merge")
    register = read_source(spark, base, "facility_register")
    actuals = up_to_date(spark, folder, "actuals", [read_source(spark, base, t) for t in ("deliveries", "fees")],
                         lambda stored, d, f: added(L.actual_lines(d, f, register), "AC", stored), watermark)
    lines = forecast_lines(read_source(spark, base, "forecasts"), read_source(spark, base, "vintages"),
                           R.crosswalk(spark, register))
    return L.closed_months(actuals, to_date_value(as_of)).select(LEDGER_COLUMNS).unionByName(L.sum_lines(lines, "FC"))


def forecast_incremental_merge(spark: SparkSession, base: str, watermark="2022-01-01T00:00:00Z",
                               folder: str | None = None) -> DataFrame:
    """Bring the stored forecast rows of the ledger up to date; later rows, corrections included, add to earlier ones."""
    folder = folder or run_folder(spark, "forecast_incremental_merge")
    vintages, codes = read_source(spark, base, "vintages"), R.crosswalk(spark, read_source(spark, base, "facility_register"))
    return up_to_date(spark, folder, "forecasts", [read_source(spark, base, "forecast_loads")],
                      lambda stored, new: added(forecast_lines(new, vintages, codes), "FC", stored), watermark)


def newest_exports(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Each ledger row as its newest export has it; rows of one export add up, and a later export replaces them."""
    typed = changes.withColumns({"period": parse_period(F.col("period")), "value": parse_value(F.col("value"))})
    rows = typed.groupBy(*L.KEY, "loaded_at").agg(F.sum("value").alias("value"))
    if stored is not None:
        rows = rows.unionByName(stored)
    newest = rows.groupBy(*L.KEY).agg(F.max(F.struct("loaded_at", "value")).alias("newest"))
    return newest.select(*L.KEY, "newest.*").select(*LEDGER_COLUMNS, "loaded_at")


def model_incremental_refresh(spark: SparkSession, base: str, watermark="2024-01-01T00:00:00Z", as_of=R.DEFAULT_AS_OF,
                              folder: str | None = None) -> DataFrame:
    """Bring the reporting model in ``folder`` up to date from the ledger rows exported since its last refresh.

    The series dimension and the calendar of each version lie beside its facts.
    """
    folder = folder or run_folder(spark, "model_incremental_refresh")
    register = read_source(spark, base, "facility_register")

    def dimensions(rows: DataFrame, version: int) -> None:
        dates = CAL.reporting_dates(CAL.date_spine(rows, "period"), to_date_value(as_of))
        for name, table in [("series_dim", ST.series_dim(rows, register)), ("dates", CAL.with_has_actuals(dates, rows))]:
            table.write.mode("overwrite").parquet(store.version_path(f"{folder}/{name}", version))

    return up_to_date(spark, folder, "facts", [read_source(spark, base, "ledger_changes")], newest_exports, watermark,
                      dimensions)


# ---------------------------------------------------------------- SQL twins
# The same tables built from all rows at once.

FORECAST_INCREMENTAL_MERGE_SQL = (
    "WITH forecasts AS (SELECT * EXCLUDE (loaded_at) FROM forecast_loads)\n"
    + "\nUNION ALL BY NAME\n".join(f"(SELECT * FROM ({s}))" for s in (
        GENERATION_FORECAST_SQL, FEE_TAX_FORECAST_SQL, TONNAGE_FORECAST_SQL, LOADS_FORECAST_SQL,
        ALLOCATION_FORECAST_SQL, ENHANCEMENT_FORECAST_SQL)))

MODEL_INCREMENTAL_REFRESH_SQL = """
WITH typed AS ({typed}),
ranked AS (SELECT *, rank() OVER (PARTITION BY scenario, period, series_id, account, series_group, series
                                  ORDER BY loaded_at DESC) AS age FROM typed)
SELECT scenario, period, series_id, account, series_group, series, sum(value) AS value, loaded_at
FROM ranked WHERE age = 1 GROUP BY ALL
""".format(typed=CSV_LEDGER_LOAD_SQL.replace("\nFROM ledger_export", ", loaded_at\nFROM ledger_changes"))
