"""Jobs that look back: forecasts and labels as they once were, running totals, and what drove a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..functions.text import norm
from ..operators import forecast as FC
from ..operators import history as H
from ..operators import rules as R
from ..operators.classify import delivery_lines
from ..operators.drivers import change_drivers
from ..operators.running import running_totals
from ..sources.tables import read_source
from .ledger_jobs import CROSSWALK_CTE, GOVERNING_FORECAST_SQL


def forecast_known_at(spark: SparkSession, base: str) -> DataFrame:
    """The official forecast of each account and month as it stood at the start of every month until then."""
    keep = ("loaded_at",)
    governing = FC.governing_forecasts(read_source(spark, base, "forecast_loads"), FC.vintage_windows(read_source(spark, base, "vintages")), keep)
    return H.forecast_known_at(FC.map_codes(governing, R.crosswalk(spark, read_source(spark, base, "facility_register")), keep=keep))


def label_history(spark: SparkSession, base: str) -> DataFrame:
    """From when to when each series id carried which labels, and how many exported rows fall into each span."""
    return H.label_history(read_source(spark, base, "ledger_changes"))


def running_entity_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each entity's delivered tons so far, report by report in order of arrival."""
    rows = read_source(spark, base, "deliveries").select(norm("entity").alias("entity_key"), "delivery_id", "loaded_at", "tons")
    return running_totals(rows, "entity_key", ["loaded_at", "delivery_id"], "tons").select(
        "entity_key", "position", "delivery_id", "loaded_at", "tons", "running_tons")


def variance_drivers(spark: SparkSession, base: str, month="2024-05-01", share: float = 0.01) -> DataFrame:
    """Which entities, materials and origins, alone or together, moved a month's generated waste from a year before."""
    month, dims = to_date_value(month), ["entity", "material", "origin"]
    deliveries = read_source(spark, base, "deliveries").where(F.col("year").isin(month.year, month.year - 1))
    lines = delivery_lines(deliveries, accounts=[R.WASTE_GENERATION], keep=tuple(dims))
    lines = lines.where(F.col("period").isin(month, month.replace(year=month.year - 1)))
    lines = lines.select("period", "amount", *[norm(d).alias(d) for d in dims])
    return change_drivers(lines, dims, F.col("period") == F.lit(month), "amount", share).select(
        "fixed_by", *dims, F.col("now").alias("tons"), F.col("before").alias("prior_tons"), "change")


# ---------------------------------------------------------------- the same in plain SQL (DuckDB dialect)

FORECAST_KNOWN_AT_SQL = "WITH " + CROSSWALK_CTE + """,
g AS ({governing}),
rows AS (SELECT cwa.account, CAST(date_trunc('month', g.forecast_date) AS DATE) AS month, g.series_value, g.loaded_at AT TIME ZONE 'UTC' AS loaded_at
         FROM g JOIN cwa ON g.series_code = cwa.code),
starts AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 MONTH)) AS DATE) AS known_at)
SELECT account, month, known_at, sum(series_value) AS value
FROM rows JOIN starts ON known_at <= month AND loaded_at < known_at
GROUP BY ALL
""".format(governing=GOVERNING_FORECAST_SQL.replace("f.series_value\nFROM forecasts f", "f.series_value, f.loaded_at\nFROM forecast_loads f"))

LABEL_HISTORY_SQL = """
WITH exports AS (SELECT DISTINCT series_id, loaded_at FROM ledger_changes),
sets AS (SELECT series_id, account, series_group, series, loaded_at, count(*) AS facts FROM ledger_changes GROUP BY ALL),
steps AS (
  SELECT s.*, (SELECT max(e.loaded_at) FROM exports e WHERE e.series_id IS NOT DISTINCT FROM s.series_id AND e.loaded_at < s.loaded_at) AS before,
    (SELECT min(e.loaded_at) FROM exports e WHERE e.series_id IS NOT DISTINCT FROM s.series_id AND e.loaded_at > s.loaded_at) AS after,
    lag(loaded_at) OVER w AS own_before
  FROM sets s WINDOW w AS (PARTITION BY series_id, account, series_group, series ORDER BY loaded_at)),
spans AS (
  SELECT *, sum(CASE WHEN own_before IS NULL OR own_before <> before THEN 1 ELSE 0 END)
    OVER (PARTITION BY series_id, account, series_group, series ORDER BY loaded_at) AS span FROM steps)
SELECT series_id, account, series_group, series, min(loaded_at) AS valid_from,
  CAST(nullif(max(coalesce(after, TIMESTAMPTZ '9999-01-01')), TIMESTAMPTZ '9999-01-01') AS TIMESTAMPTZ) AS valid_to, sum(facts) AS facts
FROM spans GROUP BY series_id, account, series_group, series, span
"""

RUNNING_ENTITY_TOTALS_SQL = """
SELECT lower(rtrim(entity)) AS entity_key, row_number() OVER w AS position, delivery_id, loaded_at, tons, sum(tons) OVER w AS running_tons
FROM deliveries
WINDOW w AS (PARTITION BY lower(rtrim(entity)) ORDER BY loaded_at, delivery_id ROWS UNBOUNDED PRECEDING)
"""

VARIANCE_DRIVERS_SQL = """
WITH d AS (
  SELECT lower(rtrim(entity)) AS entity, lower(rtrim(material)) AS material, lower(rtrim(origin)) AS origin,
    CASE WHEN year = 2024 THEN tons END AS now, CASE WHEN year = 2023 THEN tons END AS before
  FROM deliveries WHERE month = 5 AND year IN (2023, 2024) AND lower(rtrim(material)) IN ('wet msw', 'dry msw', 'dry residual')),
found AS (
  SELECT concat_ws('+', CASE WHEN grouping(entity) = 0 THEN 'entity' END, CASE WHEN grouping(material) = 0 THEN 'material' END,
      CASE WHEN grouping(origin) = 0 THEN 'origin' END) AS fixed_by,
    entity, material, origin, coalesce(sum(now), 0) AS tons, coalesce(sum(before), 0) AS prior_tons
  FROM d GROUP BY CUBE (entity, material, origin))
SELECT *, tons - prior_tons AS change FROM found
WHERE fixed_by <> '' AND abs(tons - prior_tons) >= 0.01 * abs(coalesce((SELECT sum(before) FROM d), 0))
"""
