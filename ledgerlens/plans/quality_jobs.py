"""Data-quality, volume and forecast-quality jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_date_value
from ..functions.text import is_one_of
from ..operators import forecast as FC
from ..operators import ledger as L
from ..operators import quality as Q
from ..operators import restatement as RS
from ..operators import rules as R
from ..operators import trends as TR
from ..operators import levels as LV
from ..operators.names import name_groups
from ..operators.sketches import month_summaries, span_estimates
from ..operators.spelling import misspelled_entities as misspelled
from ..sources.sinks import replace_table, run_folder
from ..sources.tables import read_source
from .ledger_jobs import (
    CROSSWALK_CTE, CSV_LEDGER_LOAD_SQL, GOVERNING_FORECAST_SQL, KPI_LEDGER_SQL, VINTAGE_WINDOWS_SQL,
    build_from_folder, typed_ledger,
)


def _both(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, base, "deliveries"), read_source(spark, base, "fees")


def source_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Validate sources: write passing rows and failing rows with reasons; return the failures."""
    folder = target or run_folder(spark, "source_quarantine")
    deliveries, fees = _both(spark, base)
    for name, df in (("deliveries", deliveries), ("fees", fees)):
        replace_table(Q.validated(df, name), f"{folder}/validated_{name}")
    failures = Q.quarantined(deliveries, "deliveries").unionByName(Q.quarantined(fees, "fees"))
    return replace_table(failures, f"{folder}/quarantine")


def duplicate_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, with copy counts and the amount counted twice."""
    deliveries, fees = _both(spark, base)
    return Q.duplicate_records(deliveries, "deliveries").unionByName(Q.duplicate_records(fees, "fees"))


def unmapped_values(spark: SparkSession, base: str) -> DataFrame:
    """Raw values that no classification rule recognises, with row counts."""
    return Q.unmapped_values(*_both(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and volume loaded after their month had closed, per source and month."""
    deliveries, fees = _both(spark, base)
    rows = Q.monthly_source_rows(deliveries, "deliveries").unionByName(Q.monthly_source_rows(fees, "fees"))
    return Q.late_arrivals(rows)


def entity_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Delivered tons beside billed fee units per entity and month."""
    return Q.entity_monthly_totals(*_both(spark, base))


def approx_distinct_entities(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct active entities per source and month."""
    return Q.approx_distinct_entities(*_both(spark, base))


def approx_tons_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of delivery tons per material and fiscal year."""
    return Q.approx_tons_quantiles(read_source(spark, base, "deliveries"))


def top_entities_by_tons(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The entities generating the most waste-generation tons in each fiscal year."""
    d = read_source(spark, base, "deliveries").where(F.col("year") >= R.HISTORY_FLOOR.year)
    period = month_start(F.col("year"), F.col("month"))
    rows = d.where(is_one_of("material", *R.SCOPE_MATERIALS) & F.col("entity").isNotNull()
                   & (period >= F.lit(R.HISTORY_FLOOR)))
    return Q.top_entities(rows.select(period.alias("period"), "entity", F.col("tons").alias("amount")), k)


# ---------------------------------------------------------------- ledger trends

def _ledger_actuals(spark: SparkSession, base: str, as_of) -> DataFrame:
    return build_from_folder(spark, base, as_of).where(F.col("scenario") == "AC")


def rolling_twelve_month_actuals(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Trailing twelve-month actuals per account over closed months of the exported ledger."""
    rows = L.closed_months(typed_ledger(spark, base), to_date_value(as_of))
    rows = rows.where((F.col("scenario") == "AC") & F.col("period").isNotNull())
    return TR.rolling_twelve_months(rows)


def fiscal_ytd_vs_prior(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Fiscal year-to-date actuals against the same span a year earlier, per account."""
    return TR.fiscal_ytd_vs_prior(typed_ledger(spark, base), to_date_value(as_of))


def variance_alerts(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, threshold: float = 0.10) -> DataFrame:
    """Series whose last closed month deviates from forecast beyond the threshold."""
    return TR.variance_alerts(typed_ledger(spark, base), to_date_value(as_of), threshold)


def smoothed_actuals(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed monthly actuals per account, from the ledger built on raw sources."""
    return TR.smoothed(_ledger_actuals(spark, base, to_date_value(as_of)), alpha)


def seasonal_baseline_forecast(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Trend-plus-season baseline per series for the twelve months from as_of's month."""
    as_of = to_date_value(as_of)
    return TR.seasonal_baseline(_ledger_actuals(spark, base, as_of), as_of)


def forecast_error_by_vintage(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """MAPE and bias of each governing edition against built actuals, per account."""
    register = read_source(spark, base, "facility_register")
    gov = FC.governing_forecasts(read_source(spark, base, "forecasts"),
                                 FC.vintage_windows(read_source(spark, base, "vintages")))
    lines = FC.map_codes(gov, R.crosswalk(spark, register))
    return TR.forecast_error(_ledger_actuals(spark, base, to_date_value(as_of)), lines)


def forecast_backtest(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Error of each governing edition beside that of a seasonal baseline fitted to what was known at its start."""
    windows = read_source(spark, base, "vintages")
    governing = FC.governing_forecasts(read_source(spark, base, "forecasts"), FC.vintage_windows(windows))
    lines = FC.map_codes(governing, R.crosswalk(spark, read_source(spark, base, "facility_register")))
    return TR.forecast_backtest(_ledger_actuals(spark, base, to_date_value(as_of)), lines, windows)


def vintage_revision(spark: SparkSession, base: str) -> DataFrame:
    """How each edition revised the previous edition's forecast per account and month."""
    register = read_source(spark, base, "facility_register")
    editions = read_source(spark, base, "vintages").where(F.col("start_date").isNotNull()).select(
        "vintage_id", "start_date")
    mapped = FC.map_codes(read_source(spark, base, "forecasts"), R.crosswalk(spark, register))
    return TR.vintage_revision(mapped, editions)


def edition_overlap_report(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal years governed by several qualifying editions and what each edition adds per account."""
    register = read_source(spark, base, "facility_register")
    windows = FC.vintage_windows(read_source(spark, base, "vintages"))
    gov = FC.governing_forecasts(read_source(spark, base, "forecasts"), windows)
    return TR.edition_overlaps(windows, FC.map_codes(gov, R.crosswalk(spark, register)))


def forecast_coverage(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Per account and month of the built ledger's span: actuals, governing forecast, or both."""
    return TR.coverage(build_from_folder(spark, base, to_date_value(as_of)))


def ledger_reconciliation(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Ledger built from raw sources against the exported ledger, per scenario, account and month."""
    as_of = to_date_value(as_of)
    built = build_from_folder(spark, base, as_of)
    exported = L.closed_months(typed_ledger(spark, base), as_of).where(
        F.col("period").isNotNull() & F.col("scenario").isin("AC", "FC"))
    return TR.reconcile(built, exported)


def actuals_restatement(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Each month's actuals as every monthly publication showed them, to see how late rows changed them."""
    lines = L.actual_lines(*_both(spark, base), read_source(spark, base, "facility_register"), keep=("loaded_at",))
    return RS.actuals_restatement(lines, to_date_value(as_of))


def expected_final_actuals(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Where the actuals of the last eleven closed months will end up, judged by how older months grew."""
    restated = replace_table(actuals_restatement(spark, base, as_of), run_folder(spark, "actuals_restatement"))
    return RS.expected_final_actuals(restated, to_date_value(as_of))


def misspelled_entities(spark: SparkSession, base: str) -> DataFrame:
    """Misspelled entity names with the name they stand for, and what each account books under them."""
    register = read_source(spark, base, "facility_register")
    return misspelled(L.actual_lines(*_both(spark, base), register, keep=("entity",)), register)


def entity_name_groups(spark: SparkSession, base: str, threshold: float = 0.6) -> DataFrame:
    """Private haulers' names as typed on tickets, grouped by company, with each name's tickets and tons."""
    found = name_groups(read_source(spark, base, "hauler_tickets"), "hauler", "tons", threshold)
    return found.withColumnRenamed("rows", "tickets")


def stored_entity_sketches(spark: SparkSession, base: str, lengths=(1, 3, 12), target: str | None = None) -> DataFrame:
    """Distinct entities and typical report sizes for spans of months, from stored monthly summaries."""
    summaries = month_summaries(read_source(spark, base, "deliveries"))
    return span_estimates(replace_table(summaries, target or run_folder(spark, "month_summaries")), list(lengths))


def adding_up_baselines(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Baseline forecasts for the next twelve months whose accounts, groups and series add up."""
    as_of = to_date_value(as_of)
    return LV.adding_up_baselines(_ledger_actuals(spark, base, as_of), as_of)


def actuals_level_shifts(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Months in which a series' actuals moved to a new level for good."""
    as_of = to_date_value(as_of)
    return LV.level_shifts(_ledger_actuals(spark, base, as_of), as_of)


# ---------------------------------------------------------------- SQL twins
# Plain SQL (DuckDB dialect) of the same reports, for the tests.


SOURCE_QUARANTINE_SQL = """
SELECT DISTINCT 'deliveries' AS source, delivery_id AS record_id, 'bad_period' AS reason FROM deliveries
WHERE year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12
UNION SELECT DISTINCT 'deliveries', delivery_id, 'no_value' FROM deliveries WHERE tons IS NULL
UNION SELECT DISTINCT 'fees', fee_id, 'bad_period' FROM fees WHERE submission_date IS NULL
UNION SELECT DISTINCT 'fees', fee_id, 'no_value' FROM fees WHERE units IS NULL
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT 'deliveries' AS source, delivery_id AS record_id, count(*) AS copies,
  count(DISTINCT (year, month, entity, material, origin, tons, loaded_at)) = 1 AS identical,
  min(tons) * (count(*) - 1) AS amount_counted_twice
FROM deliveries GROUP BY delivery_id HAVING count(*) > 1
UNION ALL
SELECT 'fees', fee_id, count(*),
  count(DISTINCT (submission_date, entity, rate_type, revenue_type, units, loaded_at)) = 1,
  min(units) * (count(*) - 1)
FROM fees GROUP BY fee_id HAVING count(*) > 1
"""

UNMAPPED_VALUES_SQL = """
WITH v AS (
  SELECT 'deliveries' AS table_name, 'material' AS column_name, material AS value FROM deliveries
  WHERE lower(rtrim(material)) NOT IN ('wet msw', 'dry msw', 'dry residual') OR material IS NULL
  UNION ALL SELECT 'deliveries', 'origin', origin FROM deliveries
  WHERE lower(rtrim(origin)) NOT IN ('in-district', 'out-of-district') OR origin IS NULL
  UNION ALL SELECT 'deliveries', 'entity', entity FROM deliveries WHERE entity IS NULL
  UNION ALL SELECT 'fees', 'rate_type', rate_type FROM fees
  WHERE lower(rtrim(rate_type)) NOT IN ('full et', 'tonnage fee', 'transaction fee', 'minimum fee', 'ef')
     OR rate_type IS NULL
  UNION ALL SELECT 'fees', 'revenue_type', revenue_type FROM fees
  WHERE revenue_type IS NULL OR NOT (
    lower(rtrim(revenue_type)) IN ('msw', 'res organics', 'com organics', 'clean wood', 'yard debris',
                                   'other revenue wastes')
    OR lower(rtrim(revenue_type)) LIKE '%staff' OR lower(rtrim(revenue_type)) LIKE '%auto')
  UNION ALL SELECT 'fees', 'entity', entity FROM fees WHERE entity IS NULL)
SELECT table_name, column_name, value, count(*) AS rows FROM v GROUP BY ALL
"""

_MONTHLY_ROWS = """
m AS (
  SELECT 'deliveries' AS source, make_date(year, month, 1) AS month, entity, tons AS amount,
         CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on
  FROM deliveries WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
  UNION ALL
  SELECT 'fees', CAST(date_trunc('month', submission_date) AS DATE), entity, units,
         CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
  FROM fees WHERE submission_date IS NOT NULL)
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _MONTHLY_ROWS + """
SELECT source, month, count(*) AS total_rows,
  count(*) FILTER (WHERE loaded_on > last_day(month + INTERVAL 1 MONTH)) AS late_rows,
  sum(amount) FILTER (WHERE loaded_on > last_day(month + INTERVAL 1 MONTH)) AS late_amount,
  max(loaded_on - last_day(month)) AS max_lag_days
FROM m GROUP BY source, month
"""

ENTITY_MONTHLY_TOTALS_SQL = "WITH " + _MONTHLY_ROWS + """,
d AS (SELECT lower(rtrim(entity)) AS entity_key, month, sum(amount) AS tons FROM m
      WHERE source = 'deliveries' AND entity IS NOT NULL GROUP BY ALL),
f AS (SELECT lower(rtrim(entity)) AS entity_key, month, sum(amount) AS fee_units FROM m
      WHERE source = 'fees' AND entity IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.entity_key, f.entity_key) AS entity_key, coalesce(d.month, f.month) AS month, d.tons, f.fee_units
FROM d FULL JOIN f ON d.entity_key = f.entity_key AND d.month = f.month
"""

TOP_ENTITIES_BY_TONS_SQL = """
WITH d AS (
  SELECT entity, make_date(year, month, 1) AS period, tons FROM deliveries
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND entity IS NOT NULL
    AND lower(rtrim(material)) IN ('wet msw', 'dry msw', 'dry residual')),
s AS (SELECT 'FY' || (year(period) + CASE WHEN month(period) >= 7 THEN 1 ELSE 0 END) AS fy, entity, sum(tons) AS tons
      FROM d WHERE period >= DATE '2015-07-01' GROUP BY ALL HAVING sum(tons) IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY fy ORDER BY tons DESC, entity COLLATE "C" ASC) AS rank FROM s)
SELECT fy, CAST(rank AS INTEGER) AS rank, entity, tons FROM k WHERE rank <= 10
"""

_TYPED_ROWS = "typed AS ({typed})".format(typed=CSV_LEDGER_LOAD_SQL)

ROLLING_TWELVE_MONTH_ACTUALS_SQL = "WITH " + _TYPED_ROWS + """,
ac AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS month, value FROM typed
       WHERE scenario = 'AC' AND period IS NOT NULL AND period < DATE '2024-06-01'),
mm AS (SELECT account, month, sum(value) AS ac FROM ac GROUP BY ALL),
grid AS (SELECT account, CAST(g.m AS DATE) AS month
         FROM (SELECT account, min(month) AS lo, max(month) AS hi FROM mm GROUP BY account) b,
              generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m))
SELECT g.account, g.month, mm.ac,
  (SELECT sum(x.ac) FROM mm x WHERE x.account = g.account AND x.month > g.month - INTERVAL 12 MONTH
     AND x.month <= g.month) AS r12_ac,
  (SELECT count(*) FROM mm x WHERE x.account = g.account AND x.month > g.month - INTERVAL 12 MONTH
     AND x.month <= g.month) AS months_with_data
FROM grid g LEFT JOIN mm ON mm.account = g.account AND mm.month = g.month
"""

FISCAL_YTD_VS_PRIOR_SQL = "WITH " + _TYPED_ROWS + """,
s AS (SELECT account,
        sum(value) FILTER (WHERE scenario = 'AC' AND period BETWEEN DATE '2023-07-01' AND DATE '2024-06-20') AS ytd_ac,
        sum(value) FILTER (WHERE scenario = 'AC' AND period >= DATE '2022-07-01'
                             AND period - DATE '2022-07-01' <= DATE '2024-06-20' - DATE '2023-07-01'
                             AND period < DATE '2023-07-01') AS prior_ytd_ac
      FROM typed GROUP BY account)
SELECT account, ytd_ac, prior_ytd_ac, ytd_ac - prior_ytd_ac AS change,
  CASE WHEN prior_ytd_ac <> 0 THEN (ytd_ac - prior_ytd_ac) / abs(prior_ytd_ac) END AS change_pct
FROM s
"""

VARIANCE_ALERTS_SQL = "WITH " + _TYPED_ROWS + """,
s AS (SELECT account, series_id, series, sum(value) FILTER (WHERE scenario = 'AC') AS ac,
             sum(value) FILTER (WHERE scenario = 'FC') AS fc
      FROM typed WHERE period >= DATE '2024-05-01' AND period < DATE '2024-06-01'
      GROUP BY account, series_id, series)
SELECT account, series_id, series, ac, fc, (ac - fc) / abs(fc) AS variance FROM s
WHERE ac IS NOT NULL AND fc IS NOT NULL AND fc <> 0 AND abs((ac - fc) / abs(fc)) > 0.10
"""

LEDGER_RECONCILIATION_SQL = "WITH " + _TYPED_ROWS + """,
built AS (SELECT scenario, account, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS built_value
          FROM (""" + KPI_LEDGER_SQL + """) GROUP BY ALL),
export AS (SELECT scenario, account, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS export_value
           FROM typed WHERE period IS NOT NULL AND scenario IN ('AC', 'FC')
             AND (scenario = 'FC' OR period < DATE '2024-06-01') GROUP BY ALL)
SELECT coalesce(b.scenario, e.scenario) AS scenario, coalesce(b.account, e.account) AS account,
  coalesce(b.month, e.month) AS month, b.built_value, e.export_value, b.built_value - e.export_value AS difference
FROM built b FULL JOIN export e ON b.scenario = e.scenario AND b.account = e.account AND b.month = e.month
"""

VINTAGE_REVISION_SQL = "WITH " + CROSSWALK_CTE + """,
v AS (SELECT f.vintage_id, vt.start_date, cwa.account, CAST(date_trunc('month', f.forecast_date) AS DATE) AS month,
             sum(f.series_value) AS value
      FROM forecasts f JOIN vintages vt ON f.vintage_id = vt.vintage_id JOIN cwa ON f.series_code = cwa.code
      WHERE vt.start_date IS NOT NULL GROUP BY ALL)
SELECT a.vintage_id, a.account, a.month, a.value, p.vintage_id AS previous_vintage_id, a.value - p.value AS change
FROM v a LEFT JOIN LATERAL (
  SELECT b.vintage_id, b.value FROM v b
  WHERE b.account = a.account AND b.month = a.month AND b.value IS NOT NULL
    AND (b.start_date < a.start_date OR (b.start_date = a.start_date AND b.vintage_id < a.vintage_id))
  ORDER BY b.start_date DESC, b.vintage_id DESC LIMIT 1) p ON true
"""

FORECAST_ERROR_BY_VINTAGE_SQL = "WITH " + CROSSWALK_CTE + """,
a AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS A
      FROM (""" + KPI_LEDGER_SQL + """) WHERE scenario = 'AC' GROUP BY ALL),
g AS (""" + GOVERNING_FORECAST_SQL + """),
f AS (SELECT g.vintage_id, cwa.account, CAST(date_trunc('month', g.forecast_date) AS DATE) AS month,
             sum(g.series_value) AS F
      FROM g JOIN cwa ON g.series_code = cwa.code GROUP BY ALL)
SELECT f.vintage_id, f.account, count(*) AS n_months, avg(abs(a.A - f.F) / abs(a.A)) AS mape,
  avg((f.F - a.A) / abs(a.A)) AS bias
FROM f JOIN a ON f.account = a.account AND f.month = a.month
WHERE a.A IS NOT NULL AND f.F IS NOT NULL AND a.A <> 0
GROUP BY f.vintage_id, f.account
"""

SMOOTHED_ACTUALS_SQL = """
WITH RECURSIVE ledger AS (""" + KPI_LEDGER_SQL + """),
mm AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS month, coalesce(sum(value), 0) AS y
       FROM ledger WHERE scenario = 'AC' GROUP BY ALL),
grid AS (SELECT b.account, CAST(g.m AS DATE) AS month, row_number() OVER (PARTITION BY b.account ORDER BY g.m) AS i
         FROM (SELECT account, min(month) AS lo, max(month) AS hi FROM mm GROUP BY account) b,
              generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)),
ys AS (SELECT grid.account, grid.month, grid.i, coalesce(mm.y, 0) AS y
       FROM grid LEFT JOIN mm ON grid.account = mm.account AND grid.month = mm.month),
s AS (SELECT account, month, i, y, y AS smoothed FROM ys WHERE i = 1
      UNION ALL
      SELECT ys.account, ys.month, ys.i, ys.y, 0.3 * ys.y + 0.7 * s.smoothed
      FROM s JOIN ys ON ys.account = s.account AND ys.i = s.i + 1)
SELECT account, month, y AS actual, smoothed FROM s
"""

SEASONAL_BASELINE_FORECAST_SQL = """
WITH ledger AS (""" + KPI_LEDGER_SQL + """),
m AS (SELECT account, series_id, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS y
      FROM ledger WHERE scenario = 'AC' AND series_id IS NOT NULL GROUP BY ALL HAVING sum(value) IS NOT NULL),
s AS (SELECT account, series_id, min(month) AS first FROM m GROUP BY ALL HAVING count(*) >= 24),
o AS (SELECT m.account, m.series_id, m.y, datediff('month', s.first, m.month) AS t, month(m.month) AS moy
      FROM m JOIN s USING (account, series_id)),
bm AS (SELECT account, series_id, moy, avg(t) AS tbar, avg(y) AS ybar FROM o GROUP BY ALL),
b AS (SELECT o.account, o.series_id,
             sum((o.t - bm.tbar) * (o.y - bm.ybar)) / sum(pow(o.t - bm.tbar, 2)) AS b
      FROM o JOIN bm USING (account, series_id, moy) GROUP BY ALL),
d AS (SELECT bm.account, bm.series_id, bm.moy, bm.ybar - b.b * bm.tbar AS d FROM bm JOIN b USING (account, series_id)),
a AS (SELECT account, series_id, avg(d) AS a FROM d GROUP BY ALL),
f AS (SELECT s.account, s.series_id, s.first, CAST(g.m AS DATE) AS month
      FROM s, generate_series(DATE '2024-06-01', DATE '2025-05-01', INTERVAL 1 MONTH) AS g(m))
SELECT f.account, f.series_id, f.month, b.b * datediff('month', f.first, f.month) + coalesce(d.d, a.a) AS baseline
FROM f JOIN b USING (account, series_id) JOIN a USING (account, series_id)
LEFT JOIN d ON d.account = f.account AND d.series_id = f.series_id AND d.moy = month(f.month)
"""

EDITION_OVERLAP_REPORT_SQL = "WITH " + CROSSWALK_CTE + """,
w AS (""" + VINTAGE_WINDOWS_SQL + """),
n AS (SELECT window_start, count(*) AS editions FROM w GROUP BY window_start HAVING count(*) > 1),
g AS (""" + GOVERNING_FORECAST_SQL + """)
SELECT 'FY' || (year(w.window_start) + 1) AS fy, g.vintage_id, cwa.account, n.editions, sum(g.series_value) AS value
FROM g JOIN w ON g.vintage_id = w.vintage_id JOIN n ON w.window_start = n.window_start
JOIN cwa ON g.series_code = cwa.code
GROUP BY ALL
"""

FORECAST_COVERAGE_SQL = """
WITH ledger AS (""" + KPI_LEDGER_SQL + """),
m AS (SELECT account, CAST(date_trunc('month', period) AS DATE) AS month,
             sum(value) FILTER (WHERE scenario = 'AC') AS ac, sum(value) FILTER (WHERE scenario = 'FC') AS fc,
             count(*) FILTER (WHERE scenario = 'AC') > 0 AS has_a, count(*) FILTER (WHERE scenario = 'FC') > 0 AS has_f
      FROM ledger GROUP BY ALL),
grid AS (SELECT b.account, CAST(g.m AS DATE) AS month
         FROM (SELECT account, min(month) AS lo, max(month) AS hi FROM m GROUP BY account) b,
              generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m))
SELECT grid.account, grid.month, m.ac, m.fc,
  CASE WHEN coalesce(has_a, false) AND coalesce(has_f, false) THEN 'both'
       WHEN coalesce(has_a, false) THEN 'actual only' WHEN coalesce(has_f, false) THEN 'forecast only'
       ELSE 'neither' END AS status
FROM grid LEFT JOIN m ON grid.account = m.account AND grid.month = m.month
"""

ENTITY_NAME_GROUPS_SQL = r"""
WITH RECURSIVE names AS (
  SELECT hauler AS name, trim(regexp_replace(lower(hauler), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS plain, count(*) AS tickets, sum(tons) AS tons
  FROM hauler_tickets WHERE hauler IS NOT NULL GROUP BY hauler),
sets AS (
  SELECT name, list_distinct([substr(' ' || plain || ' ', i, 3) for i in range(1, length(plain) + 1)]) AS pieces
  FROM names WHERE plain <> ''),
links AS (
  SELECT a.name AS u, b.name AS v FROM sets a JOIN sets b ON a.name <> b.name
  WHERE len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces)) >= 0.6),
reached AS (SELECT name AS u, name AS v FROM names UNION SELECT r.u, l.v FROM reached r JOIN links l ON r.v = l.u)
SELECT n.name, first(m.name ORDER BY m.tickets DESC, m.name) AS group_name, n.tickets, n.tons
FROM names n JOIN reached r ON r.u = n.name JOIN names m ON m.name = r.v
GROUP BY n.name, n.tickets, n.tons
"""
