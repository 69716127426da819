"""Data-quality and volume reports on the raw delivery and fee records.

All of them are single aggregates whose partial phase runs map-side, so a hot
record id, entity or month is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D
from ..functions.text import canonical, ends_with, is_one_of, norm
from . import rules as R
from .classify import delivery_period

SOURCES = {
    # source name -> (record id column, amount column)
    "deliveries": ("delivery_id", "tons"),
    "fees": ("fee_id", "units"),
}


def _period(df: DataFrame, source: str) -> Column:
    return delivery_period() if source == "deliveries" else F.col("submission_date")


def failure_reasons(source: str) -> Column:
    """Array of the checks a row fails: an undatable period, a missing amount."""
    if source == "deliveries":
        bad = F.col("year").isNull() | F.col("month").isNull() | ~F.col("month").between(1, 12)
    else:
        bad = F.col("submission_date").isNull()
    _, amount = SOURCES[source]
    return F.array_compact(F.array(F.when(bad, F.lit("bad_period")), F.when(F.col(amount).isNull(), F.lit("no_value"))))


def validated(df: DataFrame, source: str) -> DataFrame:
    """Rows that pass every check, with their declared columns."""
    return df.where(F.size(failure_reasons(source)) == 0)


def quarantined(df: DataFrame, source: str) -> DataFrame:
    """One row per distinct (source, record, reason) among failing rows."""
    id_col, _ = SOURCES[source]
    return df.select(
        F.lit(source).alias("source"), F.col(id_col).alias("record_id"),
        F.explode(failure_reasons(source)).alias("reason"),
    ).distinct()


def duplicate_records(df: DataFrame, source: str) -> DataFrame:
    """Record ids that occur in several rows, whether the copies agree, and the amount counted twice."""
    id_col, amount = SOURCES[source]
    # Only ids are shuffled to find the few repeated ones; whole rows are compared for those alone.
    repeated = df.groupBy(id_col).count().where("count > 1").select(id_col)
    df = df.join(repeated, id_col, "left_semi")
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy(id_col).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_versions"), F.min(amount).alias("_amount"))
    return per_id.where(F.col("copies") > 1).select(
        F.lit(source).alias("source"), F.col(id_col).alias("record_id"), F.col("copies").cast("long"),
        (F.col("_versions") == 1).alias("identical"),
        (F.col("_amount") * (F.col("copies") - 1)).alias("amount_counted_twice"),
    )


def _known_revenue() -> Column:
    names = [n for n, _ in R.TONNAGE_TYPES] + [R.SPECIAL_REVENUE]
    return is_one_of("revenue_type", *names) | ends_with("revenue_type", "Staff") | ends_with("revenue_type", "Auto")


def unmapped_values(deliveries: DataFrame, fees: DataFrame) -> DataFrame:
    """Raw values no classification rule recognises, with their row counts.

    Private hauler names are legitimate, so for entities only NULL is reported.
    """
    def checks(df: DataFrame, table: str, items: list[tuple[str, Column]]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), known.alias("known"))
                        for c, known in items])
        return df.select(F.lit(table).alias("table_name"), F.inline(arr))

    d = checks(deliveries, "deliveries", [
        ("material", F.coalesce(is_one_of("material", *R.SCOPE_MATERIALS), F.lit(False))),
        ("origin", F.coalesce(is_one_of("origin", *R.KNOWN_ORIGINS), F.lit(False))),
        ("entity", F.col("entity").isNotNull()),
    ])
    f = checks(fees, "fees", [
        ("rate_type", F.coalesce(is_one_of("rate_type", *R.FEE_RATE_TYPES), F.lit(False))),
        ("revenue_type", F.coalesce(_known_revenue(), F.lit(False))),
        ("entity", F.col("entity").isNotNull()),
    ])
    return (d.unionByName(f).where(~F.col("known"))
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def monthly_source_rows(df: DataFrame, source: str) -> DataFrame:
    """Dated rows of one source: source, month, entity, amount and UTC load date."""
    _, amount = SOURCES[source]
    return df.select(
        F.lit(source).alias("source"), F.trunc(_period(df, source), "month").alias("month"),
        "entity", F.col(amount).alias("amount"), D.utc_date(F.col("loaded_at")).alias("loaded_on"),
    ).where(F.col("month").isNotNull())


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per source and month: rows, rows loaded after the following month ended, their amount, max lag."""
    month_end = F.last_day("month")
    late = F.col("loaded_on") > F.last_day(F.add_months("month", 1))
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
        F.max(F.datediff("loaded_on", month_end)).cast("long").alias("max_lag_days"),
    )


def entity_monthly_totals(deliveries: DataFrame, fees: DataFrame) -> DataFrame:
    """Tons beside fee units per normalised entity and month.

    Each side is aggregated to (entity, month) before the join, so the join
    sees one row per key and side no matter how skewed the entities are.
    """
    def side(df: DataFrame, source: str, name: str) -> DataFrame:
        rows = monthly_source_rows(df, source).where(F.col("entity").isNotNull())
        return rows.groupBy(norm("entity").alias("entity_key"), "month").agg(F.sum("amount").alias(name))

    return side(deliveries, "deliveries", "tons").join(side(fees, "fees", "fee_units"), ["entity_key", "month"], "full")


def approx_distinct_entities(deliveries: DataFrame, fees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entity texts per source and month."""
    rows = monthly_source_rows(deliveries, "deliveries").unionByName(monthly_source_rows(fees, "fees"))
    return rows.groupBy("source", "month").agg(
        F.approx_count_distinct("entity", rsd).cast("double").alias("distinct_entities"))


def approx_tons_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of report tons per scope material and fiscal year."""
    period = delivery_period()
    rows = deliveries.where(period.isNotNull() & F.col("tons").isNotNull()
                            & is_one_of("material", *R.SCOPE_MATERIALS))
    rows = rows.select(canonical("material", R.SCOPE_MATERIALS).alias("material"),
                       D.year_label(period, "FY").alias("fy"), "tons")
    q = F.percentile_approx("tons", [0.5, 0.95], accuracy)
    return rows.groupBy("material", "fy").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "material", "fy", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def top_entities(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities (exact text) with the most tons per fiscal year, ranked without ties.

    ``rows`` carries period, entity and amount. Tons are summed per year and
    entity first, so each year's ranking sees one row per entity.
    """
    from pyspark.sql import Window

    per = rows.groupBy(D.year_label(F.col("period"), "FY").alias("fy"), "entity").agg(
        F.sum("amount").alias("tons")).where(F.col("tons").isNotNull())
    w = Window.partitionBy("fy").orderBy(F.col("tons").desc(), F.col("entity").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "fy", F.col("rank").cast("int"), "entity", "tons")
