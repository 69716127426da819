"""The ledger built from named tables of a catalog, and published as named tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..operators import calendar as CAL
from ..operators import ledger as L
from ..operators import rules as R
from ..operators import star as ST
from ..sources.sinks import replace_table, run_folder
from ..sources.tables import SCHEMAS


def read_named(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A source table by name, with its declared columns in declared order and type."""
    return spark.table(f"{database}.{name}").select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def publish_table(df: DataFrame, database: str, name: str) -> None:
    """Replace a named table in full.

    The rows are written to a new folder first, and the name is pointed at them when they are complete, so
    readers see the old table or the new one, and a failed write changes nothing.
    """
    spark, table = df.sparkSession, f"{database}.{name}"
    path = run_folder(spark, f"published_{name}")
    replace_table(df, path)
    path = f"{path}/v=000000000000"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet", df.schema)


def publish_warehouse(spark: SparkSession, sources: str, forecasts: str, target: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Build the ledger from two databases and publish it with its reporting model in a third.

    ``sources`` holds deliveries, fees and the facility register, ``forecasts`` the editions and their values.
    ``target`` gets the tables ledger, series, facts and dates. Returns each one's rows and total value as read back.
    """
    as_of = to_date_value(as_of)
    deliveries, fees, register = (read_named(spark, sources, t) for t in ("deliveries", "fees", "facility_register"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    built = L.build_ledger(deliveries, fees, *(read_named(spark, forecasts, t) for t in ("vintages", "forecasts")), register, as_of)
    publish_table(built, target, "ledger")
    ledger = spark.table(f"{target}.ledger")
    publish_table(ST.series_dim(ledger, register), target, "series")
    publish_table(ST.fact(ledger), target, "facts")
    publish_table(CAL.with_has_actuals(CAL.reporting_dates(CAL.date_spine(ledger, "period"), as_of), ledger), target, "dates")
    found = None
    for name in ("ledger", "series", "facts", "dates"):
        table = spark.table(f"{target}.{name}")
        total = F.sum("value") if "value" in table.columns else F.lit(None).cast("double")
        row = table.agg(F.count(F.lit(1)).alias("row_count"), total.alias("value_total")).select(F.lit(name).alias("table_name"), "*")
        found = row if found is None else found.unionByName(row)
    return found
