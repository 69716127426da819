"""Actual ledger rows published once, when their month closes, with later rows booked as corrections.

A month closes at the end of the following month (UTC). Source rows loaded before that wait in a
session per ledger row, which ends when the month closes. The watermark follows ``loaded_at``, so as
soon as both feeds have moved past the end of the session, its sum is appended to the published
table and its state is dropped. A very common ledger row is spread over several sessions, which readers
add up. Rows loaded later are appended to a table of corrections.

Both tables are append-only file sinks: together with the progress kept in the folder, a restart
neither loses nor repeats a month. Rows must arrive in the order of ``loaded_at``, give or take
``disorder``. A feed at rest holds back the months that close after its last row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..operators import rules as R
from ..operators.classify import delivery_lines, fee_lines
from ..operators.ledger import KEY
from ..sources.sinks import run_folder
from ..sources.tables import LEDGER_COLUMNS, read_source
from .sources import read_stream


def closing_time(period: Column) -> Column:
    """The instant at which a period's month closes."""
    return F.timestamp_seconds(F.unix_date(F.add_months(F.trunc(period, "month"), 2)).cast("long") * 86_400)


def _lines(deliveries: DataFrame, fees: DataFrame, register: DataFrame) -> DataFrame:
    keep = ("loaded_at",)
    lines = delivery_lines(deliveries, keep=keep).unionByName(fee_lines(fees, register, keep=keep))
    return lines.withColumn("scenario", F.lit("AC")).withColumn("closes", closing_time(F.col("period")))


def start(deliveries: DataFrame, fees: DataFrame, register: DataFrame, folder: str, disorder: str = "0 seconds",
          spread: int = 16, available_now: bool = True) -> list:
    """Start both streams; returns their queries.

    Each feed has a watermark of its own, and the slower one counts, so no row comes too late
    because the other feed is ahead.
    """
    timed = _lines(deliveries.withWatermark("loaded_at", disorder), fees.withWatermark("loaded_at", disorder), register)
    # Rows loaded after the closing have no time left and are no part of any session.
    left = (F.unix_micros("closes") - F.unix_micros("loaded_at")) / 1_000_000
    waits = F.session_window("loaded_at", F.make_interval(secs=left.cast("decimal(18,6)")))
    on_time = timed.where(F.col("loaded_at") < F.col("closes"))
    published = on_time.groupBy(waits, *KEY, F.pmod(F.xxhash64("record_id"), F.lit(spread)).alias("share")).agg(F.sum("amount").alias("value"))
    late = _lines(deliveries, fees, register).where(F.col("loaded_at") >= F.col("closes"))
    queries = []
    late = late.withColumnRenamed("amount", "value").select("record_id", "loaded_at", *LEDGER_COLUMNS)
    for name, rows in (("published", published.select(LEDGER_COLUMNS)), ("corrections", late)):
        writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/{name}")
        writer = writer.option("checkpointLocation", f"{folder}/_progress/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def closed_months(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """Published rows and corrections of the months closed at the start of ``as_of``."""
    schema = ", ".join(f"{c} {'date' if c == 'period' else 'double' if c == 'value' else 'string'}" for c in LEDGER_COLUMNS)
    tables = [spark.read.schema(schema).parquet(f"{folder}/{table}").withColumn("kind", F.lit(kind))
              for kind, table in (("published", "published"), ("correction", "corrections"))]
    closed = F.trunc("period", "month") < F.add_months(F.trunc(F.lit(to_date_value(as_of)), "month"), -1)
    rows = tables[0].unionByName(tables[1]).where(closed)
    return rows.groupBy("kind", *KEY).agg(F.sum("value").alias("value")).select("kind", *LEDGER_COLUMNS)


def closed_month_stream(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streams over everything available, then return what the closed months show."""
    folder = folder or run_folder(spark, "closed_month_stream")
    feeds = [read_stream(spark, base, t, max_files_per_trigger) for t in ("deliveries", "fees")]
    for query in start(*feeds, read_source(spark, base, "facility_register"), folder):
        query.awaitTermination()
    return closed_months(spark, folder, as_of)
