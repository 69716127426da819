"""The actuals part of the KPI ledger, maintained from delivery and fee streams.

Both sources are classified with the same rules as the nightly build and
summed by ledger key in one streaming aggregate (update mode). Each
micro-batch upserts the changed ledger rows into a versioned table, so a late
row for an old month updates that month's row. No watermark is set: a row may
arrive any time after its month and must still count, and the aggregate's
state is one row per ledger key (periods times series), which grows with the
calendar, not with the data volume. Progress (offsets and
aggregate state) lives in the checkpoint folder: stopping and restarting the
job neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date_value
from ..operators import rules as R
from ..operators.classify import delivery_lines, fee_lines
from ..operators.ledger import KEY, closed_months
from ..sources.sinks import run_folder
from ..sources.tables import LEDGER_COLUMNS, read_source
from . import store
from .sources import read_stream


def actual_lines_stream(deliveries: DataFrame, fees: DataFrame, register: DataFrame) -> DataFrame:
    """Actual lines of every month: the open one is stored too, and hidden only from readers."""
    return delivery_lines(deliveries).unionByName(fee_lines(fees, register)).withColumn("scenario", F.lit("AC"))


def start(spark: SparkSession, deliveries: DataFrame, fees: DataFrame, register: DataFrame,
          folder: str, available_now: bool = True, keep_versions: int = 2):
    """Start the stream. Versions this run wrote are pruned to the newest ``keep_versions``.

    The newest two are always kept: a replayed batch rebuilds the newest one
    from its predecessor.
    """
    lines = actual_lines_stream(deliveries, fees, register)
    sums = lines.groupBy(*KEY).agg(F.sum("amount").alias("value")).select(LEDGER_COLUMNS)
    table = f"{folder}/ledger"
    keep = max(2, keep_versions)
    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds both the key set and the new rows; keep it so the aggregate runs once.
        batch.persist()
        try:
            store.upsert(batch.sparkSession, table, batch, KEY, batch_id, batch_id - 1 if batch_id > 0 else None)
        finally:
            batch.unpersist()
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep:
            store.drop_version(batch.sparkSession, table, written.pop(0))

    writer = (sums.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", f"{folder}/_progress"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ledger(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """The stored actuals of the months closed on ``as_of``."""
    df = store.read_version(spark, f"{folder}/ledger")
    if df is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(LEDGER_COLUMNS, ["string", "date", "string", "string", "string", "string", "double"])))
    return closed_months(df.select(LEDGER_COLUMNS), as_of)


def ledger_stream_build(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the stored actuals ledger."""
    folder = folder or run_folder(spark, "ledger_stream_build")
    q = start(spark, read_stream(spark, base, "deliveries", max_files_per_trigger),
              read_stream(spark, base, "fees", max_files_per_trigger),
              read_source(spark, base, "facility_register"), folder)
    q.awaitTermination()
    return current_ledger(spark, folder, to_date_value(as_of))
