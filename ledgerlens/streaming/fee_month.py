"""Monthly fee totals per rate type, maintained from the fee stream.

A row is too late when it was loaded (UTC date) more than ``late_days`` days
after the last day of its submission month; too-late and undated rows never
enter the totals and go to a side table instead. Lateness depends only on the
row itself, so the result does not depend on how rows are split into batches.
The aggregate's state is one row per month and rate type, so the totals are
emitted in complete mode; an event-time watermark would not help, because
lateness is judged per row against its own month rather than against the
stream's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.text import canonical
from ..operators import rules as R
from ..sources.sinks import run_folder
from . import store
from .sources import read_stream

KEYS = ["month", "rate_type"]


def classify_arrivals(fees: DataFrame, late_days: int = 90) -> DataFrame:
    month = F.trunc("submission_date", "month")
    late = F.datediff(utc_date(F.col("loaded_at")), F.last_day(month)) > late_days
    return fees.withColumns({
        "month": month,
        "set_aside": F.when(F.col("submission_date").isNull(), "undated").when(late, "too_late"),
    })


def monthly_totals(on_time: DataFrame) -> DataFrame:
    return on_time.groupBy("month", canonical("rate_type", R.REPORTED_RATE_TYPES).alias("rate_type")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"))


def start(spark: SparkSession, fees_stream: DataFrame, folder: str, late_days: int = 90,
          available_now: bool = True):
    """Start the two streaming queries (totals, side table); returns them."""
    rows = classify_arrivals(fees_stream, late_days)
    side = (rows.where(F.col("set_aside").isNotNull()).writeStream.format("parquet")
            .option("path", f"{folder}/set_aside").option("checkpointLocation", f"{folder}/_progress/set_aside"))
    totals = monthly_totals(rows.where(F.col("set_aside").isNull()))

    written: list[int] = []

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every (month, rate type) total. They become the table's next version,
        # so a failed write leaves the one before as it was.
        batch.write.mode("overwrite").parquet(store.version_path(f"{folder}/totals", batch_id))
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            store.drop_version(batch.sparkSession, f"{folder}/totals", written.pop(0))

    main = (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
            .option("checkpointLocation", f"{folder}/_progress/totals"))
    if available_now:
        side, main = side.trigger(availableNow=True), main.trigger(availableNow=True)
    return main.start(), side.start()


def fee_month_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Run the stream over everything available, then return the monthly totals table."""
    folder = folder or run_folder(spark, "fee_month_stream")
    q_main, q_side = start(spark, read_stream(spark, base, "fees"), folder)
    q_main.awaitTermination()
    q_side.awaitTermination()
    return store.read_version(spark, f"{folder}/totals").select("month", "rate_type", "rows", "units")
