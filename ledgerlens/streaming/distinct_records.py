"""The actuals ledger kept up to date from feeds that deliver the same records repeatedly.

Each feed drops copies of records it has seen. It remembers record ids until the feeds have moved
``copies_within`` past their load time; by then no copy can arrive any more, or it counts as late and is dropped
as well. So what the job keeps in mind depends on how much arrives in that time, not on all that ever has.

Records that are new are summed per batch and added to a versioned table. A batch that is repeated
after a crash starts from the version before it, so it is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rules as R
from ..operators.classify import delivery_lines, fee_lines
from ..operators.ledger import KEY, sum_lines
from ..sources.sinks import run_folder
from ..sources.tables import read_source
from . import store
from .ledger_stream import current_ledger
from .sources import read_stream


def start(deliveries: DataFrame, fees: DataFrame, register: DataFrame, folder: str, copies_within: str = "30 days",
          available_now: bool = True):
    """Start the stream. Of the versions that this run writes, the newest two are kept."""
    once = lambda feed, key: feed.withWatermark("loaded_at", copies_within).dropDuplicatesWithinWatermark([key])
    lines = delivery_lines(once(deliveries, "delivery_id")).unionByName(fee_lines(once(fees, "fee_id"), register))
    table, written = f"{folder}/ledger", []

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("scenario", F.lit("AC")).select(*KEY, "amount")
        before = store.read_version(spark, table, batch_id - 1)
        if before is not None:
            new = new.unionByName(before.withColumnRenamed("value", "amount").select(*KEY, "amount"))
        sum_lines(new).write.mode("overwrite").parquet(store.version_path(table, batch_id))
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            store.drop_version(spark, table, written.pop(0))

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/_progress")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_without_copies(spark: SparkSession, base: str, as_of=R.DEFAULT_AS_OF, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the actuals with every record counted once."""
    folder = folder or run_folder(spark, "stream_without_copies")
    feeds = [read_stream(spark, base, t, max_files_per_trigger) for t in ("deliveries", "fees")]
    start(*feeds, read_source(spark, base, "facility_register"), folder).awaitTermination()
    return current_ledger(spark, folder, as_of)
