"""Running totals over keys that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import replace_table, run_folder


def running_totals(rows: DataFrame, key: str, order: list[str], amount: str, part_rows: int = 1_000_000) -> DataFrame:
    """Add ``position`` and ``running_<amount>``: each row's place within its key and the key's total up to it.

    Two passes make up the prefix sum. First the rows are dealt into ranges of ``(key, *order)``, so
    that a very common key spans many of them, and each range is summed by key. Then every range
    starts from the sums of those before it and goes on by itself. The dealt rows are written to
    shared storage in between, which fixes the ranges for both passes.

    Null amounts add nothing; the total is null as long as all amounts are. Null keys share one.
    Rows that are equal in ``order`` go by their amount.
    """
    spark, by = rows.sparkSession, [key, *order, amount]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // part_rows)
    dealt = rows.repartitionByRange(parts, *by).withColumn("part", F.spark_partition_id())
    dealt = replace_table(dealt, run_folder(spark, "running_totals"))

    sums = dealt.groupBy("part", key).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias(amount))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = sums.select("part", key, F.sum("n").over(earlier).alias("n"), F.sum(amount).over(earlier).alias(amount)).where("n > 0")
    # What came before a range goes ahead of its rows as one more row.
    both = dealt.withColumn("n", F.lit(1).cast("long")).unionByName(start.withColumn("ahead", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("part", key).orderBy(F.col("ahead").desc_nulls_last(), *order, amount).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumns({"position": F.sum("n").over(so_far), f"running_{amount}": F.sum(amount).over(so_far)})
    return both.where(F.col("ahead").isNull()).select(*rows.columns, "position", f"running_{amount}")
