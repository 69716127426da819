"""The streaming ledger survives a restart and ends where the batch build ends."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.sources.tables import read_source
from ledgerlens.streaming import fee_month
from ledgerlens.operators.ledger import KEY


def _stage(spark, src, dst, name, parts):
    """Split a table into ``parts`` arrivals in load order; returns one writer per arrival.

    Each writer appends one more file to the table's folder, as a loader would.
    """
    rows = read_source(spark, src, name).withColumn("_k", F.ntile(parts).over(Window.orderBy("loaded_at"))).cache()

    def write(k):
        rows.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(
            os.path.join(dst, f"{name}.parquet"))
    return [lambda k=k: write(k) for k in range(1, parts + 1)]


def _same(a, b):
    ka = {tuple(r[k] for k in KEY): r.value for r in a.collect()}
    kb = {tuple(r[k] for k in KEY): r.value for r in b.collect()}
    assert ka.keys() == kb.keys()
    for k, v in ka.items():
        w = kb[k]
        assert (v is None and w is None) or abs(v - w) <= 1e-6 * max(1.0, abs(w)), k


def test_fee_month_stream_matches_batch(spark, sf0001):
    from ledgerlens.functions.dates import utc_date

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = fee_month.fee_month_stream(spark, sf0001, folder)
    fees = read_source(spark, sf0001, "fees")
    rows = fee_month.classify_arrivals(fees)
    want = fee_month.monthly_totals(rows.where(F.col("set_aside").isNull()))
    def keyed(df):
        return {(r.month, r.rate_type): (r.rows, r.units) for r in df.collect()}

    assert keyed(got) == keyed(want)
    aside = spark.read.parquet(os.path.join(folder, "set_aside"))
    late = fees.where(F.col("submission_date").isNull() | (
        F.datediff(utc_date(F.col("loaded_at")), F.last_day(F.trunc("submission_date", "month"))) > 90))
    assert aside.count() == late.count()


def test_fee_month_stream_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    writers = _stage(spark, sf0001, base, "fees", 4)
    for w in writers[:2]:
        w()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fee_month.fee_month_stream(spark, base, folder)
    for w in writers[2:]:
        w()
    got = fee_month.fee_month_stream(spark, base, folder)
    fees = read_source(spark, sf0001, "fees")
    want = fee_month.monthly_totals(fee_month.classify_arrivals(fees).where(F.col("set_aside").isNull()))

    def keyed(df):
        return {(r.month, r.rate_type): (r.rows, round(r.units, 6) if r.units is not None else None)
                for r in df.collect()}

    assert keyed(got) == keyed(want)
    aside = spark.read.parquet(os.path.join(folder, "set_aside"))
    assert aside.count() == fee_month.classify_arrivals(fees).where(F.col("set_aside").isNotNull()).count()
