"""Laws the calendar and the measures must obey."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D


def _py_fiscal(d: dt.date, s: int):
    fy = d.year + 1 if s > 1 and d.month >= s else d.year
    fp = (d.month - s) % 12 + 1
    start = dt.date(fy - 1 if s > 1 else fy, s, 1)
    week = ((d - dt.timedelta(d.weekday())) - (start - dt.timedelta(start.weekday()))).days // 7 + 1
    return fy, fp, (fp + 2) // 3, week


@pytest.mark.parametrize("s", range(1, 13))
def test_fiscal_columns_match_python(spark, s):
    days = spark.range(0, 366 * 30, 7).select(F.date_add(F.lit(dt.date(2000, 1, 1)), F.col("id").cast("int")).alias("d"))
    x = F.col("d")
    got = days.select("d", D.fiscal_year(x, s).alias("fy"), D.fiscal_period(x, s).alias("fp"),
                      D.fiscal_quarter(x, s).alias("fq"), D.fiscal_week(x, s).alias("fw")).collect()
    for r in got:
        assert (r.fy, r.fp, r.fq, r.fw) == _py_fiscal(r.d, s), (s, r.d)


def test_iso_columns_match_python(spark):
    days = spark.range(0, 366 * 30).select(F.date_add(F.lit(dt.date(2000, 1, 1)), F.col("id").cast("int")).alias("d"))
    x = F.col("d")
    got = days.select("d", F.weekofyear(x).alias("w"), D.iso_year(x).alias("y"), D.iso_quarter(x).alias("q")).collect()
    for r in got:
        iy, iw, _ = r.d.isocalendar()
        assert (r.y, r.w, r.q) == (iy, iw, min(4, -(-iw // 13))), r.d


def test_network_days_grow_by_one_on_business_days(spark, sf001):
    from ledgerlens.plans import calendar_jobs as J

    nd = {r.date: r.network_days for r in J.network_days(spark, sf001).collect()}
    biz = {r.date: r.is_business_day for r in J.business_days(spark, sf001).collect()}
    days = sorted(nd)
    assert nd[days[0]] == (1 if biz[days[0]] else 0)
    for a, b in zip(days, days[1:]):
        assert nd[b] - nd[a] == (1 if biz[b] else 0)


def _sums(df, keys):
    return {tuple(r[k] for k in keys): r["v"] for r in df.groupBy(*keys).agg(F.sum("value").alias("v")).collect()}


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert (x is None and y is None) or abs(x - y) <= 1e-6 * max(1.0, abs(y)), k
