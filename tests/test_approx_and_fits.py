"""Approximate reports stay within their error bounds; fitted trends match an independent fit."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.plans import quality_jobs as J
from ledgerlens.sources.tables import read_source


def test_approx_distinct_entities_within_five_percent(spark, sf001):
    got = J.approx_distinct_entities(spark, sf001)
    d, f = read_source(spark, sf001, "deliveries"), read_source(spark, sf001, "fees")
    rows = Q.monthly_source_rows(d, "deliveries").unionByName(Q.monthly_source_rows(f, "fees"))
    exact = rows.groupBy("source", "month").agg(F.countDistinct("entity").alias("exact"))
    j = got.join(exact, ["source", "month"], "full").collect()
    assert j and all(r.exact is not None and r.distinct_entities is not None for r in j)
    assert all(abs(r.distinct_entities - r.exact) <= 0.05 * r.exact for r in j)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = {(r.material, r.fy): r for r in J.approx_tons_quantiles(spark, sf001).collect()}
    d = read_source(spark, sf001, "deliveries").toPandas()
    d = d[d.year.notna() & d.month.between(1, 12) & d.tons.notna()]
    mat = d.material.str.rstrip(" ").str.lower()
    names = {"wet msw": "Wet MSW", "dry msw": "Dry MSW", "dry residual": "Dry residual"}
    d = d[mat.isin(names)].assign(material=mat.map(names))
    d["fy"] = "FY" + (d.year + (d.month >= 7)).astype(int).astype(str)
    assert len(got) == d.groupby(["material", "fy"]).ngroups
    for (m, fy), g in d.groupby(["material", "fy"]):
        r = got[(m, fy)]
        v = np.sort(g.tons.to_numpy())
        n = len(v)
        assert r.n == n
        for q, p in [(0.5, r.p50), (0.95, r.p95)]:
            lo, hi = np.searchsorted(v, p, "left") + 1, np.searchsorted(v, p, "right")
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1, (m, fy, q)
