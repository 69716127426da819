"""Plan shape: one scan per source, filters at the scan, broadcast lookups, no Python in the ledger."""

import contextlib
import io

import re
from ledgerlens.plans import quality_jobs as QJ


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_skewed_join_is_preaggregated(spark, sf001):
    plan = _plan(QJ.entity_monthly_totals(spark, sf001))
    head = plan.split("\n\n")[0]
    # both sides are aggregated (partial + final) below the full outer join
    assert head.count("HashAggregate") >= 4


def test_no_python_runs_in_tasks(spark, sf001):
    for job in [QJ.seasonal_baseline_forecast, QJ.smoothed_actuals, QJ.forecast_error_by_vintage]:
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "Pandas" not in plan, job.__name__
