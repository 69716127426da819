"""The command-line runner finds jobs and turns parameters into Python values."""

import pytest

from ledgerlens.__main__ import _value, find_job
from ledgerlens.plans import report_jobs


def test_find_job():
    assert find_job("kpi_overview") is report_jobs.kpi_overview
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_values():
    assert _value("12") == 12 and _value("0.1") == 0.1 and _value("true") is True
    assert _value("FY2024") == "FY2024" and _value("2024-06-20") == "2024-06-20"


def test_runs_a_job(spark, sf0001, capsys):
    from ledgerlens.__main__ import main

    main(["kpi_overview", sf0001, "--year", "FY2023", "--show", "3"])
    assert "FY2023" in capsys.readouterr().out


def test_writes_a_job_result(spark, sf0001):
    import os
    import tempfile

    from ledgerlens.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "overview")
    main(["kpi_overview", sf0001, "--year", "FY2023", "--out", out])
    assert spark.read.parquet(out).count() == report_jobs.kpi_overview(spark, sf0001, year="FY2023").count()
