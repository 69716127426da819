"""Run one ledgerlens job from the command line.

    python -m ledgerlens JOB TABLES [--param value ...] [--out PATH] [--show N]

``JOB`` is a job function of ``ledgerlens.plans`` or ``ledgerlens.streaming``
(for example ``kpi_ledger`` or ``kpi_overview``), ``TABLES`` the folder with
one Parquet dataset per source table. Extra ``--name value`` pairs become the
job's keyword parameters. The result is written as Parquet to ``--out`` or
shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = [
    "ledgerlens.plans.ledger_jobs", "ledgerlens.plans.calendar_jobs", "ledgerlens.plans.report_jobs",
    "ledgerlens.plans.quality_jobs", "ledgerlens.plans.model_jobs", "ledgerlens.plans.incremental",
    "ledgerlens.plans.history_jobs", "ledgerlens.streaming.ledger_stream", "ledgerlens.streaming.fee_month",
    "ledgerlens.streaming.closed_months", "ledgerlens.streaming.distinct_records",
]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args, rest = parser.parse_known_args(argv)
    params = {k.lstrip("-").replace("-", "_"): _value(v) for k, v in zip(rest[::2], rest[1::2])}
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.tables, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
