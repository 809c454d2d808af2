"""Run one report or job from the command line.

    python -m bizlens --list
    python -m bizlens sales_by_customer /data/business --show 20
    python -m bizlens sales_by_customer /data/business --output /data/reports/sales_by_customer
    python -m bizlens query_orders /data/business --with '{"status": "shipped", "date_from": "2026-04-01"}'
    python -m bizlens nightly_stock_load /data/business --with '{"target": "/data/stock"}'

With ``--output`` the result is written as a new version below that folder
(readers take the newest committed version); otherwise rows are printed.
``--with`` passes a report's filters, or the folder a job keeps its tables in.
The same module works as the main file of ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bizlens.plans import jobs, reports
from bizlens.session import build_session
from bizlens.sources import store
from bizlens.streaming import jobs as streams

Runner = Callable[..., DataFrame]


def runnable() -> dict[str, Runner]:
    """Every function of the report, job and streaming modules that takes (spark, base_dir) and, at most, options."""
    found: dict[str, Runner] = {}
    for module in (reports, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and params[2:] in ([], ["filters"], ["target"]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    available = runnable()
    parser = argparse.ArgumentParser(prog="bizlens", description="Run a bizlens report or job.")
    parser.add_argument("name", nargs="?", choices=sorted(available), help="report or job to run")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--with", dest="options", type=json.loads, default={}, help="filters or target as a JSON object")
    parser.add_argument("--output", help="write the result as a new version below this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[:1]
            print(f"{name}{': ' + summary[0] if summary else ''}")
        return
    if not args.base_dir:
        parser.error("base_dir is required")
    spark = build_session(master=args.master)
    result = available[args.name](spark, args.base_dir, **args.options)
    if args.output:
        print(store.write_version(result, args.output))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
