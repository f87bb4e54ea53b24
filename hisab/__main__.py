"""Run one ledger job from the command line and write its result as Parquet.

    python -m hisab monthly_summary /data/tables /data/out/monthly_summary --param year=2024
    python -m hisab --list

Jobs are the functions of ``hisab.plans`` and ``hisab.streaming`` that take
(spark, folder, ...).  Parameters are passed as ``name=value``; values are
read as JSON when they parse (numbers, null, lists) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from hisab.plans import (
    batch_runs,
    cashflow_jobs,
    category_jobs,
    category_updates,
    file_imports,
    file_jobs,
    report_jobs,
    stored_tables,
)
from hisab.streaming import ledger_streams

MODULES = [cashflow_jobs, report_jobs, category_jobs, category_updates, file_jobs, batch_runs, file_imports, stored_tables, ledger_streams]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hisab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the ledger tables (<name>.parquet)")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("give a known job, a folder of tables and an output path (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    from hisab.session import build_session

    spark = build_session(args.master, app_name=f"hisab {args.job}")
    result = jobs[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
