"""Command line: run one job over a folder of exports.

    python -m shoplake list
    python -m shoplake run revenue_by_category_year /data/exports --out /data/reports/rev_year
    python -m shoplake run order_volume /data/exports --show 20

Without --out the result is printed. The session comes from spark-submit or,
when run directly, from :func:`shoplake.session.build_session`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplake import jobs
from shoplake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("export_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see `python -m shoplake list`")
    spark = build_session(args.master)
    result = found[args.job](spark, args.export_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
