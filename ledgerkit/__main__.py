"""Run one job from the command line.

    python -m ledgerkit list
    python -m ledgerkit <job> <data_dir> [--output PATH] [--format parquet|csv|json] [--show N]

With ``--output`` the result is written to a new folder at PATH; with
``--show`` the first N rows are printed; otherwise the row count is printed.
The session comes from ``spark-submit`` when run there; locally a
``local[*]`` session with the library defaults is created.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from ledgerkit import jobs
from ledgerkit.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerkit", description="Run a ledgerkit job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--output", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.job == "list":
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(names)}")
    # Under spark-submit the gateway is already running and names the master.
    master = args.master or (None if "PYSPARK_GATEWAY_PORT" in os.environ else "local[*]")
    spark = build_session(master=master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
        print(f"wrote {args.output}")
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
