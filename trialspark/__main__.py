"""Run one job over a folder of extracts from the command line.

    python -m trialspark list
    python -m trialspark refresh_registry /data/extracts
    python -m trialspark compare_status_share /data/extracts --show 20
    python -m trialspark drug_studies /data/extracts --output /shared/out/drug_studies

Jobs are the ``(spark, folder)`` functions of ``trialspark.jobs``.  Without
``--output`` the first rows are printed; with it the whole result is written as
Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from trialspark.jobs import analytics, audits, previews, publishing, reports, tables

MODULES = (tables, reports, audits, previews, analytics, publishing)


def available_jobs() -> dict[str, Callable]:
    """Every public ``(spark, folder)`` job by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trialspark", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the names")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from 'list' and a folder of extracts")

    from trialspark.session import build_session

    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
