"""Command line: run one job over a data folder.

    python -m adsentry list
    python -m adsentry run fraud_detection_batch /data/capture --output /data/out/alerts
    python -m adsentry run ctr /data/capture --show 20
    python -m adsentry run activity_stats_enrichment /data/capture --explain

With ``--output`` the result is written as Parquet to a new folder; otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from adsentry.plans import analysis, dashboard, detection, messages
from adsentry.session import build_session

_PLAN_MODULES = [detection, analysis, dashboard, messages]


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, data_dir)`` job of the plan modules."""
    found = {}
    for module in _PLAN_MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
                continue
            if list(inspect.signature(value).parameters) == ["spark", "data_dir"]:
                found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adsentry", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    run.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(f"adsentry-{args.job}", args.master)
    result = available[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
