"""Command line: run one job over a data folder and write or show its result.

    python -m canvass call_list /data/leads --out /data/out/call_list
    spark-submit --master yarn canvass/cli.py leads_by_area /data/leads --out /data/marts/area

``--format`` is ``parquet`` (default), ``csv`` or ``show``. The session is
the one ``spark-submit`` provides, or a local one with ``--master``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from canvass import jobs

JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="canvass", description="Run one canvass job.")
    p.add_argument("job", choices=JOB_NAMES)
    p.add_argument("data_dir", help="folder holding the input tables as NAME.parquet")
    p.add_argument("--out", help="output folder (required unless --format show)")
    p.add_argument("--format", choices=["parquet", "csv", "show"], default="parquet")
    p.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    p.add_argument("--rows", type=int, default=20, help="rows to print with --format show")
    args = p.parse_args(argv)
    if args.format != "show" and not args.out:
        p.error("--out is required unless --format show")
    return args


def main(argv=None, spark=None) -> int:
    args = parse_args(argv)
    if spark is None:
        from canvass.session import build_session
        spark = build_session(args.master, f"canvass-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.format == "show":
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        result.write.mode("errorifexists").option("header", "true").csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
