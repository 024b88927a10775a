"""Command line: run one job over a folder of tables.

    python -m ordertrace order_journey /data/extracts --out /data/journey --format parquet
    python -m ordertrace order_summary /data/extracts --show 20
    python -m ordertrace --list

The job names are the functions of ``ordertrace.jobs``.  Results are written
with Spark's writers (any format Spark supports) or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ordertrace import jobs
from ordertrace.session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"] and not name.startswith("_"):
            if name not in ("sources", "raw_table"):
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordertrace", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: the cluster's, or local[*])")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("source_dir is required")
    spark = build_session(args.master, app_name=f"ordertrace-{args.job}")
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
