"""Command line: run one job over a folder of source tables.

    python -m aerowx list
    python -m aerowx run storm_survival_rate --data /data/flights
    python -m aerowx run flights_weather_enrich --data /data/flights --output /out/enriched --format parquet

A job is any function of ``(spark, folder)`` in the job modules below.
Without ``--output`` the first rows are printed; with it the whole result
is written (replacing what is there).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "aerowx.plans.etl_jobs",
    "aerowx.plans.elt_jobs",
    "aerowx.plans.profile_jobs",
    "aerowx.plans.quality_jobs",
    "aerowx.plans.load_jobs",
    "aerowx.plans.star_jobs",
    "aerowx.plans.delay_risk",
    "aerowx.streaming.jobs",
]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != name or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[fname] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerowx")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet sources")
    run.add_argument("--output", help="write the whole result here instead of printing")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master; default: the session's own")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m aerowx list'", file=sys.stderr)
        return 2

    from aerowx.session import build_session
    spark = build_session(master=args.master) if args.master else build_session()
    df = jobs[args.job](spark, args.data)
    if args.output:
        writer = df.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
