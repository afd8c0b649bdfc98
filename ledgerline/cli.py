"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline JOB TABLE_FOLDER OUTPUT_FOLDER [--master local[8]]
    spark-submit --py-files ledgerline.zip -m ledgerline ...

``JOB`` is any function name of :mod:`ledgerline.plans.jobs`; ``--list``
prints them.  The output folder is replaced.  With ``--keep FOLDER`` streams,
the results table, the evidence log, catch-up and scoring go on from their last
run with the same folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables", nargs="?", help="folder holding NAME.parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--keep", default=None, help="lasting folder from which the job's next run goes on")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLE_FOLDER and OUTPUT_FOLDER are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    job = getattr(jobs, args.job)
    if args.keep and "keep" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")

    from ledgerline.session import build_session

    spark = build_session(app_name=f"ledgerline-{args.job}", master=args.master)
    result = job(spark, args.tables, **({"keep": args.keep} if args.keep else {}))
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
