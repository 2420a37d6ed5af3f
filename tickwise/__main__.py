"""Run one job and write its result: ``python -m tickwise JOB TABLES_FOLDER OUT_FOLDER``.

``JOB`` is any function name in ``tickwise.jobs`` (``golden_legs``,
``daily_load``, ``stream_ingest``, ...). The result is written as Parquet to
``OUT_FOLDER`` (replacing it). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickwise import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output folder (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--keep", metavar="FOLDER", help="folder for tables that loads and the stream continue from in the next run")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables or not args.out:
        parser.error("give a job name from --list, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"tickwise-{args.job}").getOrCreate()
    if args.keep:
        spark.conf.set("spark.tickwise.tables.dir", args.keep)
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
