"""Run one job from the command line and store its result.

    python -m effortlens <job> <export_folder> <output_folder> [--format parquet|csv|json]
    python -m effortlens timesheet_run <export_folder> <output_folder> --name "Ada" --year 2024 --month 3
    python -m effortlens --list

The job names are those of effortlens.plans.jobs (run_<job>). The output is written
with Spark, so the command works the same with spark-submit on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from effortlens.plans import jobs


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="effortlens", description="Run an effortlens job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. time_ledger")
    parser.add_argument("data_dir", nargs="?", help="folder with the export tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--year", type=int, help="calendar year, for reports and timesheets")
    parser.add_argument("--month", type=int, help="month of the year, for timesheets")
    parser.add_argument("--name", help="person, for timesheets")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    run = getattr(jobs, f"run_{args.job}")
    options = {k: v for k in ("name", "year", "month") if (v := getattr(args, k)) is not None}
    for option in options.keys() - inspect.signature(run).parameters.keys():
        parser.error(f"{args.job} takes no --{option}")
    builder = SparkSession.builder.appName(f"effortlens {args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch command needs no web page; pass --conf spark.ui.enabled=true to get one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = run(spark, args.data_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    elif args.format == "json":
        writer.json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
