"""Run one job from the command line.

    python -m visitlake JOB FOLDER [--show N | --output PATH]
    python -m visitlake load_visit_files PATH --warehouse ROOT
    python -m visitlake load_csv_files PATH --catalog FILE --warehouse ROOT
    python -m visitlake JOB --warehouse ROOT [--show N | --output PATH]
    python -m visitlake lookup_keys FOLDER --warehouse ROOT

JOB is the name of a job function in ``visitlake.plans`` or
``visitlake.streaming.runs`` (for example ``top_active_users``); FOLDER holds
the input tables. ``load_visit_files`` and ``load_profile_files`` load text export
files into the stored tables under ROOT, and ``load_csv_files`` loads CSV files with
any fields into the existing table that a JSON catalog describes. With ``--warehouse`` and no FOLDER, a job
over these tables reads them as they are; ``lookup_keys`` and ``scan_key_prefix`` take
requests from FOLDER and answer them from the stored tables. Between calls the tables are found
through the catalog that Spark is set up with, such as a Hive metastore. The
result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from visitlake.plans import loading
from visitlake.tables import Warehouse

FILE_LOADS = {"load_visit_files": loading.load_visit_files, "load_profile_files": loading.load_profile_files}

#: Jobs that read requests from a folder and answer them from stored tables.
REQUESTS = ("lookup_keys", "scan_key_prefix")

JOB_MODULES = (
    "visitlake.plans.lines",
    "visitlake.plans.loading",
    "visitlake.plans.counting",
    "visitlake.plans.enrichment",
    "visitlake.plans.keyspace",
    "visitlake.plans.reports",
    "visitlake.plans.profiles",
    "visitlake.plans.behaviour",
    "visitlake.plans.cleaning",
    "visitlake.plans.nightly",
    "visitlake.plans.upkeep",
    "visitlake.streaming.runs",
)


def find_job(name: str):
    """The job function called ``name``."""
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m visitlake", description="Run one visitlake job.")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?", help="folder of input tables, or path of the files to load")
    parser.add_argument("--warehouse", help="folder of the stored tables")
    parser.add_argument("--catalog", help="JSON catalog of the table that load_csv_files fills")
    parser.add_argument("--database", default="web_site", help="database of the stored tables (default web_site)")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    load = FILE_LOADS.get(args.job)
    if args.job == "load_csv_files":
        if not args.catalog:
            parser.error("load_csv_files needs --catalog")
        load = lambda warehouse, path: loading.load_files_by_catalog(warehouse, args.catalog, path)
    if load and not (args.folder and args.warehouse):
        parser.error(f"{args.job} needs a path and --warehouse")
    if not load and args.job not in REQUESTS and bool(args.folder) == bool(args.warehouse):
        parser.error("name either a folder of input tables or --warehouse")
    job = load or find_job(args.job)
    spark = SparkSession.builder.appName(f"visitlake {args.job}").getOrCreate()
    warehouse = Warehouse(spark, args.warehouse, args.database) if args.warehouse else None
    if load:
        result = load(warehouse, args.folder)
    elif args.job in REQUESTS:
        result = job(spark, args.folder, warehouse)
    else:
        result = job(spark, args.folder or warehouse)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
