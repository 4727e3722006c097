"""Command line: run the drop pipeline or a report with spark-submit.

    spark-submit -m paddock load-drop  --landing L --warehouse W --date 2021-04-18
    spark-submit -m paddock backfill   --landing L --warehouse W
    spark-submit -m paddock report NAME --landing L --output O
    spark-submit -m paddock report dominant_drivers --warehouse W --first 2010 --last 2020 --output O

``--raw`` reads delivered CSV/JSON drop folders instead of landed Parquet.
Reports are written as Parquet to ``--output`` (which must not exist yet). Era
reports and one season's standings take years, and read the stored tables of a
warehouse if one is named.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from paddock.jobs import core, reports
from paddock.plans import pipeline
from paddock.sources.landing import LandingTables, RawDropFolders


def _source(spark: SparkSession, args):
    return RawDropFolders(spark, args.landing) if args.raw else LandingTables(spark, args.landing)


def _report(name: str):
    for module in (reports, core):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-drop", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--raw", action="store_true")
        if name == "load-drop":
            p.add_argument("--date", required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--landing")
    p.add_argument("--warehouse")
    p.add_argument("--first", type=int, help="first season")
    p.add_argument("--last", type=int, help="last season")
    p.add_argument("--year", type=int, help="the season")
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"paddock {args.command}").getOrCreate()
    if args.command == "report":
        chosen = {name: getattr(args, name) for name in ("first", "last", "year") if getattr(args, name) is not None}
        if args.warehouse:
            chosen["warehouse"] = pipeline.Warehouse.at(args.warehouse)
        job = _report(args.name)
        unknown = chosen.keys() - inspect.signature(job).parameters.keys()
        if unknown or not (args.landing or args.warehouse):
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}" if unknown else "name a landing folder or a warehouse")
        job(spark, args.landing, **chosen).write.mode("error").parquet(args.output)
        return 0
    warehouse = pipeline.Warehouse.at(args.warehouse)
    source = _source(spark, args)
    if args.command == "load-drop":
        counts = pipeline.load_drop(spark, source, warehouse, args.date)
    else:
        counts = pipeline.backfill(spark, source, warehouse)
    counts.show(len(pipeline.STORED_TABLES), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
