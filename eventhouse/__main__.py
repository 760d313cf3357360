"""Command line: build the warehouse from a landing folder, or write one report.

    python -m eventhouse build  --landing DIR [--namespace NAME]
    python -m eventhouse build  --events DIR --items DIR [--multi-line] [--namespace NAME]
    python -m eventhouse load   --events DIR [--zone ZONE] [--multi-line] [--namespace NAME]
    python -m eventhouse report NAME --landing DIR --out DIR
    python -m eventhouse list

``build`` loads, consolidates, deduplicates and enriches into a namespace and
prints its load report; it takes a folder of landed tables, or two folders of
CSV files. ``load`` appends a folder of event CSV files to the period tables
at timestamp grain. ``report`` runs one report job and writes its rows as
Parquet. The session comes from ``spark-submit`` or, when run
directly, a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.plans import reports, warehouse
from eventhouse.session import ensure_namespace, fresh_namespace, local_session


def report_jobs() -> dict:
    jobs = {name[: -len("_report")]: fn for name, fn in vars(reports).items()
            if name.endswith("_report") and callable(fn)}
    jobs.update({name[: -len("_job")]: fn for name, fn in vars(warehouse).items()
                 if name.endswith("_job") and callable(fn)})
    return jobs


def session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active or local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="landing folder to the enriched wide table")
    b.add_argument("--landing", help="folder of landed tables")
    b.add_argument("--events", help="folder of event CSV files")
    b.add_argument("--items", help="folder of catalogue CSV files")
    b.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks")
    b.add_argument("--namespace")
    e = sub.add_parser("load", help="event CSV files to period tables at timestamp grain")
    e.add_argument("--events", required=True, help="folder of event CSV files")
    e.add_argument("--zone", default=DEFAULT_ZONE, help="time zone of times written without one")
    e.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks")
    e.add_argument("--namespace")
    r = sub.add_parser("report", help="write one report as Parquet")
    r.add_argument("name")
    r.add_argument("--landing", required=True)
    r.add_argument("--out", required=True)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_jobs())))
        return 0
    if args.command == "build" and not args.landing and not (args.events and args.items):
        parser.error("build needs --landing, or --events and --items")
    spark = session()
    if args.command == "load":
        ns = args.namespace or fresh_namespace(spark, "events")
        loaded = warehouse.load_from_csv(spark, args.events, ns, args.zone, args.multi_line)
        for f in loaded.report(spark).orderBy("file_name").toLocalIterator():
            print(*f, sep="\t")
        print(f"tables in {ns}: {', '.join(loaded.tables)}")
        return 0
    if args.command == "build":
        ns = ensure_namespace(spark, args.namespace) if args.namespace else fresh_namespace(spark, "wh")
        if args.landing:
            run = warehouse.build_warehouse(spark, args.landing, ns)
        else:
            run = warehouse.build_from_csv(spark, args.events, args.items, ns, args.multi_line)
        for f in run.load_report(spark).orderBy("file_name").toLocalIterator():
            print(*f, sep="\t")
        print(f"wide table: {run.namespace}.{run.wide_table}")
        return 0
    jobs = report_jobs()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see `python -m eventhouse list`")
    jobs[args.name](spark, args.landing).write.mode("errorifexists").parquet(args.out)
    print(f"wrote {args.name} to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
