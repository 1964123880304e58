"""Command line for scheduled runs: ``spark-submit -m martflow`` or ``python -m martflow``.

Examples::

    python -m martflow daily    --source /landed --warehouse hdfs:///wh --day 2025-06-30 \\
                                --first-day 2025-06-01
    python -m martflow backfill --source /landed --warehouse hdfs:///wh \\
                                --from 2025-06-01 --to 2025-06-30 --first-day 2025-06-01
    python -m martflow bootstrap --source /landed --warehouse hdfs:///wh --day 2025-06-15 \\
                                --first-day 2025-06-01
    python -m martflow export   --warehouse hdfs:///wh --url jdbc:mysql://db/reports --property user=etl
    python -m martflow query active_devices --source /landed --day 2025-06-30
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martflow.functions.dates import to_day
from martflow.plans import jobs, queries
from martflow.sources.export import upsert_jdbc
from martflow.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="martflow", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "bootstrap"):
        c = sub.add_parser(name)
        c.add_argument("--source", required=True, help="folder of landed tables")
        c.add_argument("--warehouse", required=True, help="warehouse root on shared storage")
        c.add_argument("--first-day", required=True, help="first day of the landed window")
        if name == "backfill":
            c.add_argument("--from", dest="start", required=True)
            c.add_argument("--to", dest="end", required=True)
        else:
            c.add_argument("--day", required=True)
        if name == "daily":
            c.add_argument("--catalog", action="store_true", help="also store the catalogue tables")
    e = sub.add_parser("export", help="upsert stored report histories into a database")
    e.add_argument("--warehouse", required=True)
    e.add_argument("--url", required=True, help="JDBC address of the report database")
    e.add_argument("--property", action="append", default=[], help="connection property, as name=value")
    e.add_argument("--report", action="append", help="a report to export; default: " + ", ".join(jobs.EXPORTED))
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--day")
    q.add_argument("--rows", type=int, default=20, help="rows to show")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"martflow-{args.command}").getOrCreate()
    if args.command == "query":
        getattr(queries, args.name)(spark, args.source, args.day).show(args.rows, truncate=False)
        return 0
    wh = Warehouse(spark, args.warehouse)
    if args.command == "export":
        properties = dict(p.split("=", 1) for p in args.property)
        jobs.export_reports(wh, lambda rows, name: upsert_jdbc(rows, args.url, name, "dt", properties),
                            tuple(args.report or jobs.EXPORTED))
        return 0
    first = to_day(args.first_day)
    if args.command == "daily":
        jobs.daily_run(spark, args.source, wh, to_day(args.day), first, catalog=args.catalog).show()
    elif args.command == "backfill":
        start, end = to_day(args.start), to_day(args.end)
        jobs.backfill_days(spark, args.source, wh, start, end, first).show((end - start).days + 1)
    else:
        jobs.bootstrap_until(spark, args.source, wh, first, to_day(args.day))
    return 0


if __name__ == "__main__":
    sys.exit(main())
