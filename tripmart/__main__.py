"""Command line: refresh the layers, or run one named job over a folder of tables.

    python -m tripmart refresh --root ROOT --zones ZONES.csv TRIPS [TRIPS ...]
    python -m tripmart reports --root ROOT
    python -m tripmart job daily_trip_summary --tables DIR [--out OUT_PATH] [--show 20]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripmart import jobs
from tripmart.plans import layers, reporting


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold, auditing each layer")
    refresh.add_argument("--root", required=True, help="folder of the versioned tables and audit log")
    refresh.add_argument("--zones", required=True, help="zone lookup, CSV with a header or Parquet")
    refresh.add_argument("trips", nargs="+", help="trip sources in load order; each is one file layout")
    reports = sub.add_parser("reports", help="write and publish the twelve business reports from current silver")
    reports.add_argument("--root", required=True, help="folder of the versioned tables")
    job = sub.add_parser("job", help="run one job over a folder of source tables")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True, help="folder holding taxi_trips.parquet and friends")
    job.add_argument("--out", help="write the result as Parquet here instead of showing it")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "refresh":
        outcome = layers.refresh(layers.Lakehouse(spark, args.root), args.trips, args.zones, raise_on_failure=False)
        print(f"attempted {', '.join(outcome.steps)}; {'failed: ' + str(outcome.error) if outcome.error else 'all succeeded'}")
        return 1 if outcome.error else 0
    if args.command == "reports":
        names = reporting.publish_reports(layers.Lakehouse(spark, args.root))
        print(f"published {len(names)} reports")
        return 0
    result = getattr(jobs, args.name)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
