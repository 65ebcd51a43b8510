"""Run the weekly refresh: ``python -m civicflow refresh --tables DIR --publish DIR``.

Builds and publishes the four marts from the landed tables in ``--tables`` into the
versioned stores under ``--publish`` and prints one line per export.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from civicflow.plans.params import RunParams


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicflow")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build and publish all four marts")
    refresh.add_argument("--tables", required=True, help="folder of landed <table>.parquet files")
    refresh.add_argument("--publish", required=True, help="root of the versioned dataset and feed stores")
    refresh.add_argument("--run-date", default=None, help="run date YYYY-MM-DD (default: the date of the publish time)")
    refresh.add_argument("--as-of", default=None, help="publish time 'YYYY-MM-DD HH:MM:SS' in UTC (default: now)")
    refresh.add_argument("--mart", action="append", help="publish only this mart (may be repeated)")
    refresh.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from civicflow.plans.publishing import weekly_refresh

    builder = SparkSession.builder.appName("civicflow-refresh")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    as_of = args.as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    params = RunParams(run_date=date.fromisoformat(args.run_date or as_of[:10]), as_of=as_of)
    for row in weekly_refresh(spark, args.tables, args.publish, params, marts=args.mart).collect():
        print(f"{row['mart']}\t{row['target']}\t{row['rows']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
