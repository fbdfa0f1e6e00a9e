"""Command line: run the monthly job, load a month incrementally, or run one report.

    spark-submit --py-files tripmart.zip tripmart/__main__.py month --trips T --zones Z --out DIR
    python -m tripmart load-month --trips T --month 2024-12 --layout prior --out DIR
    python -m tripmart report demand_by_hour --tables DIR --out PATH
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tripmart.config import MonthConfig, Period
from tripmart.plans import incremental, jobs, monthly_build
from tripmart.sources import sinks
from tripmart.sources.trips import CURRENT_LAYOUT, PRIOR_LAYOUT


def _month(text: str) -> Period:
    day = dt.date.fromisoformat(f"{text}-01")
    return Period.month(day.year, day.month)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)

    month = sub.add_parser("month", help="split, check, aggregate and export one month")
    month.add_argument("--trips", required=True)
    month.add_argument("--zones", required=True)
    month.add_argument("--out", required=True)
    month.add_argument("--month", default="2025-01", help="period as YYYY-MM")
    month.add_argument("--no-export", action="store_true")

    load = sub.add_parser("load-month", help="add one month to the multi-month validated and rejected tables")
    load.add_argument("--trips", required=True)
    load.add_argument("--month", required=True, help="period as YYYY-MM")
    load.add_argument("--layout", choices=("current", "prior"), default="current")
    load.add_argument("--out", required=True)

    report = sub.add_parser("report", help="run one report over a folder of input tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="where to write the result as Parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "month":
        cfg = MonthConfig().for_period(_month(args.month))
        monthly_build.build_month(spark, args.trips, args.zones, args.out, cfg, export=not args.no_export).show()
    elif args.command == "load-month":
        layout = PRIOR_LAYOUT if args.layout == "prior" else CURRENT_LAYOUT
        files = [incremental.MonthFile(args.trips, _month(args.month), layout)]
        incremental.incremental_load(spark, files, args.out).show()
    else:
        sinks.replace_table(spark, getattr(jobs, args.name)(spark, args.tables), args.out).show(50, truncate=False)


if __name__ == "__main__":
    main()
