"""Loading one more month into multi-month validated and rejected tables.

The validated table is partitioned by pickup year and month and the rejected table by the
month of the file it came from. Every validated row of a monthly file lies in that month, so
a load replaces exactly one partition of each table: other months stay untouched, and
reloading a month, or rerunning after a stop, leaves no duplicates and no stale rows, even
when the new file yields no validated row. A month is split and reconciled in a staging folder
first; only one that passes replaces what the tables hold.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.config import MonthConfig, Period
from tripmart.plans.concurrent import run_together
from tripmart.plans.monthly_build import MonthTables, check_split, write_split
from tripmart.sources.sinks import remove_folder, replace_partition
from tripmart.sources.trips import CURRENT_LAYOUT, read_trips


@dataclass(frozen=True)
class MonthFile:
    """One monthly raw file, the layout it is stored in and the month it covers."""

    path: str
    period: Period
    layout: T.StructType = CURRENT_LAYOUT


def load_month(
    spark: SparkSession, month: MonthFile, silver_path: str, rejected_path: str, base: MonthConfig = MonthConfig()
) -> tuple[str, int, int, int]:
    """Split one monthly file into the shared tables; returns its reconciled counts."""
    cfg = base.for_period(month.period)
    label = month.period.label
    trips = read_trips(spark, month.path, month.layout)
    start = month.period.start
    staging = MonthTables(f"{os.path.dirname(silver_path)}/staging/{label}-{uuid.uuid4().hex[:12]}")
    silver, rejected = write_split(spark, trips, staging, cfg)
    check = check_split(trips, silver, rejected).first()
    run_together(
        lambda: replace_partition(silver, silver_path, {"pickup_year": start.year, "pickup_month": start.month}),
        lambda: replace_partition(rejected, rejected_path, {"source_month": label}),
    )
    remove_folder(spark, staging.root)
    return label, check["bronze_rows"], check["silver_rows"], check["rejected_rows"]


def incremental_load(
    spark: SparkSession, months: list[MonthFile], out_dir: str, base: MonthConfig = MonthConfig()
) -> DataFrame:
    """Load the months; one row per month: ``source_month, bronze_rows, silver_rows, rejected_rows``.

    Months write disjoint partition folders and each check reads only its own partitions, so
    the months load at the same time. Loading the same month twice in one call is refused.
    """
    labels = [m.period.label for m in months]
    if len(set(labels)) != len(labels):
        raise ValueError(f"a month appears twice: {labels}")
    silver_path, rejected_path = f"{out_dir}/silver_trips", f"{out_dir}/rejected_trips"
    rows = run_together(*[(lambda m=m: load_month(spark, m, silver_path, rejected_path, base)) for m in months])
    return spark.createDataFrame(
        rows, "source_month string, bronze_rows bigint, silver_rows bigint, rejected_rows bigint"
    )
