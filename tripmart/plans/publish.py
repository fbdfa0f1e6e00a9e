"""Publishing a month's tables at lasting places, all of them or none.

The five tables are built and checked in a folder of their own and then moved to their places, so
readers never meet a table that is being written. The tables that were there before are moved to
a folder under ``replaced``; how long those are kept is up to whoever runs the job.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthConfig
from tripmart.operators import gold
from tripmart.plans.concurrent import run_together
from tripmart.plans.monthly_build import MonthTables, check_split, write_split
from tripmart.sources.sinks import folder_exists, move_folder, replace_table
from tripmart.sources.trips import read_trips, read_zone_lookup

PUBLISHED = (
    "silver_trips",
    "rejected_trips",
    "gold_hourly_demand",
    "gold_zone_performance",
    "gold_payment_analysis",
)


def _switch(spark: SparkSession, staged: str, root: str, replaced: str) -> None:
    """Move the staged tables to their places; if a move fails, undo those made before it."""
    done: list[tuple[str, str]] = []
    try:
        for name in PUBLISHED:
            moves = [(f"{staged}/{name}", f"{root}/{name}")]
            if folder_exists(spark, f"{root}/{name}"):
                moves.insert(0, (f"{root}/{name}", f"{replaced}/{name}"))
            for source, target in moves:
                move_folder(spark, source, target)
                done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            move_folder(spark, target, source)
        raise


def publish_month(
    spark: SparkSession, trips_path: str, zones_path: str, root: str, cfg: MonthConfig = MonthConfig()
) -> DataFrame:
    """Build the month's tables and publish each as ``root/<name>``; see :func:`published_tables`.

    Returns ``table_name``, ``row_count`` and ``column_count`` as found at those places. If
    validated and rejected rows do not add up to the raw rows, or any step fails, an error is
    raised and the tables published before stay as they were.
    """
    run = uuid.uuid4().hex[:12]
    staging = MonthTables(f"{root}/staging/{run}")
    trips, zones = read_trips(spark, trips_path), read_zone_lookup(spark, zones_path)
    silver, rejected = write_split(spark, trips, staging, cfg)
    check = check_split(trips, silver, rejected).first()
    if not check["silver_rows"]:
        # a partitioned table without rows has no files to tell its columns from
        replace_table(spark, silver.limit(0), staging.silver)
    run_together(
        lambda: replace_table(spark, gold.gold_hourly_demand(silver), staging.hourly),
        lambda: replace_table(spark, gold.gold_zone_performance(silver, zones), staging.zones),
        lambda: replace_table(spark, gold.gold_payment_analysis(silver), staging.payments),
    )
    _switch(spark, staging.root, root, f"{root}/replaced/{run}")
    counts = None
    for name, table in published_tables(spark, root).items():
        one = table.selectExpr(
            f"'{name}' AS table_name", "count(1) AS row_count", f"{len(table.columns)} AS column_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def published_tables(spark: SparkSession, root: str, register: bool = False) -> dict[str, DataFrame]:
    """The published tables by name, read from their places alone.

    With ``register`` they are also views of the session, for SQL.
    """
    tables = {name: spark.read.parquet(os.path.join(root, name)) for name in PUBLISHED}
    if register:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
    return tables
