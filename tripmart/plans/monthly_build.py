"""The monthly job: land, split, reconcile, aggregate, export.

Order matters and is enforced: the validated and rejected tables are written first, the
control check runs on what was written, and the aggregate tables are built from the written
validated table only when the check passes. Every output is replaced whole, so a rerun or a
restart after a stop leaves the same tables as one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthConfig
from tripmart.operators import gold
from tripmart.operators.split import reconcile, rejected_trips, silver_trips
from tripmart.plans.concurrent import run_together
from tripmart.plans.exports import export_reports, published_reports
from tripmart.sources.sinks import replace_table, write_partitioned
from tripmart.sources.trips import read_trips, read_zone_lookup, register_bronze


class ReconciliationError(RuntimeError):
    """Validated plus rejected rows do not add up to the raw rows."""


@dataclass(frozen=True)
class MonthTables:
    """Locations of the tables one monthly run writes under ``root``."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver_trips"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected_trips"

    @property
    def hourly(self) -> str:
        return f"{self.root}/gold_hourly_demand"

    @property
    def zones(self) -> str:
        return f"{self.root}/gold_zone_performance"

    @property
    def payments(self) -> str:
        return f"{self.root}/gold_payment_analysis"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"


def write_split(spark: SparkSession, trips: DataFrame, tables: MonthTables, cfg: MonthConfig) -> list[DataFrame]:
    """Write the validated table (partitioned by pickup year and month) and the rejected table.

    Returns both as read back from storage.

    Each is its own scan of the raw file, run at the same time: the validated scan gets the
    rule conjunction pushed into Parquet, and nothing as large as the raw month is cached.
    """
    return run_together(
        lambda: write_partitioned(silver_trips(trips, cfg), tables.silver),
        lambda: replace_table(spark, rejected_trips(trips, cfg), tables.rejected),
    )


def check_split(trips: DataFrame, silver: DataFrame, rejected: DataFrame) -> DataFrame:
    """The control check on the written tables; raises :class:`ReconciliationError` on FAIL."""
    result = reconcile(trips, silver, rejected)
    row = result.first()
    if row["reconciliation_status"] != "PASS":
        raise ReconciliationError(
            f"raw {row['bronze_rows']} != validated {row['silver_rows']} + rejected {row['rejected_rows']}"
        )
    return result


def build_month(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    out_dir: str,
    cfg: MonthConfig = MonthConfig(),
    export: bool = True,
) -> DataFrame:
    """Run the whole month and return ``table_name, row_count`` of each table as read back."""
    tables = MonthTables(out_dir)
    trips = read_trips(spark, trips_path)
    zone_list = read_zone_lookup(spark, zones_path)
    register_bronze(spark, trips, zone_list)
    silver, rejected = write_split(spark, trips, tables, cfg)
    check_split(trips, silver, rejected)

    silver.createOrReplaceTempView("silver_trips")
    hourly, zone_perf, payments = run_together(
        lambda: replace_table(spark, gold.gold_hourly_demand(silver), tables.hourly, "gold_hourly_demand"),
        lambda: replace_table(spark, gold.gold_zone_performance(silver, zone_list), tables.zones, "gold_zone_performance"),
        lambda: replace_table(spark, gold.gold_payment_analysis(silver), tables.payments, "gold_payment_analysis"),
    )
    if export:
        export_reports(spark, published_reports(hourly, zone_perf, payments, cfg), tables.exports)

    return stored_row_counts(
        [
            ("silver_trips", silver),
            ("rejected_trips", rejected),
            ("gold_hourly_demand", hourly),
            ("gold_zone_performance", zone_perf),
            ("gold_payment_analysis", payments),
        ]
    )


def stored_row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name, row_count`` of stored tables, in the given order.

    One query counts all of them; each branch reads only file footers and row groups.
    """
    out = None
    for name, table in tables:
        part = table.selectExpr(f"'{name}' AS table_name", "CAST(count(1) AS BIGINT) AS row_count")
        out = part if out is None else out.unionByName(part)
    return out
