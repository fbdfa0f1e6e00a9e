"""Several monthly files validated together, each trip counted in the month it took place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import MonthConfig, Period
from tripmart.functions.exact import amount_sql, sum_hundredths_sql
from tripmart.operators.split import rejected_trips, silver_trips
from tripmart.plans.concurrent import run_together
from tripmart.plans.incremental import MonthFile
from tripmart.plans.monthly_build import MonthTables, check_split
from tripmart.sources.sinks import replace_table, write_partitioned
from tripmart.sources.trips import read_trips


def route_stray_trips(
    spark: SparkSession, months: list[MonthFile], out_dir: str, cfg: MonthConfig = MonthConfig()
) -> DataFrame:
    """Rebuild adjacent months from all their files; trips and revenue per month, strays apart.

    A stray trip came in another month's file. Validated trips are stored by pickup year and
    month under ``out_dir``, all other rows with the reason for their rejection, and both are
    checked against the rows of the files. Every month has a row, also without trips.
    """
    tables = MonthTables(out_dir)
    whole = cfg.for_period(Period(min(m.period.start for m in months), max(m.period.end for m in months)))
    files = [(m.period.label, read_trips(spark, m.path, m.layout)) for m in months]
    validated = [silver_trips(trips, whole).selectExpr("*", f"'{label}' AS file_month") for label, trips in files]
    rejected = [rejected_trips(trips, whole) for _, trips in files]
    silver, others = run_together(
        lambda: write_partitioned(reduce(DataFrame.unionByName, validated), tables.silver),
        lambda: replace_table(spark, reduce(DataFrame.unionByName, rejected), tables.rejected),
    )
    check_split(reduce(DataFrame.unionByName, [trips for _, trips in files]), silver, others)

    labels = ", ".join(f"'{label}'" for label, _ in files)
    routed = silver.selectExpr(
        "format_string('%04d-%02d', pickup_year, pickup_month) AS trip_month", "file_month", "total_amount"
    ).selectExpr("trip_month", "total_amount", "CASE WHEN trip_month != file_month THEN total_amount END AS stray_amount")
    sums = routed.groupBy("trip_month").agg(*_named_sums(trips="total_amount", stray_trips="stray_amount"))
    return (
        spark.sql(f"SELECT explode(array({labels})) AS trip_month")
        .join(sums, "trip_month", "left")
        .selectExpr(
            "trip_month",
            "coalesce(trips, 0L) AS trips",
            "coalesce(stray_trips, 0L) AS stray_trips",
            f"{amount_sql('coalesce(trips_h, 0)')} AS total_revenue",
            f"{amount_sql('coalesce(stray_trips_h, 0)')} AS stray_revenue",
        )
    )


def _named_sums(**amounts: str) -> list[Column]:
    """For each name the number of non-null amounts, and their sum in hundredths as ``name_h``."""
    counts = [F.count(column).alias(name) for name, column in amounts.items()]
    return counts + [F.expr(sum_hundredths_sql(column)).alias(f"{name}_h") for name, column in amounts.items()]
