"""Export of the published reports as quoted CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthConfig
from tripmart.operators import reports, zones
from tripmart.plans.concurrent import run_together
from tripmart.sources.sinks import export_csv, read_csv_export


def published_reports(
    hourly: DataFrame, zone_perf: DataFrame, payments: DataFrame, cfg: MonthConfig = MonthConfig()
) -> dict[str, DataFrame]:
    """The five exported reports by export name, built from the three aggregate tables."""
    return {
        "demand_by_hour": reports.demand_by_hour(hourly, cfg.period.days),
        "top_zones_by_volume": zones.top_zones_by_volume(zone_perf, cfg.top_k),
        "top_zones_by_revenue": zones.top_zones_by_revenue(zone_perf, cfg.top_k),
        "borough_rollup": zones.borough_rollup(zone_perf),
        "payment_analysis": reports.payment_summary(payments),
    }


def export_reports(spark: SparkSession, named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report to ``out_dir/<name>`` and return ``report_name, data_rows`` read back.

    The exports run at the same time; the returned counts come from one query over the
    written files.
    """
    paths = {name: f"{out_dir}/{name}" for name in named}
    run_together(*[(lambda df=df, path=paths[name]: export_csv(df, path)) for name, df in named.items()])
    counts = None
    for name, path in paths.items():
        part = read_csv_export(spark, path).selectExpr(
            f"'{name}' AS report_name", "CAST(count(1) AS BIGINT) AS data_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
