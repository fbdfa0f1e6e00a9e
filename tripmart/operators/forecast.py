"""Forecast of pickups per zone and hour, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tripmart.config import MonthConfig
from tripmart.operators.rules import PICKUP

_HOUR_OF_WEEK = "weekday({0}) * 24 + hour({0})"


def zone_demand_forecast(
    silver: DataFrame, cut: dt.datetime = dt.datetime(2025, 1, 25), days: int = 7, cfg: MonthConfig = MonthConfig()
) -> DataFrame:
    """Expected and actual pickups of every zone in each hour of the ``days`` from ``cut`` on.

    ``cut`` is a full hour. The forecast for an hour of the week starts from what the zone's share
    of all trips and the city's usual demand at that hour suggest, and moves towards the zone's
    own average at that hour. How far it moves is learned: the more zones differ from the
    city's weekly pattern beyond what chance explains, the more their own counts are trusted.
    Only trips with a pickup between the start of the period and ``cut`` are learned from. Zones and
    hours without trips have rows too; without any past trip all forecasts are 0.

    Trips are counted per zone and hour first. All that follows works on at most one row for each
    zone and hour of the period.
    """
    spark = silver.sparkSession
    at = f"TIMESTAMP_NTZ '{cut:%Y-%m-%d %H:%M:%S}'"
    start = f"TIMESTAMP_NTZ '{cfg.period.start} 00:00:00'"
    end = f"({at} + INTERVAL {days} DAYS)"
    low, high = cfg.location_ids
    hour_start = f"CAST(to_date({PICKUP}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({PICKUP}))"
    hourly = (
        silver.where(f"{PICKUP} >= {start} AND {PICKUP} < {end}")
        .selectExpr("pulocationid AS location_id", f"{hour_start} AS hour_start")
        .groupBy("location_id", "hour_start")
        .count()
    )
    past = (
        hourly.where(f"hour_start < {at}")
        .selectExpr("location_id", f"{_HOUR_OF_WEEK.format('hour_start')} AS week_hour", "count")
        .groupBy("location_id", "week_hour")
        .sum("count")
        .withColumnRenamed("sum(count)", "trips")
    )
    # how often each hour of the week came before the cut
    times = (
        spark.sql(f"SELECT explode(sequence({start}, {at} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h")
        .selectExpr(f"{_HOUR_OF_WEEK.format('h')} AS week_hour")
        .groupBy("week_hour")
        .count()
        .withColumnRenamed("count", "times")
    )
    zones = spark.range(low, high + 1).selectExpr("CAST(id AS INT) AS location_id")
    cells = (
        zones.crossJoin(times)
        .join(past, ["location_id", "week_hour"], "left")
        .selectExpr("location_id", "week_hour", "times", "coalesce(trips, 0L) AS trips")
    )
    # expected: the city's trips at this hour of the week, shared out as all its trips are
    expected = cells.selectExpr(
        "*",
        "CAST(sum(trips) OVER (PARTITION BY week_hour) AS DOUBLE) * sum(trips) OVER (PARTITION BY location_id)"
        " / nullif(sum(trips) OVER (), 0) AS expected",
    )
    spread = expected.selectExpr(
        "greatest(sum(pow(trips - expected, 2) - expected) / sum(expected * expected), 0D) AS spread"
    )
    forecasts = expected.crossJoin(spread).selectExpr(
        "location_id",
        "week_hour",
        "expected / times * (1 + spread * trips) / (1 + spread * expected) AS forecast",
    )
    coming = spark.sql(f"SELECT explode(sequence({at}, {end} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start")
    return (
        zones.crossJoin(coming)
        .selectExpr("location_id", "hour_start", f"{_HOUR_OF_WEEK.format('hour_start')} AS week_hour")
        .join(hourly, ["location_id", "hour_start"], "left")
        .join(forecasts, ["location_id", "week_hour"], "left")
        .selectExpr(
            "location_id",
            "hour_start",
            "coalesce(count, 0L) AS actual_trips",
            "round(coalesce(forecast, 0D), 6) AS forecast_trips",
        )
    )
