"""How many cabs are busy at once, and how many empty ones each zone needs.

Pickups and dropoffs become changes at moments. Changes at the same moment are summed before
anything is ordered, so a window holds the distinct moments of one hour, or of one zone and day,
however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.config import MonthConfig
from tripmart.functions.exact import ratio_sql
from tripmart.operators.rules import DROPOFF, PICKUP, period_bounds

_HOUR_MICROS = 3_600_000_000


def cabs_in_use_by_hour(silver: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Trips started, most cabs in use at one instant and average in use, per hour of the period.

    A trip is under way from its pickup to just before its dropoff. Hours without trips have a
    row too. What runs on after the period is left out.
    """
    start, end = period_bounds(cfg)
    # a change of 0 at each full hour makes the cabs taken over from the hour before count there
    hours = silver.sparkSession.sql(
        f"SELECT explode(sequence({start}, {end} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS moment,"
        " 0L AS change, 0L AS started"
    )
    micros_into_hour = "CAST((minute(moment) * 60 + extract(SECOND FROM moment)) * 1000000 AS BIGINT)"
    moments = (
        silver.selectExpr(f"stack(2, {PICKUP}, 1L, 1L, {DROPOFF}, -1L, 0L) AS (moment, change, started)")
        .where(f"moment < {end}")
        .unionByName(hours)
        .groupBy("moment")
        .agg({"change": "sum", "started": "sum"})
        .selectExpr(
            "CAST(to_date(moment) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(moment)) AS hour_start",
            "moment",
            "`sum(change)` AS change",
            "`sum(started)` AS started",
            f"CAST(`sum(change)` AS DECIMAL(38,0)) * ({_HOUR_MICROS} - {micros_into_hour}) AS micros",
        )
    )
    levels = moments.selectExpr("*", "sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS level")
    per_hour = levels.groupBy("hour_start").agg(
        {"started": "sum", "level": "max", "change": "sum", "micros": "sum"}
    )
    # one row per hour of the period is left, so this window needs no partitions
    earlier = "coalesce(sum(`sum(change)`) OVER (ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    carried = per_hour.selectExpr("*", f"{earlier} AS carried")
    in_use = f"(`sum(micros)` + CAST(carried AS DECIMAL(38,0)) * {_HOUR_MICROS})"
    return carried.selectExpr(
        "hour_start",
        "`sum(started)` AS trips_started",
        "carried + `max(level)` AS peak_in_use",
        f"{ratio_sql(in_use, str(_HOUR_MICROS), 2)} AS avg_in_use",
    )


def empty_cabs_needed(silver: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Empty cabs that each zone needs at midnight so that no pickup of the day lacks one.

    A dropoff frees a cab in its zone and a pickup takes one; at the same moment dropoffs come
    first. One row per zone and date of the period with either.
    """
    _, end = period_bounds(cfg)
    moments = (
        silver.selectExpr(
            f"stack(2, {PICKUP}, pulocationid, 1L, 0L, {DROPOFF}, dolocationid, 0L, 1L)"
            " AS (moment, location_id, pickups, dropoffs)"
        )
        .where(f"moment < {end}")
        .groupBy("location_id", "moment")
        .agg({"pickups": "sum", "dropoffs": "sum"})
        .selectExpr(
            "location_id",
            "to_date(moment) AS service_date",
            "moment",
            "`sum(pickups)` AS pickups",
            "`sum(dropoffs)` AS dropoffs",
        )
    )
    lacking = "sum(pickups - dropoffs) OVER (PARTITION BY location_id, service_date ORDER BY moment)"
    return (
        moments.selectExpr("*", f"{lacking} AS lacking")
        .groupBy("location_id", "service_date")
        .agg({"pickups": "sum", "dropoffs": "sum", "lacking": "max"})
        .selectExpr(
            "location_id",
            "service_date",
            "`sum(pickups)` AS pickups",
            "`sum(dropoffs)` AS dropoffs",
            "greatest(`max(lacking)`, 0L) AS empty_cabs_needed",
        )
    )
