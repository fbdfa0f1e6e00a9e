"""Margins of error for the comparison of trips before and after the congestion fee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import MonthConfig
from tripmart.operators.reports import period_label_sql
from tripmart.operators.zones import with_zone_names, zone_sums


def fee_effect_margins(
    silver: DataFrame, zones: DataFrame, cfg: MonthConfig = MonthConfig(), redraws: int = 4000, seed: int = 11
) -> DataFrame:
    """How trips per day and revenue per trip changed per borough, and how sure that is.

    ``change`` is the measure after the fee began minus before. The days of each period are
    drawn anew ``redraws`` times, each as often as chance has it; ``change_low`` and ``change_high``
    hold the middle 95% of the changes that result. Redraws without trips in a period do not
    count, and boroughs need trips in both periods. Draws come from a hash, so reruns agree.

    Trips are summed per borough and day first; redraws only weigh these sums.
    """
    labelled = silver.withColumn("period", F.expr(period_label_sql("pickup_date", cfg)))
    daily = zone_sums(labelled, "period", "pickup_date")
    dates = (
        daily.select("period", "pickup_date")
        .distinct()
        .selectExpr(
            "period",
            "pickup_date",
            "row_number() OVER (PARTITION BY period ORDER BY pickup_date) - 1 AS place",
            "count(1) OVER (PARTITION BY period) AS days",
        )
    )
    # redraw 0 takes every day once: the change itself
    drawn = (
        dates.select("period", "days", "place", F.explode(F.sequence(F.lit(0), F.lit(redraws))).alias("redraw"))
        .selectExpr(
            "period",
            "days",
            "redraw",
            f"IF(redraw = 0, place, pmod(xxhash64(redraw, place, period, {seed}), days)) AS place",
        )
        .groupBy("period", "days", "redraw", "place")
        .count()
        .join(dates.select("period", "place", "pickup_date"), ["period", "place"])
    )
    boroughs = (
        with_zone_names(daily, zones, "period", "pickup_date")
        .groupBy("borough", "period", "pickup_date")
        .agg(F.sum("trips").alias("trips"), F.sum("total_amount_h").cast("double").alias("cents"))
    )
    after = f"period = '{cfg.after_label}'"
    per_period = (
        boroughs.join(F.broadcast(drawn), ["period", "pickup_date"])
        .groupBy("borough", "redraw", "period", "days")
        .agg(F.expr("sum(count * trips) AS trips"), F.expr("sum(count * cents) AS cents"))
        .selectExpr(
            "borough",
            "redraw",
            f"IF({after}, 1, -1) AS side",
            "stack(2, 'trips_per_day', trips / days, 'revenue_per_trip', cents / 100 / trips) AS (measure, value)",
        )
    )
    changes = (
        per_period.groupBy("borough", "measure", "redraw")
        .agg(F.count("*").alias("periods"), F.expr("sum(side * value) AS change"))
        .where("periods = 2")
    )
    return (
        changes.groupBy("borough", "measure")
        .agg(
            F.expr("max(IF(redraw = 0, change, NULL)) AS change"),
            F.expr("percentile(IF(redraw > 0, change, NULL), 0.025) AS change_low"),
            F.expr("percentile(IF(redraw > 0, change, NULL), 0.975) AS change_high"),
        )
        .where("change IS NOT NULL")
    )
