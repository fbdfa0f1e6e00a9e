"""Driving times between zones, and how the congestion fee changed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import whole_seconds_sql
from tripmart.operators.rules import DROPOFF, PICKUP
from tripmart.sources.workspace import stored_step

_SECONDS = whole_seconds_sql(PICKUP, DROPOFF)
_LINK = 1000  # above the number of links that a fastest way can have


def zone_travel_times(silver: DataFrame, min_trips: int = 5) -> DataFrame:
    """The fastest way from every zone to every other that links between zones connect.

    A link leads from a pickup zone to another dropoff zone if at least ``min_trips`` trips went
    that way; it takes as long as the median of them (the lower of two middle ones). Returns
    ``from_location_id``, ``to_location_id``, ``direct_seconds`` (the link's time, NULL without a
    link), ``fastest_seconds`` and ``links``, the fewest links among the ways that are as fast.

    Ways grow by one link at a time, and only those that became faster in the last round are
    tried further, until none does. No table has more rows than there are pairs of zones, but
    for the joins of ways with the links that go on from them.
    """
    # one number orders ways by time first and links second, and adds up over links
    links = stored_step(
        silver.where("pulocationid <> dolocationid")
        .selectExpr("pulocationid AS start", "dolocationid AS goal", f"{_SECONDS} AS seconds")
        .groupBy("start", "goal")
        .agg(
            F.count("*").alias("trips"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("seconds"),
        )
        .where(F.col("trips") >= min_trips)
        .selectExpr("start", "goal", f"CAST(seconds AS BIGINT) * {_LINK} + 1 AS cost")
    )
    onward = F.broadcast(links.toDF("via", "goal", "onward"))  # at most one row per pair of zones
    best = faster = links
    while not faster.isEmpty():
        longer = (
            faster.withColumnRenamed("goal", "via")
            .join(onward, "via")
            .where("start <> goal")
            .groupBy("start", "goal")
            .agg(F.min(F.col("cost") + F.col("onward")).alias("cost"))
        )
        known = best.withColumnRenamed("cost", "known")
        faster = stored_step(
            longer.join(known, ["start", "goal"], "left")
            .where("known IS NULL OR cost < known")
            .select("start", "goal", "cost")
        )
        best = stored_step(best.unionByName(faster).groupBy("start", "goal").agg(F.min("cost").alias("cost")))
    return best.join(links.withColumnRenamed("cost", "direct"), ["start", "goal"], "left").selectExpr(
        "start AS from_location_id",
        "goal AS to_location_id",
        f"direct DIV {_LINK} AS direct_seconds",
        f"cost DIV {_LINK} AS fastest_seconds",
        f"CAST(cost % {_LINK} AS INT) AS links",
    )


def fee_effect_on_travel_time(
    trips: DataFrame, cut: dt.date = dt.date(2025, 1, 5), max_minutes: int = 180
) -> DataFrame:
    """Trip minutes before and after the fee began, for the same ways at the same time of day.

    ``trips`` are validated rows with the raw columns, of which those under ``max_minutes`` count.
    Groups of equal zones, hour and day type are compared if they have trips on both sides of
    ``cut``. ``minutes_before`` weighs each group's mean by its trips afterwards, so that both
    figures describe the same mix of trips. ``fee_route`` is true for groups in which a trip
    after the cut was charged the fee.
    """
    after = f"{PICKUP} >= TIMESTAMP_NTZ '{cut} 00:00:00'"
    groups = (
        trips.where(f"{_SECONDS} < {60 * max_minutes}")
        .groupBy(
            "pulocationid",
            "dolocationid",
            F.expr(f"hour({PICKUP})").alias("pickup_hour"),
            F.expr(f"weekday({PICKUP}) >= 5").alias("weekend"),
        )
        .agg(
            F.expr(f"count_if(NOT {after})").alias("n_before"),
            F.expr(f"count_if({after})").alias("n_after"),
            F.expr(f"sum(IF({after}, 0, {_SECONDS}))").alias("s_before"),
            F.expr(f"sum(IF({after}, {_SECONDS}, 0))").alias("s_after"),
            F.expr(f"coalesce(bool_or({after} AND cbd_congestion_fee > 0), false)").alias("fee_route"),
        )
        .where("n_before > 0 AND n_after > 0")
    )
    return (
        groups.groupBy("fee_route", "pickup_hour")
        .agg(
            F.sum("n_before").alias("trips_before"),
            F.sum("n_after").alias("trips_after"),
            (F.sum(F.col("s_before") / F.col("n_before") * F.col("n_after")) / F.sum("n_after") / 60).alias("minutes_before"),
            (F.sum("s_after") / F.sum("n_after") / 60).alias("minutes_after"),
        )
        .selectExpr("*", "100 * (minutes_after - minutes_before) / nullif(minutes_before, 0) AS pct_change")
    )
