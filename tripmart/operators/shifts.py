"""The day on which each zone's share of the city's demand changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAME = 1e-9  # errors this close, as a share of all variation, count as equal


def zone_demand_shifts(silver: DataFrame, min_days: int = 4) -> DataFrame:
    """Where a step in a zone's daily share of all pickups explains its changes best, per zone.

    A zone's share is a percentage of the day's pickups. ``shift_date`` parts the days into those
    before it and those from it on, at least ``min_days`` each, so that shares differ least from
    the mean of their side; of equally good dates the first one counts. ``pct_explained`` is how
    much of the variation that removes. With too few days, or the same share on all, there is no
    shift and all columns but ``location_id`` are NULL.

    Trips are counted per zone and day first. Running sums over a zone's days then give the error
    of every possible date at once.
    """
    trips = silver.groupBy("pulocationid", "pickup_date").count().toDF("location_id", "day", "trips")
    days = trips.groupBy("day").sum("trips").toDF("day", "all_trips")
    ordered = "PARTITION BY location_id ORDER BY day"
    shares = (
        trips.select("location_id")
        .distinct()
        .crossJoin(days)
        .join(trips, ["location_id", "day"], "left")
        .selectExpr("location_id", "day", "100D * coalesce(trips, 0L) / all_trips AS share")
        .selectExpr(
            "*",
            "avg(share) OVER (PARTITION BY location_id) AS mean",
            "min(share) OVER (PARTITION BY location_id) < max(share) OVER (PARTITION BY location_id) AS varies",
            "count(1) OVER (PARTITION BY location_id) AS days",
            f"row_number() OVER ({ordered}) - 1 AS before",
        )
    )
    # around the mean of all days, both sides add up to the same amount with opposite signs
    running = shares.selectExpr(
        "*",
        f"coalesce(sum(share - mean) OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D) AS moved",
        "sum(pow(share - mean, 2)) OVER (PARTITION BY location_id) AS total",
    )
    possible = f"varies AND before >= {min_days} AND days - before >= {min_days}"
    errors = running.selectExpr(
        "*", f"IF({possible}, total - moved * moved / nullif(before, 0) - moved * moved / (days - before), NULL) AS error"
    ).selectExpr("*", f"error <= min(error) OVER (PARTITION BY location_id) + {_SAME} * total AS best")
    step = "IF(best, struct(day, before, days, mean, moved, error, total), NULL)"
    return (
        errors.groupBy("location_id")
        .agg(F.min(F.expr(step)).alias("shift"))
        .selectExpr(
            "location_id",
            "shift.day AS shift_date",
            "shift.mean + shift.moved / shift.before AS share_before",
            "shift.mean - shift.moved / (shift.days - shift.before) AS share_after",
            "100 * (1 - shift.error / shift.total) AS pct_explained",
        )
    )
