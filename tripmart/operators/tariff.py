"""The usual meter tariff, learned from standard trips, and fares far above it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import whole_seconds_sql
from tripmart.operators.rules import DROPOFF, PICKUP
from tripmart.sources.workspace import stored_step

_MINUTES = f"CAST({whole_seconds_sql(PICKUP, DROPOFF)} AS DOUBLE) / 60"
_TERMS = ("1D", "miles", "minutes")


class Tariff(NamedTuple):
    """Dollars per trip, per mile and per minute."""

    base_fare: float
    per_mile: float
    per_minute: float


def learn_tariff(
    trips: DataFrame, share: float = 0.9, max_rounds: int = 60, standard_code: int = 1
) -> Tariff | None:
    """The rates that most standard trips follow; None if there is no standard trip.

    ``trips`` are validated rows with the raw columns. The rates make the mean absolute difference
    between fares and what they suggest small over the ``share`` of trips where it is smallest, so
    neither a wild fare nor a wild distance bends them.

    Each round weighs every trip by how well the last rates fit it, leaves out the worst fits and
    solves for new rates. It reads three stored columns twice and returns a dozen sums.
    """
    standard = stored_step(
        trips.where(F.col("ratecodeid") == standard_code).selectExpr(
            "trip_distance AS miles", f"{_MINUTES} AS minutes", "fare_amount AS fare"
        )
    )
    # the first round has no rates yet: long trips, where errors weigh most, count less
    weight = "1 / pow(1 + miles + minutes, 2)"
    rates = None
    for _ in range(max_rounds):
        products = [f"{a} * {b}" for a in _TERMS for b in (*_TERMS, "fare")]
        sums = standard.withColumn("w", F.expr(weight)).agg(*[F.expr(f"sum(w * {p})") for p in products]).first()
        if sums[0] is None:
            return None
        system = np.array(sums, dtype=float).reshape(3, 4)
        new = np.linalg.lstsq(system[:, :3], system[:, 3], rcond=None)[0]
        if rates is not None and np.abs((new - rates) * (1, 3, 15)).max() < 1e-4:
            break
        off = "(fare - ({!r}D + {!r}D * miles + {!r}D * minutes))".format(*map(float, new))
        worst = standard.selectExpr(f"percentile_approx(abs({off}), {share}, 100000)").first()[0]
        weight, rates = f"IF(abs({off}) <= {worst!r}D, 1 / greatest(abs({off}), 0.01D), 0D)", new
    return Tariff(*(round(float(rate), 6) for rate in rates))


def with_expected_fare(trips: DataFrame, tariff: Tariff | None) -> DataFrame:
    """``trips`` with ``expected_fare``, what the tariff asks for them; NULL without a tariff."""
    expected = "CAST(NULL AS DOUBLE)"
    if tariff:
        expected = f"{tariff.base_fare!r}D + {tariff.per_mile!r}D * trip_distance + {tariff.per_minute!r}D * {_MINUTES}"
    return trips.withColumn("expected_fare", F.expr(expected))


def overcharged(trips: DataFrame) -> DataFrame:
    """Trips that cost more than twice the expected fare, from :func:`with_expected_fare`."""
    return trips.where("fare_amount > 2 * expected_fare")


def fares_above_meter(trips: DataFrame, tariff: Tariff | None) -> DataFrame:
    """Trips, the tariff, overcharged trips and what they cost too much, per vendor and rate code."""
    rates = [F.lit(rate).cast("double").alias(name) for name, rate in zip(Tariff._fields, tariff or (None,) * 3, strict=True)]
    above = "fare_amount > 2 * expected_fare"
    known = "max(expected_fare) IS NOT NULL"
    return (
        with_expected_fare(trips, tariff)
        .groupBy("vendorid", "ratecodeid")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"IF({known}, count_if({above}), NULL)").alias("overcharged_trips"),
            F.expr(f"IF({known}, sum(IF({above}, fare_amount - expected_fare, 0D)), NULL)").alias("excess_fare"),
        )
        .select("vendorid", "ratecodeid", "trips", *rates, "overcharged_trips", "excess_fare")
    )
