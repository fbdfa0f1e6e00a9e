"""The three aggregate (gold) tables built from validated trips.

Measures are exact: amounts and distances are summed as whole hundredths and durations as
whole seconds, and each mean or ratio is rounded half away from zero from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import whole_seconds_sql
from tripmart.functions.exact import amount_sql, ratio_sql, sum_hundredths_sql
from tripmart.functions.labels import payment_label_sql
from tripmart.operators.rules import DROPOFF, PICKUP


def _sums(*names: str) -> list:
    return [F.expr(f"{sum_hundredths_sql(n)} AS {n}_h") for n in names]


def hourly_sums(silver: DataFrame) -> DataFrame:
    """Exact sums of validated trips per pickup date and hour (the mergeable part)."""
    return silver.groupBy("pickup_date", "pickup_hour", "pickup_dow").agg(
        F.expr("count(1) AS trip_count"),
        *_sums("fare_amount", "trip_distance", "total_amount"),
        F.expr(f"sum({whole_seconds_sql(PICKUP, DROPOFF)}) AS seconds"),
    )


def finish_hourly(sums: DataFrame) -> DataFrame:
    """Hourly sums turned into the published means and totals."""
    return sums.selectExpr(
        "pickup_date",
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(pickup_dow AS INT) AS pickup_dow",
        "CAST(trip_count AS BIGINT) AS trip_count",
        f"{ratio_sql('fare_amount_h', 'trip_count * 100', 2)} AS avg_fare",
        f"{ratio_sql('trip_distance_h', 'trip_count * 100', 2)} AS avg_distance",
        f"{ratio_sql('seconds', 'trip_count * 60', 2)} AS avg_trip_minutes",
        f"{amount_sql('total_amount_h')} AS total_revenue",
    )


def gold_hourly_demand(silver: DataFrame) -> DataFrame:
    """Validated trips per pickup date and hour; hours without trips have no row."""
    return finish_hourly(hourly_sums(silver))


ZONE_MEASURES = ("trips", "fare_amount_h", "tip_amount_h", "trip_distance_h", "total_amount_h", "tips_n")


def zone_sums(silver: DataFrame, *keys: str) -> DataFrame:
    """Exact per-pickup-zone sums of validated trips, one row per ``pulocationid`` and keys.

    Validation bounds the pickup ids, so this has a bounded row count and is what meets the
    zone list; the trips themselves are never joined.
    """
    return silver.groupBy("pulocationid", *keys).agg(
        F.expr("count(1) AS trips"),
        *_sums("fare_amount", "tip_amount", "trip_distance", "total_amount"),
        F.expr("count(tip_amount) AS tips_n"),
    )


def with_zone_names(sums: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Attach borough and zone to per-zone sums with the trips' inner-join semantics.

    A zone without a lookup row drops out; a zone with k lookup rows counts k times, once in
    each of its (borough, zone) groups. The per-zone sums have a bounded row count (one per
    valid pickup id and key), which is what makes broadcasting them safe.
    """
    lookup = zones.selectExpr("locationid AS pulocationid", "borough", "zone")
    joined = lookup.join(F.broadcast(sums), "pulocationid", "inner")
    return joined.groupBy("borough", "zone", "pulocationid", *keys).agg(
        *[F.expr(f"sum({m}) AS {m}") for m in ZONE_MEASURES]
    )


def finish_zone_performance(named: DataFrame) -> DataFrame:
    """Named per-zone sums turned into the published zone table."""
    return named.selectExpr(
        "borough",
        "zone",
        "CAST(pulocationid AS INT) AS location_id",
        "CAST(trips AS BIGINT) AS trip_count",
        f"{amount_sql('total_amount_h')} AS total_revenue",
        f"{ratio_sql('fare_amount_h', 'trips * 100', 2)} AS avg_fare",
        f"{ratio_sql('tip_amount_h', 'tips_n * 100', 2)} AS avg_tip",
        f"{ratio_sql('trip_distance_h', 'trips * 100', 2)} AS avg_distance",
        f"{ratio_sql('total_amount_h', 'trips * 100', 2)} AS revenue_per_trip",
    )


def gold_zone_performance(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Validated trips per pickup zone, with zone names from the lookup (inner join)."""
    return finish_zone_performance(with_zone_names(zone_sums(silver), zones))


def payment_sums(silver: DataFrame) -> DataFrame:
    """Exact sums of validated trips per payment code (NULL its own group)."""
    return silver.groupBy("payment_type").agg(
        F.expr("count(1) AS trips"),
        *_sums("fare_amount", "tip_amount", "total_amount"),
        F.expr("count(tip_amount) AS tips_n"),
    )


def finish_payments(sums: DataFrame) -> DataFrame:
    """Payment sums turned into the published payment table.

    The share of trips uses a total over the aggregated rows (one per payment code).
    """
    return sums.selectExpr(
        "CAST(payment_type AS BIGINT) AS payment_type",
        f"{payment_label_sql('payment_type')} AS payment_label",
        "CAST(trips AS BIGINT) AS trip_count",
        f"{ratio_sql('trips', 'sum(trips) OVER ()', 2, 100)} AS pct_of_trips",
        f"{ratio_sql('fare_amount_h', 'trips * 100', 2)} AS avg_fare",
        f"{ratio_sql('tip_amount_h', 'tips_n * 100', 2)} AS avg_tip",
        f"{ratio_sql('tip_amount_h', 'fare_amount_h', 2, 100)} AS tip_pct_of_fare",
        f"{amount_sql('total_amount_h')} AS total_revenue",
    )


def gold_payment_analysis(silver: DataFrame) -> DataFrame:
    """Validated trips per payment code; the tip rate is a ratio of sums."""
    return finish_payments(payment_sums(silver))
