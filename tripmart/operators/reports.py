"""Demand, tipping and before-and-after reports.

Reports on the hourly table re-aggregate it instead of the trips, so they read at most one
row per date and hour. Stored revenue is an exact two-decimal value, so it converts back to
whole hundredths without loss and re-aggregated sums stay exact. Windows without a
partition only ever run over aggregated rows (24 hours, a few payment codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import sorted_report
from tripmart.operators.rules import all_valid_sql, outside_period_sql, trip_rules
from tripmart.config import MonthConfig, Period
from tripmart.functions.exact import amount_sql, ratio_sql, sum_hundredths_sql
from tripmart.functions.labels import sql_string


def _hour_totals(hourly: DataFrame, *keys: str) -> DataFrame:
    return hourly.groupBy(*keys).agg(
        F.expr("sum(trip_count) AS trips"), F.expr(f"{sum_hundredths_sql('total_revenue')} AS revenue_h")
    )


def demand_by_hour(hourly: DataFrame, days: int = 31) -> DataFrame:
    """Per hour of day: trips, trips per calendar day of the period, revenue, revenue per trip."""
    return _hour_totals(hourly, "pickup_hour").selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS total_trips",
        f"{ratio_sql('trips', str(days), 0)} AS avg_trips_per_day",
        f"{amount_sql('revenue_h')} AS total_revenue",
        f"{ratio_sql('revenue_h', 'trips * 100', 2)} AS revenue_per_trip",
    ).transform(sorted_report, "pickup_hour")


def hour_demand_rank(hourly: DataFrame) -> DataFrame:
    """Hours from busiest to quietest; tied hours share a rank and leave a gap."""
    t = hourly.groupBy("pickup_hour").agg(F.expr("CAST(sum(trip_count) AS BIGINT) AS total_trips"))
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "total_trips",
        "CAST(rank() OVER (ORDER BY total_trips DESC) AS INT) AS demand_rank",
    ).transform(sorted_report, "demand_rank", "pickup_hour")


def day_type_sql(dow: str) -> str:
    """'Weekend' for Saturday (6) and Sunday (7), else 'Weekday'."""
    return f"(CASE WHEN {dow} IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END)"


def weekday_weekend_demand(hourly: DataFrame) -> DataFrame:
    """Mean trips per existing hourly row, by weekday/weekend and hour of day."""
    t = hourly.groupBy(F.expr(day_type_sql("pickup_dow")).alias("day_type"), "pickup_hour").agg(
        F.expr("sum(trip_count) AS trips"), F.expr("count(1) AS hourly_rows")
    )
    return t.selectExpr(
        "day_type", "CAST(pickup_hour AS INT) AS pickup_hour", f"{ratio_sql('trips', 'hourly_rows', 0)} AS avg_trips"
    ).transform(sorted_report, "day_type", "pickup_hour")


def demand_by_hour_from_silver(silver: DataFrame) -> DataFrame:
    """Hourly trips and revenue straight from validated trips (same values as from the hourly table)."""
    t = silver.groupBy("pickup_hour").agg(
        F.expr("count(1) AS trips"), F.expr(f"{sum_hundredths_sql('total_amount')} AS revenue_h")
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS total_trips",
        f"{amount_sql('revenue_h')} AS total_revenue",
    ).transform(sorted_report, "pickup_hour")


def hour_band_share(hourly: DataFrame, first_hour: int = 15, last_hour: int = 21) -> DataFrame:
    """One row: trips starting within an inclusive band of hours and their share of all trips."""
    t = hourly.selectExpr(
        f"coalesce(sum(CASE WHEN pickup_hour BETWEEN {first_hour} AND {last_hour} THEN trip_count ELSE 0 END), 0) AS band",
        "coalesce(sum(trip_count), 0) AS total",
    )
    return t.selectExpr(
        "CAST(band AS BIGINT) AS band_trips",
        "CAST(total AS BIGINT) AS total_trips",
        f"{ratio_sql('band', 'total', 1, 100)} AS pct_of_trips",
    )


def peak_hours(by_hour: DataFrame) -> DataFrame:
    """One row: the busiest hour and the hour with the best revenue per trip; ties go early."""
    busiest = "struct(total_trips, -pickup_hour)"
    best = "struct(revenue_per_trip, -pickup_hour)"
    return by_hour.selectExpr(
        f"CAST(max_by(pickup_hour, {busiest}) AS INT) AS busiest_hour",
        f"CAST(max_by(total_trips, {busiest}) AS BIGINT) AS busiest_hour_trips",
        f"CAST(max_by(pickup_hour, {best}) AS INT) AS best_revenue_hour",
        f"CAST(max_by(revenue_per_trip, {best}) AS DOUBLE) AS best_revenue_per_trip",
    )


def daily_demand(hourly: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date."""
    return _hour_totals(hourly, "pickup_date", "pickup_dow").selectExpr(
        "pickup_date",
        "CAST(pickup_dow AS INT) AS pickup_dow",
        "CAST(trips AS BIGINT) AS trips",
        f"{amount_sql('revenue_h')} AS total_revenue",
        f"{ratio_sql('revenue_h', 'trips * 100', 2)} AS revenue_per_trip",
    ).transform(sorted_report, "pickup_date")


def period_label_sql(date_col: str, cfg: MonthConfig = MonthConfig()) -> str:
    """Before/after label of a pickup date; the cut date itself is after."""
    return (
        f"(CASE WHEN {date_col} < DATE '{cfg.cut_date.isoformat()}' THEN {sql_string(cfg.before_label)}"
        f" ELSE {sql_string(cfg.after_label)} END)"
    )


def before_after_comparison(hourly: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Trips per observed day and revenue per trip before and after the cut date."""
    t = hourly.groupBy(F.expr(period_label_sql("pickup_date", cfg)).alias("period")).agg(
        F.expr("count(DISTINCT pickup_date) AS days"),
        F.expr("sum(trip_count) AS trips"),
        F.expr(f"{sum_hundredths_sql('total_revenue')} AS revenue_h"),
    )
    return t.selectExpr(
        "period",
        "CAST(days AS BIGINT) AS days",
        "CAST(trips AS BIGINT) AS trips",
        f"{ratio_sql('trips', 'days', 0)} AS trips_per_day",
        f"{ratio_sql('revenue_h', 'trips * 100', 2)} AS revenue_per_trip",
    )


def dow_hour_demand(hourly: DataFrame, period: Period = Period.month(2025, 1)) -> DataFrame:
    """Trips per weekday and hour, averaged over that weekday's calendar dates in the period."""
    branches = " ".join(f"WHEN {d} THEN {n}" for d, n in period.weekday_counts().items())
    calendar_days = f"(CASE pickup_dow {branches} END)"
    t = hourly.groupBy("pickup_dow", "pickup_hour").agg(F.expr("sum(trip_count) AS trips"))
    return t.selectExpr(
        "CAST(pickup_dow AS INT) AS pickup_dow",
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS trips",
        f"CAST({calendar_days} AS BIGINT) AS calendar_days",
        f"{ratio_sql('trips', calendar_days, 0)} AS avg_trips_per_day",
    ).transform(sorted_report, "pickup_dow", "pickup_hour")


def tip_rate_by_hour(silver: DataFrame, payment_type: int = 1) -> DataFrame:
    """Card tipping per hour of day: mean tip and tips as a share of fares (ratio of sums)."""
    t = (
        silver.filter(F.col("payment_type") == payment_type)
        .groupBy("pickup_hour")
        .agg(
            F.expr("count(1) AS trips"),
            F.expr("count(tip_amount) AS tips_n"),
            F.expr(f"{sum_hundredths_sql('tip_amount')} AS tip_h"),
            F.expr(f"{sum_hundredths_sql('fare_amount')} AS fare_h"),
        )
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS card_trips",
        f"{ratio_sql('tip_h', 'tips_n * 100', 2)} AS avg_tip",
        f"{ratio_sql('tip_h', 'fare_h', 2, 100)} AS tip_pct_of_fare",
    ).transform(sorted_report, "pickup_hour")


def month_over_month_demand(
    current: DataFrame, prior: DataFrame, current_days: int = 31, prior_days: int = 31
) -> DataFrame:
    """Hourly validated trips of two months side by side, per day and as a change in percent.

    Both months go through one aggregation over their union (a flag says which month a trip
    belongs to), so the hours of either month appear without a join.
    """
    both = current.selectExpr("pickup_hour", "1 AS is_current").unionByName(
        prior.selectExpr("pickup_hour", "0 AS is_current")
    )
    t = both.groupBy("pickup_hour").agg(
        F.expr("count_if(is_current = 0) AS p"), F.expr("count_if(is_current = 1) AS c")
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(p AS BIGINT) AS prior_trips",
        "CAST(c AS BIGINT) AS current_trips",
        f"{ratio_sql('p', str(prior_days), 0)} AS prior_per_day",
        f"{ratio_sql('c', str(current_days), 0)} AS current_per_day",
        f"{ratio_sql('c - p', 'p', 1, 100)} AS pct_change",
    ).transform(sorted_report, "pickup_hour")


def approx_fare_quantiles_by_hour(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile fare per hour (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates partially on
    every task like a sum does and a busy hour never lands on one task as raw values.
    """
    t = silver.groupBy("pickup_hour").agg(
        F.expr("count(1) AS trips"), F.expr(f"percentile_approx(fare_amount, array(0.5, 0.9), {accuracy}) AS q")
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour", "CAST(trips AS BIGINT) AS trips", "q[0] AS fare_p50", "q[1] AS fare_p90"
    ).transform(sorted_report, "pickup_hour")


def approx_trip_minutes_by_zone(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per pickup zone."""
    t = silver.groupBy("pulocationid").agg(
        F.expr("count(1) AS trips"), F.expr(f"percentile_approx(trip_minutes, array(0.5, 0.9), {accuracy}) AS q")
    )
    return t.selectExpr(
        "CAST(pulocationid AS INT) AS location_id",
        "CAST(trips AS BIGINT) AS trips",
        "q[0] AS minutes_p50",
        "q[1] AS minutes_p90",
    ).transform(sorted_report, "location_id")


def payment_summary(payments: DataFrame) -> DataFrame:
    """The payment table, most used method first."""
    return payments.transform(sorted_report, F.desc("trip_count"), "payment_type")


# Trip duration bands: (label, lower bound in seconds, inclusive); each band ends where the next starts.
DURATION_BANDS = (
    ("under 1 min", 0),
    ("1 to 60 min", 60),
    ("1 to 3 h", 3600),
    ("3 to 24 h", 10800),
    ("24 h and over", 86400),
)


def trip_duration_bands(silver: DataFrame, bands: tuple[tuple[str, int], ...] = DURATION_BANDS) -> DataFrame:
    """Validated trips per vendor and duration band, with each band's share of the vendor's trips.

    Validation only requires dropoff after pickup, so meters left running for days pass; this
    shows how many there are and which vendors send them.
    """
    seconds = "timestampdiff(SECOND, tpep_pickup_datetime, tpep_dropoff_datetime)"
    branches = " ".join(
        f"WHEN {seconds} >= {lower} THEN {i + 1}" for i, (_, lower) in reversed(list(enumerate(bands)))
    )
    labels = " ".join(f"WHEN {i + 1} THEN {sql_string(label)}" for i, (label, _) in enumerate(bands))
    t = silver.selectExpr("vendorid", f"CASE {branches} END AS band_order").groupBy("vendorid", "band_order").agg(
        F.expr("count(1) AS trips")
    )
    return t.selectExpr(
        "CAST(vendorid AS INT) AS vendorid",
        f"CASE band_order {labels} END AS duration_band",
        "CAST(band_order AS INT) AS band_order",
        "CAST(trips AS BIGINT) AS trips",
        f"{ratio_sql('trips', 'sum(trips) OVER (PARTITION BY vendorid)', 2, 100)} AS pct_of_vendor_trips",
    ).transform(sorted_report, "vendorid", "band_order")


def street_hail_share_by_hour(trips: DataFrame, cfg: MonthConfig = MonthConfig(), code: int = 0) -> DataFrame:
    """Per pickup hour, raw in-period trips from street-hail apps and how many validation drops.

    Street-hail records (payment code 0) come without a passenger count, so the validated
    tables leave them out; this measures the demand that goes missing that way, hour by hour.
    """
    valid = f"coalesce({all_valid_sql(trip_rules(cfg))}, false)"
    in_period = f"tpep_pickup_datetime IS NOT NULL AND NOT {outside_period_sql(cfg)}"
    t = trips.filter(F.expr(in_period)).groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.expr("count(1) AS raw_trips"),
        F.expr(f"count_if(payment_type = {int(code)}) AS hail"),
        F.expr(f"count_if(payment_type = {int(code)} AND NOT {valid}) AS hail_rejected"),
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(raw_trips AS BIGINT) AS raw_trips",
        "CAST(hail AS BIGINT) AS street_hail_trips",
        f"{ratio_sql('hail', 'raw_trips', 1, 100)} AS pct_street_hail",
        "CAST(hail_rejected AS BIGINT) AS street_hail_rejected",
    ).transform(sorted_report, "pickup_hour")
