"""Pickup-zone reports.

Reports on the zone table read at most one row per lookup row. Reports that need the trips
aggregate them per pickup id first (validation bounds the ids) and only then meet the zone
list, so the hot zones never meet a join one trip at a time. The one report that labels
every trip, the wide trip table, broadcasts the zone list only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import sorted_report
from tripmart.config import AIRPORT_ZONES, MonthConfig
from tripmart.functions.calendar import quarter_hour_start_sql
from tripmart.functions.exact import amount_sql, hundredths_sql, ratio_sql, sum_hundredths_sql, wide_hundredths_sql
from tripmart.operators.gold import with_zone_names, zone_sums
from tripmart.operators.reports import period_label_sql
from tripmart.operators.rules import PICKUP
from tripmart.operators.split import valid_trips

def _ids(values: tuple[int, ...]) -> str:
    return ", ".join(str(int(v)) for v in values)


def top_zones_by_volume(zone_perf: DataFrame, k: int = 15) -> DataFrame:
    """The k zones with most trips, ties to the smaller id."""
    return zone_perf.orderBy(F.desc("trip_count"), "location_id").limit(k).select(
        "borough", "zone", "trip_count", "total_revenue", "avg_fare", "avg_tip", "revenue_per_trip"
    )


def top_zones_by_revenue(zone_perf: DataFrame, k: int = 15) -> DataFrame:
    """The k zones with most revenue, ties to the smaller id."""
    return zone_perf.orderBy(F.desc("total_revenue"), "location_id").limit(k).select(
        "borough", "zone", "total_revenue", "trip_count", "revenue_per_trip", "avg_distance"
    )


def revenue_concentration(zone_perf: DataFrame, cuts: tuple[int, ...] = (5, 10, 20, 50, 100)) -> DataFrame:
    """Share of all revenue held by the top n zones, for each cut n not above the zone count.

    The running sum uses the default range frame, so zones tied with the n-th all count and
    the result does not depend on how ties are ordered.
    """
    ranked = zone_perf.selectExpr(f"{wide_hundredths_sql('total_revenue')} AS rev_h").selectExpr(
        "row_number() OVER (ORDER BY rev_h DESC) AS n",
        "sum(rev_h) OVER (ORDER BY rev_h DESC) AS running",
        "sum(rev_h) OVER () AS grand",
    )
    return ranked.filter(f"n IN ({_ids(cuts)})").selectExpr(
        "CAST(n AS INT) AS zones_included", f"{ratio_sql('running', 'grand', 1, 100)} AS pct_of_total_revenue"
    )


def borough_rollup(zone_perf: DataFrame) -> DataFrame:
    """Trips and revenue per borough, most trips first; no subtotal rows."""
    t = zone_perf.groupBy("borough").agg(
        F.expr("sum(trip_count) AS trips"), F.expr(f"{sum_hundredths_sql('total_revenue')} AS rev_h")
    )
    return t.selectExpr(
        "borough",
        "CAST(trips AS BIGINT) AS trips",
        f"{amount_sql('rev_h')} AS revenue",
        f"{ratio_sql('rev_h', 'trips * 100', 2)} AS revenue_per_trip",
    ).transform(sorted_report, F.desc("trips"), "borough")


def zone_group_share(zone_perf: DataFrame, members: tuple[int, ...] = AIRPORT_ZONES) -> DataFrame:
    """One row: trips and revenue of a set of zones and their shares of all zones."""
    inside = f"location_id IN ({_ids(members)})"
    group_revenue = sum_hundredths_sql(f"(CASE WHEN {inside} THEN total_revenue END)")
    t = zone_perf.selectExpr(
        f"coalesce(sum(CASE WHEN {inside} THEN trip_count ELSE 0 END), 0) AS gt",
        f"coalesce({group_revenue}, 0) AS gr",
        "coalesce(sum(trip_count), 0) AS at",
        f"coalesce({sum_hundredths_sql('total_revenue')}, 0) AS ar",
    )
    return t.selectExpr(
        "CAST(gt AS BIGINT) AS group_trips",
        f"{amount_sql('gr')} AS group_revenue",
        f"{ratio_sql('gt', 'at', 1, 100)} AS pct_of_trips",
        f"{ratio_sql('gr', 'ar', 1, 100)} AS pct_of_revenue",
    )


def card_tipping_by_zone(
    silver: DataFrame,
    zones: DataFrame,
    payment_type: int = 1,
    min_trips: int = 5000,
    k: int = 15,
) -> DataFrame:
    """Zone names where card riders tip most as a share of fare, among busy enough names.

    Ids sharing a name merge, so the grouping is by borough and zone name.
    """
    card = silver.filter(F.col("payment_type") == payment_type)
    named = with_zone_names(zone_sums(card), zones)
    t = named.groupBy("borough", "zone").agg(
        F.expr("sum(trips) AS trips"),
        F.expr("sum(tip_amount_h) AS tip_h"),
        F.expr("sum(tips_n) AS tips_n"),
        F.expr("sum(fare_amount_h) AS fare_h"),
    )
    out = t.filter(F.col("trips") >= min_trips).selectExpr(
        "borough",
        "zone",
        "CAST(trips AS BIGINT) AS card_trips",
        f"{ratio_sql('tip_h', 'tips_n * 100', 2)} AS avg_tip",
        f"{ratio_sql('tip_h', 'fare_h', 2, 100)} AS tip_pct_of_fare",
    )
    return out.orderBy(
        F.desc_nulls_last("tip_pct_of_fare"), F.asc_nulls_first("borough"), F.asc_nulls_first("zone")
    ).limit(k)


def zone_hour_demand(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and hour of day."""
    t = silver.groupBy("pulocationid", "pickup_hour").agg(
        F.expr("count(1) AS trips"), F.expr(f"{sum_hundredths_sql('total_amount')} AS rev_h")
    )
    return t.selectExpr(
        "CAST(pulocationid AS INT) AS location_id",
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS trips",
        f"{amount_sql('rev_h')} AS total_revenue",
        f"{ratio_sql('rev_h', 'trips * 100', 2)} AS revenue_per_trip",
    )


def top_zones_per_borough(zone_perf: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest zones of each borough (NULL borough is its own group)."""
    ranked = zone_perf.selectExpr(
        "borough",
        "location_id",
        "zone",
        "trip_count",
        "row_number() OVER (PARTITION BY borough ORDER BY trip_count DESC, location_id) AS zone_rank",
    )
    return (
        ranked.filter(F.col("zone_rank") <= k)
        .selectExpr("borough", "CAST(zone_rank AS INT) AS zone_rank", "location_id", "zone", "trip_count")
        .transform(sorted_report, F.asc_nulls_first("borough"), "zone_rank")
    )


def od_zone_flows(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean distance per ordered zone pair."""
    t = silver.groupBy("pulocationid", "dolocationid").agg(
        F.expr("count(1) AS trips"),
        F.expr(f"{sum_hundredths_sql('total_amount')} AS rev_h"),
        F.expr(f"{sum_hundredths_sql('trip_distance')} AS dist_h"),
    )
    return t.selectExpr(
        "CAST(pulocationid AS INT) AS pulocationid",
        "CAST(dolocationid AS INT) AS dolocationid",
        "CAST(trips AS BIGINT) AS trips",
        f"{amount_sql('rev_h')} AS total_revenue",
        f"{ratio_sql('dist_h', 'trips * 100', 2)} AS avg_distance",
    )


def airport_share_by_hour(silver: DataFrame, members: tuple[int, ...] = AIRPORT_ZONES) -> DataFrame:
    """Per hour of day, the share of trips and revenue that start in the given zones."""
    inside = f"pulocationid IN ({_ids(members)})"
    airport_revenue = sum_hundredths_sql(f"(CASE WHEN {inside} THEN total_amount END)")
    t = silver.groupBy("pickup_hour").agg(
        F.expr("count(1) AS trips"),
        F.expr(f"count_if({inside}) AS air"),
        F.expr(f"{sum_hundredths_sql('total_amount')} AS rev_h"),
        F.expr(f"coalesce({airport_revenue}, 0) AS air_rev_h"),
    )
    return t.selectExpr(
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS trips",
        "CAST(air AS BIGINT) AS airport_trips",
        f"{ratio_sql('air', 'trips', 1, 100)} AS pct_airport_trips",
        f"{ratio_sql('air_rev_h', 'rev_h', 1, 100)} AS pct_airport_revenue",
    ).transform(sorted_report, "pickup_hour")


def zone_volume_revenue_ranks(zone_perf: DataFrame) -> DataFrame:
    """Each zone's rank by trips against its rank by revenue (ties share a rank)."""
    t = zone_perf.withColumn("rev_h", F.expr(wide_hundredths_sql("total_revenue"))).selectExpr(
        "location_id",
        "borough",
        "zone",
        "trip_count",
        "total_revenue",
        "CAST(rank() OVER (ORDER BY trip_count DESC) AS INT) AS volume_rank",
        "CAST(rank() OVER (ORDER BY rev_h DESC) AS INT) AS revenue_rank",
    )
    return t.withColumn("rank_shift", F.expr("CAST(volume_rank - revenue_rank AS INT)"))


def borough_hour_demand(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Each borough's share of the trips of every hour of day."""
    named = with_zone_names(zone_sums(silver, "pickup_hour"), zones, "pickup_hour")
    t = named.groupBy("borough", "pickup_hour").agg(F.expr("sum(trips) AS trips"))
    return t.selectExpr(
        "borough",
        "CAST(pickup_hour AS INT) AS pickup_hour",
        "CAST(trips AS BIGINT) AS trips",
        f"{ratio_sql('trips', 'sum(trips) OVER (PARTITION BY pickup_hour)', 2, 100)} AS pct_of_hour",
    )


def before_after_by_borough(silver: DataFrame, zones: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Before-and-after comparison per pickup borough; days count all validated trips' dates.

    One aggregation per pickup id, period and date (bounded by the valid ids and the dates of
    the period) serves both the day counts, taken over it before the zone join so unmatched
    trips' dates count too, and the borough sums; the trips are read once.
    """
    labelled = silver.withColumn("period", F.expr(period_label_sql("pickup_date", cfg)))
    daily = zone_sums(labelled, "period", "pickup_date").withColumn(
        "days", F.expr("size(collect_set(pickup_date) OVER (PARTITION BY period))")
    )
    named = with_zone_names(daily, zones, "period", "pickup_date", "days")
    t = named.groupBy("borough", "period").agg(
        F.expr("sum(trips) AS trips"), F.expr("sum(total_amount_h) AS rev_h"), F.expr("max(days) AS days")
    )
    return t.selectExpr(
        "borough",
        "period",
        "CAST(days AS BIGINT) AS days",
        "CAST(trips AS BIGINT) AS trips",
        f"{ratio_sql('trips', 'days', 0)} AS trips_per_day",
        f"{ratio_sql('rev_h', 'trips * 100', 2)} AS revenue_per_trip",
    )


def lookup_join_coverage(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per validated pickup id: lookup rows matching it, its trips, and trips an inner join carries."""
    trips = silver.groupBy("pulocationid").agg(F.expr("count(1) AS silver_trips"))
    lookup = zones.groupBy(F.col("locationid").alias("pulocationid")).agg(F.expr("count(1) AS lookup_rows"))
    return trips.join(lookup, "pulocationid", "left").selectExpr(
        "CAST(pulocationid AS INT) AS location_id",
        "CAST(coalesce(lookup_rows, 0) AS BIGINT) AS lookup_rows",
        "CAST(silver_trips AS BIGINT) AS silver_trips",
        "CAST(silver_trips * coalesce(lookup_rows, 0) AS BIGINT) AS joined_trips",
    )


def silver_trips_with_zones(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Validated trips with pickup and dropoff borough and zone names (left joins on the ids).

    Spark broadcasts the zone list if its size allows, and shuffles both sides otherwise.
    """
    small = zones.select("locationid", "borough", "zone")
    pick = small.selectExpr("locationid AS pulocationid", "borough AS pickup_borough", "zone AS pickup_zone")
    drop = small.selectExpr("locationid AS dolocationid", "borough AS dropoff_borough", "zone AS dropoff_zone")
    cols = silver.columns
    return (
        silver.join(pick, "pulocationid", "left")
        .join(drop, "dolocationid", "left")
        .select(*cols, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    )


def zone_window_sums(silver: DataFrame) -> DataFrame:
    """Exact trips and revenue per pickup zone and 15-minute window (the mergeable part)."""
    return silver.groupBy(
        F.col("pulocationid").alias("location_id"), F.expr(quarter_hour_start_sql(PICKUP)).alias("window_start")
    ).agg(F.expr("count(1) AS trips"), F.expr(f"{sum_hundredths_sql('total_amount')} AS rev_h"))


def finish_zone_windows(sums: DataFrame) -> DataFrame:
    """Zone window sums with revenue in dollars."""
    return sums.selectExpr(
        "CAST(location_id AS INT) AS location_id",
        "window_start",
        "CAST(trips AS BIGINT) AS trips",
        f"{amount_sql('rev_h')} AS total_revenue",
    )


def zone_demand_15min(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone in 15-minute windows of pickup time."""
    return finish_zone_windows(zone_window_sums(silver))


def congestion_fee_by_borough(trips: DataFrame, zones: DataFrame, cfg: MonthConfig = MonthConfig()) -> DataFrame:
    """Congestion fee collected from validated trips per pickup borough.

    The fee column is not kept in the validated table, so the raw rows are validated here
    with the same rules; they are summed per pickup id before meeting the zone list (an inner
    join, k lookup rows counting k times). A missing fee counts as no fee.
    """
    fee = hundredths_sql("cbd_congestion_fee")
    per_zone = valid_trips(trips, cfg).groupBy("pulocationid").agg(
        F.expr("count(1) AS trips"),
        F.expr(f"count_if({fee} > 0) AS fee_trips"),
        F.expr(f"coalesce({sum_hundredths_sql('cbd_congestion_fee')}, 0) AS fee_h"),
    )
    lookup = zones.selectExpr("locationid AS pulocationid", "borough")
    t = lookup.join(F.broadcast(per_zone), "pulocationid", "inner").groupBy("borough").agg(
        F.expr("sum(trips) AS trips"), F.expr("sum(fee_trips) AS fee_trips"), F.expr("sum(fee_h) AS fee_h")
    )
    return t.selectExpr(
        "borough",
        "CAST(trips AS BIGINT) AS trips",
        "CAST(fee_trips AS BIGINT) AS fee_trips",
        f"{ratio_sql('fee_trips', 'trips', 1, 100)} AS pct_trips_with_fee",
        f"{amount_sql('fee_h')} AS fee_revenue",
    ).transform(sorted_report, F.desc("fee_trips"), F.asc_nulls_first("borough"))
