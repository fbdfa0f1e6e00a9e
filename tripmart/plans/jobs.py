"""One runnable job per report, over a folder holding the input tables.

Each job takes a session and ``tables_dir``, the folder with ``yellow_trips.parquet``,
``yellow_trips_prior.parquet``, ``vendor_trips.parquet`` and ``zone_lookup.parquet``, and returns a DataFrame. Jobs
that must write tables write them into a lasting folder under the session's shared root (see
:mod:`tripmart.sources.workspace`), replacing what the last run left, and return what they read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import MonthConfig, Period
from tripmart.functions.exact import amount_sql, sum_hundredths_sql
from tripmart.operators import (
    double_billing,
    fleet,
    forecast,
    gold,
    margins,
    quality,
    refunds,
    regions,
    reports,
    shifts,
    split,
    tariff,
    travel,
    waiting,
    zones,
)
from tripmart.plans import exports, incremental, monthly_build, publish, stray_trips
from tripmart.plans.concurrent import run_together
from tripmart.sources import sinks, trips as src
from tripmart.sources.workspace import job_folder
from tripmart.streaming import alert_stream, demand_stream, split_stream
from tripmart.streaming.sources import resumable_folder

CURRENT_FILE = "yellow_trips.parquet"
PRIOR_FILE = "yellow_trips_prior.parquet"
BILLING_FILE = "vendor_trips.parquet"
ZONE_FILE = "zone_lookup.parquet"

# Columns of the validated table that the aggregate tables are built from.
GOLD_INPUTS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "pulocationid",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

CFG = MonthConfig()
PRIOR_PERIOD = Period.month(2024, 12)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_trips(spark, f"{tables_dir}/{CURRENT_FILE}")


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_trips(spark, f"{tables_dir}/{PRIOR_FILE}", src.PRIOR_LAYOUT)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_zone_lookup(spark, f"{tables_dir}/{ZONE_FILE}")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.silver_trips(_trips(spark, tables_dir), CFG)


def _rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.rejected_trips(_trips(spark, tables_dir), CFG)


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_hourly_demand(_silver(spark, tables_dir))


def _zone_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_zone_performance(_silver(spark, tables_dir), _zones(spark, tables_dir))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_payment_analysis(_silver(spark, tables_dir))


# --- landing and layouts -------------------------------------------------------------


def land_bronze_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the raw trips and zone list as ``bronze_trips``/``bronze_lookup`` and count both."""
    raw = src.read_raw_trips(spark, f"{tables_dir}/{CURRENT_FILE}")
    lookup = src.lower_names(spark.read.parquet(f"{tables_dir}/{ZONE_FILE}"))
    src.register_bronze(spark, raw, lookup)
    return src.landing_counts(spark.table("bronze_trips"), spark.table("bronze_lookup"))


def bronze_column_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the raw trip file in file order."""
    return src.list_columns(src.read_raw_trips(spark, f"{tables_dir}/{CURRENT_FILE}"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, dropped and retyped columns between the prior and the current trip file."""
    return quality.schema_drift(
        src.read_raw_trips(spark, f"{tables_dir}/{CURRENT_FILE}"),
        src.read_raw_trips(spark, f"{tables_dir}/{PRIOR_FILE}"),
    )


# --- split, control checks and quality ----------------------------------------------


def build_silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the validated table partitioned by pickup year and month; return it read back."""
    path = f"{job_folder(spark, 'build_silver_trips', tables_dir)}/silver_trips"
    return sinks.write_partitioned(_silver(spark, tables_dir), path)


def build_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected table with one reason per row; return it read back."""
    path = f"{job_folder(spark, 'build_rejected_trips', tables_dir)}/rejected_trips"
    return sinks.replace_table(spark, _rejected(spark, tables_dir), path)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both split tables, then compare their stored row counts with the raw rows."""
    tables = monthly_build.MonthTables(job_folder(spark, "reconcile_layers", tables_dir))
    trips = _trips(spark, tables_dir)
    return split.reconcile(trips, *monthly_build.write_split(spark, trips, tables, CFG))


def silver_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, earliest and latest pickup per stored partition of the validated table."""
    stored = build_silver_trips(spark, tables_dir)
    return stored.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each quality rule, counted independently in one pass."""
    return quality.quality_profile(_trips(spark, tables_dir), CFG)


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows fail none, one or several rules."""
    return quality.rule_overlap(_trips(spark, tables_dir), CFG)


def rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason as a share of all raw rows."""
    return quality.rejection_breakdown(_trips(spark, tables_dir), CFG)


def rejection_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per vendor and reason as a share of the vendor's raw rows."""
    return quality.rejection_by_vendor(_trips(spark, tables_dir), CFG)


def null_predicate_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose validity is true, false or unknown under three-valued logic."""
    return split.null_predicate_loss(_trips(spark, tables_dir), CFG)


def repeated_row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows among the raw trips, every column compared."""
    return quality.repeated_row_profile(src.read_raw_trips(spark, f"{tables_dir}/{CURRENT_FILE}"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL values per raw column."""
    return quality.column_null_profile(src.read_raw_trips(spark, f"{tables_dir}/{CURRENT_FILE}"))


def outside_period_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-period rows of both monthly files per calendar month of pickup."""
    return quality.outside_period_by_month(
        [
            (CFG.period.label, _trips(spark, tables_dir), CFG.period),
            (PRIOR_PERIOD.label, _prior(spark, tables_dir), PRIOR_PERIOD),
        ]
    )


def zone_lookup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names that are missing or shared by several lookup rows."""
    return quality.zone_lookup_audit(_zones(spark, tables_dir))


def lookup_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup matches per validated pickup id and the trips an inner join carries."""
    return zones.lookup_join_coverage(_silver(spark, tables_dir), _zones(spark, tables_dir))


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose total is not the sum of its amount columns, per vendor and payment code."""
    return quality.fare_component_mismatch(_trips(spark, tables_dir))


def trip_duration_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated trips per vendor and duration band."""
    return reports.trip_duration_bands(_silver(spark, tables_dir))


def street_hail_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street-hail share of raw in-period trips per hour, and how many of them validation drops."""
    return reports.street_hail_share_by_hour(_trips(spark, tables_dir), CFG)


def congestion_fee_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion fee collected from validated trips per pickup borough."""
    return zones.congestion_fee_by_borough(_trips(spark, tables_dir), _zones(spark, tables_dir), CFG)


def _billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(src.BILLING_LAYOUT).parquet(f"{tables_dir}/{BILLING_FILE}")


def double_billed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that seem to bill the same ride more than once, for review."""
    return double_billing.double_billed_rides(_billing(spark, tables_dir))


def fares_above_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips charged far above the usual tariff, per vendor and rate code; the trips are written."""
    trips = split.valid_trips(_trips(spark, tables_dir), CFG)
    usual = tariff.learn_tariff(trips)
    path = f"{job_folder(spark, 'fares_above_meter', tables_dir)}/overcharged_trips"
    sinks.replace_table(spark, tariff.overcharged(tariff.with_expected_fare(trips, usual)), path)
    return tariff.fares_above_meter(trips, usual)


def refund_pairs_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated trips and fares per vendor that the billing export shows as paid back."""
    return refunds.refund_pairs_profile(_billing(spark, tables_dir), CFG)


# --- aggregate tables ----------------------------------------------------------------


def gold_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly demand table and return it read back."""
    path = f"{job_folder(spark, 'gold_hourly_demand', tables_dir)}/gold_hourly_demand"
    return sinks.replace_table(spark, _hourly(spark, tables_dir), path)


def gold_zone_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pickup-zone table and return it read back."""
    path = f"{job_folder(spark, 'gold_zone_performance', tables_dir)}/gold_zone_performance"
    return sinks.replace_table(spark, _zone_perf(spark, tables_dir), path)


def gold_payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payment table and return it read back."""
    path = f"{job_folder(spark, 'gold_payment_analysis', tables_dir)}/gold_payment_analysis"
    return sinks.replace_table(spark, _payments(spark, tables_dir), path)


def _trip_revenue(df: DataFrame, name: str, trips: str, revenue_column: str) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"coalesce({trips}, 0) AS t",
        f"coalesce({sum_hundredths_sql(revenue_column)}, 0) AS r",
    )


def gold_totals_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue of the validated table against each aggregate table built from it.

    The columns of the validated table that the aggregates use are written once, and the
    aggregates are built from what was stored.
    """
    path = f"{job_folder(spark, 'gold_totals_agreement', tables_dir)}/silver_trips"
    stored = sinks.replace_table(spark, _silver(spark, tables_dir).select(*GOLD_INPUTS), path)
    lookup = _zones(spark, tables_dir)
    rows = (
        _trip_revenue(stored, "silver_trips", "count(1)", "total_amount")
        .unionByName(_trip_revenue(gold.gold_hourly_demand(stored), "gold_hourly_demand", "sum(trip_count)", "total_revenue"))
        .unionByName(
            _trip_revenue(
                gold.gold_zone_performance(stored, lookup), "gold_zone_performance", "sum(trip_count)", "total_revenue"
            )
        )
        .unionByName(
            _trip_revenue(gold.gold_payment_analysis(stored), "gold_payment_analysis", "sum(trip_count)", "total_revenue")
        )
    )
    # the four rows meet in one window, where each is compared with the validated table's row
    base_t = "max(CASE WHEN table_name = 'silver_trips' THEN t END) OVER ()"
    base_r = "max(CASE WHEN table_name = 'silver_trips' THEN r END) OVER ()"
    return rows.selectExpr(
        "table_name",
        "CAST(t AS BIGINT) AS trips",
        f"{amount_sql('r')} AS revenue",
        f"(t = {base_t} AND r = {base_r}) AS matches_silver",
    )


def silver_trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the validated trips labelled with zone names, partitioned; return it read back."""
    path = f"{job_folder(spark, 'silver_trips_with_zones', tables_dir)}/silver_trips_with_zones"
    labelled = zones.silver_trips_with_zones(_silver(spark, tables_dir), _zones(spark, tables_dir))
    back = sinks.write_partitioned(labelled, path)
    cols = [c for c in back.columns if c not in ("pickup_year", "pickup_month")]
    ordered = cols[:17] + ["pickup_year", "pickup_month"] + cols[17:]
    return back.select(*ordered)


# --- hourly and daily demand ----------------------------------------------------------


def hourly_demand_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When demand peaks: raw trips validated, aggregated by date and hour, rolled up to hours."""
    return reports.demand_by_hour(_hourly(spark, tables_dir), CFG.period.days)


def demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand curve over the hour of day, from the hourly table."""
    return reports.demand_by_hour(_hourly(spark, tables_dir), CFG.period.days)


def hour_demand_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours ranked from busiest to quietest."""
    return reports.hour_demand_rank(_hourly(spark, tables_dir))


def weekday_weekend_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand shape on weekdays against weekends."""
    return reports.weekday_weekend_demand(_hourly(spark, tables_dir))


def demand_by_hour_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips and revenue straight from validated trips."""
    return reports.demand_by_hour_from_silver(_silver(spark, tables_dir))


def hour_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips starting in the afternoon-evening band of hours."""
    first, last = CFG.hour_band
    return reports.hour_band_share(_hourly(spark, tables_dir), first, last)


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour and the hour with the best revenue per trip."""
    return reports.peak_hours(reports.demand_by_hour(_hourly(spark, tables_dir), CFG.period.days))


def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup date."""
    return reports.daily_demand(_hourly(spark, tables_dir))


def dow_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average trips per weekday and hour over the period's calendar dates."""
    return reports.dow_hour_demand(_hourly(spark, tables_dir), CFG.period)


def before_after_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day and revenue per trip before and after the congestion fee began."""
    return reports.before_after_comparison(_hourly(spark, tables_dir), CFG)


def tip_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tipping over the hour of day."""
    return reports.tip_rate_by_hour(_silver(spark, tables_dir), CFG.card_payment_type)


def month_over_month_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly validated trips of the current month against the month before."""
    prior = split.silver_trips(_prior(spark, tables_dir), CFG.for_period(PRIOR_PERIOD))
    return reports.month_over_month_demand(_silver(spark, tables_dir), prior, CFG.period.days, PRIOR_PERIOD.days)


def approx_fare_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fare per hour."""
    return reports.approx_fare_quantiles_by_hour(_silver(spark, tables_dir))


def approx_trip_minutes_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per pickup zone."""
    return reports.approx_trip_minutes_by_zone(_silver(spark, tables_dir))


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment table, most used method first."""
    return reports.payment_summary(_payments(spark, tables_dir))


# --- zones ----------------------------------------------------------------------------


def top_zones_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest pickup zones."""
    return zones.top_zones_by_volume(_zone_perf(spark, tables_dir), CFG.top_k)


def top_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup zones with most revenue."""
    return zones.top_zones_by_revenue(_zone_perf(spark, tables_dir), CFG.top_k)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of revenue of the top 5, 10, 20, 50 and 100 zones."""
    return zones.revenue_concentration(_zone_perf(spark, tables_dir), CFG.revenue_cuts)


def borough_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone trips and revenue rolled up to boroughs."""
    return zones.borough_rollup(_zone_perf(spark, tables_dir))


def zone_group_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips and revenue of the two main airports."""
    return zones.zone_group_share(_zone_perf(spark, tables_dir), CFG.zone_group)


def card_tipping_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names where card riders tip most, among names with enough card trips."""
    return zones.card_tipping_by_zone(
        _silver(spark, tables_dir), _zones(spark, tables_dir), CFG.card_payment_type, CFG.card_min_trips, CFG.top_k
    )


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and hour."""
    return zones.zone_hour_demand(_silver(spark, tables_dir))


def top_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest zones within each borough."""
    return zones.top_zones_per_borough(_zone_perf(spark, tables_dir), CFG.top_k_per_borough)


def od_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of validated trips."""
    return zones.od_zone_flows(_silver(spark, tables_dir))


def airport_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each hour's trips and revenue starting at the airports."""
    return zones.airport_share_by_hour(_silver(spark, tables_dir), CFG.zone_group)


def zone_volume_revenue_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's rank by trips against its rank by revenue."""
    return zones.zone_volume_revenue_ranks(_zone_perf(spark, tables_dir))


def borough_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of every hour's trips."""
    return zones.borough_hour_demand(_silver(spark, tables_dir), _zones(spark, tables_dir))


def before_after_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The before-and-after comparison per pickup borough."""
    return zones.before_after_by_borough(_silver(spark, tables_dir), _zones(spark, tables_dir), CFG)


def zone_demand_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone in 15-minute windows."""
    return zones.zone_demand_15min(_silver(spark, tables_dir))


def cabs_in_use_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cabs carry passengers at the same time in every hour of the month."""
    return fleet.cabs_in_use_by_hour(_silver(spark, tables_dir), CFG)


def empty_cabs_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty cabs that each zone needs at the start of each day."""
    return fleet.empty_cabs_needed(_silver(spark, tables_dir), CFG)


def cab_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long cabs wait in each zone for the next passenger after a dropoff."""
    return waiting.cab_waiting_times(_silver(spark, tables_dir))


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest way from every zone to every other, also where hardly any trip went directly."""
    return travel.zone_travel_times(_silver(spark, tables_dir))


def travel_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions of zones that riders mostly stay within."""
    return regions.travel_regions(_silver(spark, tables_dir))


def fee_effect_on_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip minutes before and after the congestion fee, for the same ways at the same time of day."""
    prior = split.valid_trips(_prior(spark, tables_dir), CFG.for_period(PRIOR_PERIOD))
    current = split.valid_trips(_trips(spark, tables_dir), CFG)
    return travel.fee_effect_on_travel_time(prior.unionByName(current), CFG.cut_date)


def fee_effect_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins of error for the change in trips and revenue after the fee, per borough."""
    return margins.fee_effect_margins(_silver(spark, tables_dir), _zones(spark, tables_dir), CFG)


def zone_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each zone's share of the city's demand changed most."""
    return shifts.zone_demand_shifts(_silver(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual pickups per zone and hour of the last week of January."""
    return forecast.zone_demand_forecast(_silver(spark, tables_dir), cfg=CFG)


# --- whole jobs and streams -------------------------------------------------------------


def trip_month_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly job; rows written per table."""
    return monthly_build.build_month(
        spark, f"{tables_dir}/{CURRENT_FILE}", f"{tables_dir}/{ZONE_FILE}", job_folder(spark, "trip_month_build", tables_dir), CFG
    )


def publish_month_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the month's five tables at lasting places; rows and columns found there."""
    root = job_folder(spark, "publish_month_tables", tables_dir)
    return publish.publish_month(spark, f"{tables_dir}/{CURRENT_FILE}", f"{tables_dir}/{ZONE_FILE}", root, CFG)


def _months(tables_dir: str) -> list[incremental.MonthFile]:
    return [
        incremental.MonthFile(f"{tables_dir}/{PRIOR_FILE}", PRIOR_PERIOD, src.PRIOR_LAYOUT),
        incremental.MonthFile(f"{tables_dir}/{CURRENT_FILE}", CFG.period, src.CURRENT_LAYOUT),
    ]


def monthly_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the prior month (older layout) and the current month into shared partitioned tables."""
    root = job_folder(spark, "monthly_incremental_load", tables_dir)
    return incremental.incremental_load(spark, _months(tables_dir), root, CFG)


def route_stray_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both months rebuilt with every trip in the month it took place, whichever file it came in."""
    root = job_folder(spark, "route_stray_trips", tables_dir)
    return stray_trips.route_stray_trips(spark, _months(tables_dir), root, CFG)


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five published reports as quoted CSV; rows written per report.

    The three aggregate tables are stored once and every report reads the stored copy, so
    the raw trips are scanned once per aggregate table rather than once per report.
    """
    tables = monthly_build.MonthTables(job_folder(spark, "export_report_csv", tables_dir))
    hourly, zone_perf, payments = run_together(
        lambda: sinks.replace_table(spark, _hourly(spark, tables_dir), tables.hourly),
        lambda: sinks.replace_table(spark, _zone_perf(spark, tables_dir), tables.zones),
        lambda: sinks.replace_table(spark, _payments(spark, tables_dir), tables.payments),
    )
    named = exports.published_reports(hourly, zone_perf, payments, CFG)
    return exports.export_reports(spark, named, tables.exports)


def stream_validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split run as a stream over the raw trip file, then reconciled."""
    files = f"{tables_dir}/{CURRENT_FILE}*"
    root = resumable_folder(spark, job_folder(spark, "stream_validate_split", tables_dir), files)
    return split_stream.stream_validate_split(
        spark, files, f"{root}/tables", f"{root}/checkpoints", CFG
    )


def stream_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly demand table kept current over a stream of the raw trip file."""
    files = f"{tables_dir}/{CURRENT_FILE}*"
    root = resumable_folder(spark, job_folder(spark, "stream_hourly_demand", tables_dir), files)
    return demand_stream.stream_hourly_demand(
        spark, files, f"{root}/gold_hourly_demand", f"{root}/checkpoint", CFG
    )


def quiet_zone_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones without a pickup for an hour, from a stream of the raw trip file."""
    files = f"{tables_dir}/{CURRENT_FILE}*"
    root = resumable_folder(spark, job_folder(spark, "quiet_zone_alerts", tables_dir), files)
    return alert_stream.quiet_zone_alerts(spark, files, root, CFG)
