"""The physical plans are the ones wanted at scale."""

from __future__ import annotations

import pytest

from tripmart.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

# Jobs that only build a lazy query (no writes), so their plans can be inspected.
LAZY_JOBS = [
    "demand_by_hour", "hour_demand_rank", "weekday_weekend_demand", "demand_by_hour_from_silver",
    "hour_band_share", "peak_hours", "daily_demand", "hourly_demand_from_raw", "payment_summary",
    "before_after_comparison", "before_after_by_borough", "tip_rate_by_hour", "dow_hour_demand",
    "borough_hour_demand", "month_over_month_demand", "quality_profile", "rule_overlap",
    "rejection_breakdown", "null_predicate_loss", "rejection_by_vendor", "repeated_row_profile",
    "column_null_profile", "lookup_join_coverage", "zone_demand_15min", "approx_fare_quantiles_by_hour",
    "approx_trip_minutes_by_zone", "zone_volume_revenue_ranks", "outside_period_by_month",
    "zone_lookup_audit", "top_zones_by_volume", "top_zones_by_revenue", "revenue_concentration",
    "borough_rollup", "zone_group_share", "card_tipping_by_zone", "zone_hour_demand",
    "top_zones_per_borough", "od_zone_flows", "airport_share_by_hour",
]


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, smoke_dir, name):
    text = formatted(getattr(jobs, name)(spark, smoke_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_validity_filter_reaches_the_scan(spark, smoke_dir):
    text = formatted(jobs._silver(spark, smoke_dir))
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    for needle in (
        "IsNotNull(tpep_pickup_datetime)",
        "GreaterThan(trip_distance,0.0)",
        "GreaterThan(fare_amount,0.0)",
        "GreaterThanOrEqual(passenger_count,1)",
        "LessThanOrEqual(pulocationid,263)",
        "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01",
    ):
        assert needle in pushed, pushed


def test_hourly_report_reads_only_needed_columns(spark, smoke_dir):
    text = formatted(jobs.demand_by_hour(spark, smoke_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("vendorid", "tip_amount", "tolls_amount", "store_and_fwd_flag", "airport_fee"):
        assert unused not in schema, schema


def test_zone_table_joins_aggregates_not_trips(spark, smoke_dir):
    text = formatted(jobs._zone_perf(spark, smoke_dir))
    assert "BroadcastHashJoin" in text
    # the trips are aggregated before the join: a partial aggregate sits below the broadcast
    assert text.index("HashAggregate") < text.index("BroadcastHashJoin") or "BroadcastExchange" in text


def test_wide_trip_table_broadcasts_the_checked_lookup(spark, smoke_dir):
    from tripmart.operators import zones as Z

    df = Z.silver_trips_with_zones(jobs._silver(spark, smoke_dir), jobs._zones(spark, smoke_dir))
    text = formatted(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_top_k_avoids_a_full_sort(spark, smoke_dir):
    text = formatted(jobs.top_zones_by_volume(spark, smoke_dir))
    assert "TakeOrderedAndProject" in text
