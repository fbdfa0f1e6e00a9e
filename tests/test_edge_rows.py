"""Hand-computed outcomes on small made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.edge_rows import CASES, edge_trips, row, trips_frame
from tripmart.functions.exact import exact_ratio
from tripmart.operators import gold, reports, split, zones

CASE_REASON = {n: reason for n, _, reason, _ in CASES}


@pytest.fixture()
def trips(spark):
    return edge_trips(spark)


def test_reasons_follow_rule_order(trips):
    got = {r["vendorid"]: r["rejection_reason"] for r in split.rejected_trips(trips).collect()}
    assert got == {n: reason for n, reason in CASE_REASON.items() if reason}


def test_validated_rows(trips):
    silver = {r["vendorid"]: r for r in split.silver_trips(trips).collect()}
    assert sorted(silver) == [n for n, reason in CASE_REASON.items() if reason is None]
    base = silver[1]
    assert (base.pickup_hour, base.pickup_dow, base.trip_minutes, base.tip_pct_of_fare) == (8, 1, 10.0, 20.0)
    assert (base.pickup_year, base.pickup_month, base.pickup_date) == (2025, 1, dt.date(2025, 1, 6))
    assert silver[13].pickup_dow == 7
    assert silver[16].tip_pct_of_fare == -10.0
    assert silver[12].pickup_date == dt.date(2025, 1, 31)


def test_three_valued_split(trips):
    r = split.null_predicate_loss(trips).first()
    assert (r.bronze_rows, r.valid_rows, r.invalid_rows, r.unknown_rows) == (16, 5, 9, 2)


def test_split_keeps_every_row(trips):
    r = split.reconcile(trips, split.silver_trips(trips), split.rejected_trips(trips)).first()
    assert (r.bronze_rows, r.silver_rows, r.rejected_rows, r.reconciliation_status) == (16, 5, 11, "PASS")


def test_payment_label_and_cut_date(spark, trips):
    silver = split.silver_trips(trips)
    labels = {r.payment_type: r.payment_label for r in gold.gold_payment_analysis(silver).collect()}
    assert labels == {1: "Credit card", 0: "Undocumented code"}
    periods = {r.period: r.trips for r in reports.before_after_comparison(gold.gold_hourly_demand(silver)).collect()}
    assert periods == {"After congestion pricing (Jan 5-31)": 5}


def test_ties_share_rank_and_enter_running_sum_together(spark):
    hourly = spark.createDataFrame([(1, 10), (2, 10), (3, 5)], "pickup_hour int, trip_count bigint")
    ranks = {r.pickup_hour: r.demand_rank for r in reports.hour_demand_rank(hourly).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}
    zone_perf = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 5.0)], "location_id int, total_revenue double")
    shares = {r.zones_included: r.pct_of_total_revenue for r in zones.revenue_concentration(zone_perf, (1, 2, 3, 4)).collect()}
    assert shares == {1: 80.0, 2: 80.0, 3: 100.0}


def test_tip_rate_is_a_ratio_of_sums(spark):
    rows = [row({"fare_amount": 10.0, "tip_amount": 5.0}), row({"fare_amount": 90.0, "tip_amount": 9.0})]
    silver = split.silver_trips(trips_frame(spark, rows))
    assert gold.gold_payment_analysis(silver).first().tip_pct_of_fare == 14.0


def test_exact_half_rounds_away_from_zero(spark):
    rows = [row({"fare_amount": 1.00}), row({"fare_amount": 1.01})]
    hourly = gold.gold_hourly_demand(split.silver_trips(trips_frame(spark, rows)))
    assert hourly.first().avg_fare == 1.01
    neg = spark.createDataFrame([(-1005,)], "h bigint").select(exact_ratio("h", "1000", 2).alias("v"))
    assert neg.first().v == -1.01


def test_lookup_gaps_and_repeats(spark):
    trips = trips_frame(spark, [row({"pulocationid": 10}), row({"pulocationid": 11}), row({"pulocationid": 12})])
    lookup = spark.createDataFrame(
        [(10, "A", "Ten"), (12, "A", "Twelve"), (12, "A", "Twelve")], "locationid int, borough string, zone string"
    )
    perf = {r.location_id: r.trip_count for r in gold.gold_zone_performance(split.silver_trips(trips), lookup).collect()}
    assert perf == {10: 1, 12: 2}
    cover = {r.location_id: (r.lookup_rows, r.joined_trips) for r in zones.lookup_join_coverage(split.silver_trips(trips), lookup).collect()}
    assert cover == {10: (1, 1), 11: (0, 0), 12: (2, 2)}


def test_non_finite_amounts_are_never_valid(spark):
    rows = [row({"fare_amount": float("nan")}, 1), row({"total_amount": float("inf")}, 2), row({}, 3)]
    trips = trips_frame(spark, rows)
    assert [r.vendorid for r in split.silver_trips(trips).collect()] == [3]
    reasons = {r.vendorid: r.rejection_reason for r in split.rejected_trips(trips).collect()}
    assert reasons == {1: "missing_required_value", 2: "missing_required_value"}


def test_per_row_ratio_matches_wide_path(spark):
    from tripmart.functions.exact import ratio_sql, row_ratio_sql

    values = [(200, 1000), (-1, 1000), (5, 3), (-5, 3), (0, 7), (7, 0), (None, 5), (10**15, 3), (-(10**16), 7), (1, 10**17)]
    df = spark.createDataFrame(values, "n bigint, d bigint")
    got = df.selectExpr(f"{row_ratio_sql('n', 'd', 2, 100)} AS fast", f"{ratio_sql('n', 'd', 2, 100)} AS wide").collect()
    assert all(r.fast == r.wide for r in got)
    assert [r.wide for r in got][:6] == [20.0, -0.1, 166.67, -166.67, 0.0, None]


def test_trip_duration_bands(spark):
    import datetime as dt

    start = dt.datetime(2025, 1, 6, 8, 0, 0)
    lengths = [30, 600, 600, 5000, 20000, 200000]
    rows = [row({"tpep_dropoff_datetime": start + dt.timedelta(seconds=s)}, 1) for s in lengths]
    got = [(r.band_order, r.trips, r.pct_of_vendor_trips) for r in reports.trip_duration_bands(split.silver_trips(trips_frame(spark, rows))).collect()]
    assert got == [(1, 1, 16.67), (2, 2, 33.33), (3, 1, 16.67), (4, 1, 16.67), (5, 1, 16.67)]


def test_street_hail_share(spark):
    rows = [
        row({}, 1),
        row({"payment_type": 0, "passenger_count": None}, 2),
        row({"payment_type": 0}, 3),
        row({"payment_type": 0, "tpep_pickup_datetime": None}, 4),
    ]
    r = reports.street_hail_share_by_hour(trips_frame(spark, rows)).collect()
    assert [tuple(x) for x in r] == [(8, 3, 2, 66.7, 1)]


def test_congestion_fee_by_borough(spark):
    rows = [
        row({"cbd_congestion_fee": 0.75, "pulocationid": 10}, 1),
        row({"cbd_congestion_fee": 0.0, "pulocationid": 10}, 2),
        row({"cbd_congestion_fee": None, "pulocationid": 11}, 3),
        row({"cbd_congestion_fee": 0.75, "passenger_count": 0, "pulocationid": 10}, 4),
    ]
    lookup = spark.createDataFrame([(10, "North", "Ten"), (11, "South", "Eleven")], "locationid int, borough string, zone string")
    got = [tuple(r) for r in zones.congestion_fee_by_borough(trips_frame(spark, rows), lookup).collect()]
    assert got == [("North", 2, 1, 50.0, 0.75), ("South", 1, 0, 0.0, 0.0)]
