"""Reports on small made-up aggregate tables, with results computed by hand: ties and NULLs included."""

from __future__ import annotations

import pytest

from tripmart.operators import reports, zones

ZONES = (
    "borough string, zone string, location_id int, trip_count bigint, total_revenue double,"
    " avg_fare double, avg_tip double, avg_distance double, revenue_per_trip double"
)
HOURLY = "pickup_hour int, pickup_dow int, trip_count bigint"
PAYMENTS = "payment_type bigint, payment_label string, trip_count bigint"


@pytest.fixture()
def zone_perf(spark):
    rows = [
        ("North", "Mill", 7, 40, 100.05, 2.0, 0.1, 1.1, 2.5),
        ("North", "Lake", 3, 40, 300.0, 7.0, 0.2, 1.2, 7.5),
        (None, None, 9, 60, 300.0, 4.0, 0.3, 1.3, 5.0),
        ("South", "Port", 58, 3, 299.95, 90.0, None, 1.4, 99.98),
        ("South", None, 12, 57, 0.01, 1.0, 0.5, None, 0.0),
    ]
    return spark.createDataFrame(rows, ZONES)


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_top_zones_by_volume(zone_perf):
    assert collected(zones.top_zones_by_volume(zone_perf, 3)) == [
        (None, None, 60, 300.0, 4.0, 0.3, 5.0),
        ("South", None, 57, 0.01, 1.0, 0.5, 0.0),
        ("North", "Lake", 40, 300.0, 7.0, 0.2, 7.5),  # as many trips as zone 7
    ]


def test_top_zones_by_revenue(zone_perf):
    assert collected(zones.top_zones_by_revenue(zone_perf, 3)) == [
        ("North", "Lake", 300.0, 40, 7.5, 1.2),  # as much revenue as zone 9
        (None, None, 300.0, 60, 5.0, 1.3),
        ("South", "Port", 299.95, 3, 99.98, 1.4),
    ]
    assert len(collected(zones.top_zones_by_revenue(zone_perf))) == 5


def test_borough_rollup(zone_perf):
    rows = collected(zones.borough_rollup(zone_perf))
    assert rows[0] == ("North", 80, 400.05, 5.0)  # 5.000625
    assert sorted(rows[1:], key=str) == [("South", 60, 299.96, 5.0), (None, 60, 300.0, 5.0)]  # 4.99933


def test_zone_group_share(spark, zone_perf):
    # 43 of 200 trips are 21.5%; 599.95 of 1000.01 dollars are 59.994%
    assert collected(zones.zone_group_share(zone_perf, (58, 3, 211))) == [(43, 599.95, 21.5, 60.0)]
    # 1 of 16 trips are 6.25%, half a tenth above 6.2
    two = spark.createDataFrame([("N", "a", 58, 1, 1.0, *[None] * 4), (None, None, 1, 15, 15.0, *[None] * 4)], ZONES)
    assert collected(zones.zone_group_share(two)) == [(1, 1.0, 6.3, 6.3)]
    assert collected(zones.zone_group_share(two.limit(0))) == [(0, 0.0, None, None)]


def test_weekday_weekend_demand(spark):
    hourly = spark.createDataFrame([(8, 1, 2), (8, 5, 3), (8, 6, 10), (8, 7, 11), (8, 7, 11), (0, 7, 1)], HOURLY)
    assert collected(reports.weekday_weekend_demand(hourly)) == [
        ("Weekday", 8, 3.0),  # 2.5
        ("Weekend", 0, 1.0),
        ("Weekend", 8, 11.0),  # 10.67
    ]


def test_payment_summary(spark):
    rows = [(2, "Cash", 5), (1, "Credit card", 9), (None, "Undocumented code", 5), (4, "Dispute", 7)]
    got = collected(reports.payment_summary(spark.createDataFrame(rows, PAYMENTS)))
    assert got[:2] == [rows[1], rows[3]] and set(got[2:]) == {rows[0], rows[2]}
