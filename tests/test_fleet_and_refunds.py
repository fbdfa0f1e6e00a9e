"""Cabs in use, empty cabs and refunds, on small made-up trips and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tests.edge_rows import D, P, row, trips_frame
from tripmart.operators import fleet, refunds, split
from tripmart.plans import jobs


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute)


def silver_of(spark, *trips: dict):
    return split.silver_trips(trips_frame(spark, [row(t) for t in trips]))


def test_cabs_in_use(spark):
    silver = silver_of(
        spark,
        {P: at(6, 8, 50), D: at(6, 9, 10)},
        {P: at(6, 9, 10), D: at(6, 9, 40)},
        {P: at(6, 9, 20), D: at(6, 10)},
        {P: at(31, 23, 30), D: dt.datetime(2025, 2, 1, 5)},
    )
    rows = {r.hour_start: tuple(r)[1:] for r in fleet.cabs_in_use_by_hour(silver).collect()}
    assert len(rows) == 744
    assert rows[at(6, 8)] == (1, 1, 0.17)
    assert rows[at(6, 9)] == (2, 2, 1.33)
    assert rows[at(6, 10)] == (0, 0, 0.0)  # the last trip ended as the hour began
    assert rows[at(31, 23)] == (1, 1, 0.5)


def test_cabs_in_use_without_trips(spark):
    rows = fleet.cabs_in_use_by_hour(silver_of(spark)).collect()
    assert len(rows) == 744 and {tuple(r)[1:] for r in rows} == {(0, 0, 0.0)}


def test_empty_cabs(spark):
    elsewhere = {"dolocationid": 20}
    silver = silver_of(
        spark,
        {P: at(6, 8), D: at(6, 12), **elsewhere},
        {P: at(6, 8, 10), D: at(6, 12), **elsewhere},
        {P: at(6, 9), D: at(6, 12), **elsewhere},
        {P: at(6, 7), D: at(6, 8, 10), "pulocationid": 30, "dolocationid": 10},
    )
    day = dt.date(2025, 1, 6)
    assert {tuple(r) for r in fleet.empty_cabs_needed(silver).collect()} == {
        (10, day, 3, 1, 2),
        (20, day, 0, 3, 0),
        (30, day, 1, 0, 1),
    }


def test_fleet_against_plain_python(spark, small_dir):
    trips = [tuple(r) for r in jobs._silver(spark, small_dir).select(P, D, "pulocationid", "dolocationid").collect()]
    end = dt.datetime(2025, 2, 1)
    changes, zones = Counter(), defaultdict(list)
    for pickup, dropoff, origin, goal in trips:
        changes[pickup] += 1
        changes[dropoff] -= 1
        zones[origin, pickup.date()].append((pickup, 1))
        if dropoff < end:
            zones[goal, dropoff.date()].append((dropoff, -1))
    peaks, level = {}, 0
    for hour in (dt.datetime(2025, 1, 1) + dt.timedelta(hours=h) for h in range(744)):
        changes[hour] += 0
    for moment in sorted(m for m in changes if m < end):
        level += changes[moment]
        hour = moment.replace(minute=0, second=0, microsecond=0)
        peaks[hour] = max(peaks.get(hour, 0), level)
    needed = {}
    for key, moves in zones.items():
        lacking = most = 0
        for _, change in sorted(moves):
            lacking += change
            most = max(most, lacking)
        needed[key] = most
    assert {r.hour_start: r.peak_in_use for r in jobs.cabs_in_use_by_hour(spark, small_dir).collect()} == peaks
    result = jobs.empty_cabs_needed(spark, small_dir).collect()
    assert {(r.location_id, r.service_date): r.empty_cabs_needed for r in result} == needed
    assert sum(r.pickups for r in result) == len(trips)


def test_refund_pairs(spark):
    """Trip numbers and fares are made up for the test."""
    cases = [
        ("1", 10.0, {}),
        ("1", 10.0, {}),
        ("1", -10.0, {}),  # one of two equal charges is paid back
        ("2", 20.1, {"passenger_count": None}),
        ("2", -20.1, {}),  # its charge is no validated trip
        ("3", 30.0, {}),
        ("3", -12.0, {}),  # pays back a part only
        (None, 5.0, {}),
        (None, -5.0, {}),
    ]
    trips = None
    for number, fare, changes in cases:
        one = trips_frame(spark, [row({"fare_amount": fare, **changes})]).selectExpr(
            f"CAST({number or 'NULL'} AS BIGINT) AS vendor_trip_id", "*"
        )
        trips = one if trips is None else trips.unionByName(one)
    assert [tuple(r) for r in refunds.refund_pairs_profile(trips).collect()] == [(1, 4, 4, 2, 1, 10.0, 25.0)]
    assert refunds.refund_pairs_profile(trips.where("false")).collect() == []
