"""Trips counted in the month they took place, whichever file they came in."""

from __future__ import annotations

import datetime as dt

from tests.edge_rows import D, P, row, trips_frame
from tripmart.config import Period
from tripmart.plans import jobs
from tripmart.plans.incremental import MonthFile
from tripmart.plans.stray_trips import route_stray_trips
from tripmart.sources.trips import CURRENT_LAYOUT

DECEMBER = {P: dt.datetime(2024, 12, 31, 23), D: dt.datetime(2025, 1, 1, 1), "total_amount": 20.5}


def test_made_up_files(spark, scratch):
    trips_frame(spark, [row({}), row(DECEMBER), row(DECEMBER), row({"total_amount": 0.0})]).write.parquet(f"{scratch}/jan")
    trips_frame(spark, [row(DECEMBER)]).write.parquet(f"{scratch}/dec")
    months = [
        MonthFile(f"{scratch}/dec", Period.month(2024, 12), CURRENT_LAYOUT),
        MonthFile(f"{scratch}/jan", Period.month(2025, 1), CURRENT_LAYOUT),
    ]
    for _ in range(2):  # a second run replaces the tables of the first
        rows = {tuple(r) for r in route_stray_trips(spark, months, f"{scratch}/out").collect()}
        assert rows == {("2024-12", 3, 2, 61.5, 41.0), ("2025-01", 1, 0, 13.0, 0.0)}


def test_other_trips_are_those_of_the_monthly_load(spark, small_dir):
    routed = {r.trip_month: r.trips - r.stray_trips for r in jobs.route_stray_trips(spark, small_dir).collect()}
    loaded = jobs.monthly_incremental_load(spark, small_dir).collect()
    assert sorted(routed.values()) == sorted(r.silver_rows for r in loaded)
