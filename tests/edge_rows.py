"""Small hand-made trips with hand-computed outcomes.

The rows are made up for the tests. The base trip is a Monday 08:00 pickup in January
2025, ten minutes long, one passenger, 2.0 miles from zone 10 to zone 20, paid by card:
fare 10.00, tip 2.00, no tolls, total 13.00. Each case changes one thing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.trips import CURRENT_LAYOUT

BASE = dict(
    vendorid=1,
    tpep_pickup_datetime=dt.datetime(2025, 1, 6, 8, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2025, 1, 6, 8, 10, 0),
    passenger_count=1,
    trip_distance=2.0,
    ratecodeid=1,
    store_and_fwd_flag="N",
    pulocationid=10,
    dolocationid=20,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=0.5,
    total_amount=13.0,
    congestion_surcharge=0.0,
    airport_fee=0.0,
    cbd_congestion_fee=0.0,
)

P = "tpep_pickup_datetime"
D = "tpep_dropoff_datetime"

# (case number, changes from the base row, expected reason or None for validated, Q2 flags)
CASES = [
    (1, {}, None, 0),
    (2, {P: None}, "missing_timestamp", 0),
    (3, {D: dt.datetime(2025, 1, 6, 8, 0, 0)}, "invalid_time_order", 1),
    (4, {"trip_distance": 0.0}, "nonpositive_distance", 1),
    (5, {"fare_amount": -10.0, "total_amount": -13.0}, "nonpositive_fare", 2),
    (6, {"total_amount": 0.0}, "nonpositive_total", 1),
    (7, {"passenger_count": None}, "invalid_passenger_count", 1),
    (8, {"passenger_count": 7}, "invalid_passenger_count", 1),
    (9, {"passenger_count": 6, "pulocationid": 263, "dolocationid": 1}, None, 0),
    (10, {"dolocationid": 264}, "invalid_location_id", 1),
    (11, {P: dt.datetime(2025, 2, 1, 0, 0, 0), D: dt.datetime(2025, 2, 1, 0, 10, 0)}, "outside_period", 1),
    (12, {P: dt.datetime(2025, 1, 31, 23, 55, 0), D: dt.datetime(2025, 2, 1, 0, 5, 0)}, None, 0),
    (13, {P: dt.datetime(2025, 1, 5, 0, 0, 0), D: dt.datetime(2025, 1, 5, 0, 10, 0)}, None, 0),
    (14, {"fare_amount": None}, "missing_required_value", 0),
    (15, {"passenger_count": None, "trip_distance": 0.0}, "nonpositive_distance", 2),
    (16, {"payment_type": 0, "tip_amount": -1.0}, None, 0),
]


def row(changes: dict, case: int = 1) -> tuple:
    """A raw trip: the base row with ``changes``; the vendor code carries the case number."""
    values = dict(BASE, vendorid=case, **changes)
    return tuple(values[f.name] for f in CURRENT_LAYOUT.fields)


def trips_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CURRENT_LAYOUT)


def edge_trips(spark: SparkSession) -> DataFrame:
    """All sixteen cases; ``vendorid`` is the case number (vendor is never validated)."""
    return trips_frame(spark, [row(c, n) for n, c, _, _ in CASES])
