"""Approximate quantiles against exact ranks computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators import reports, split
from tripmart.sources.trips import read_trips


def _rank_errors(silver, key, value, result, q_cols, slack_one):
    """Largest |position - q*n| / n of each returned value inside its group, by brute force."""
    w = Window.partitionBy(key).orderBy(value)
    ranked = silver.select(
        F.col(key).alias("k"),
        F.col(value).alias("v"),
        F.rank().over(w).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"),
    )
    spans = ranked.groupBy("k", "v").agg(F.min("lo").alias("lo"), F.max("n").alias("n"), F.count(F.lit(1)).alias("c"))
    spans = {(r.k, r.v): (r.lo, r.lo + r.c - 1, r.n) for r in spans.collect()}
    for row in result.collect():
        for q, col in q_cols:
            got = row[col]
            lo, hi, n = spans[(row[0], got)]
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            allowed = max(0.01 * n, 1.0) if slack_one else 0.01 * n
            assert distance <= allowed + 1e-9, (row, q, lo, hi, n)


def test_fare_quantiles_within_one_percent_rank(spark, small_dir):
    silver = split.silver_trips(read_trips(spark, f"{small_dir}/yellow_trips.parquet"))
    result = reports.approx_fare_quantiles_by_hour(silver)
    counts = {r.pickup_hour: r[1] for r in silver.groupBy("pickup_hour").count().collect()}
    assert {r.pickup_hour: r.trips for r in result.collect()} == counts
    _rank_errors(silver, "pickup_hour", "fare_amount", result, [(0.5, "fare_p50"), (0.9, "fare_p90")], True)


def test_minutes_quantiles_within_one_percent_rank(spark, small_dir):
    silver = split.silver_trips(read_trips(spark, f"{small_dir}/yellow_trips.parquet"))
    result = reports.approx_trip_minutes_by_zone(silver)
    _rank_errors(
        silver, "pulocationid", "trip_minutes", result, [(0.5, "minutes_p50"), (0.9, "minutes_p90")], True
    )
    assert not any(math.isnan(r.minutes_p50) for r in result.collect())
