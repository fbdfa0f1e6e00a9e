"""Loading months into shared partitioned tables replaces only those months."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.config import Period
from tripmart.plans.incremental import MonthFile, incremental_load
from tripmart.sources.trips import CURRENT_LAYOUT, PRIOR_LAYOUT


def _months(d):
    return [
        MonthFile(f"{d}/yellow_trips_prior.parquet", Period.month(2024, 12), PRIOR_LAYOUT),
        MonthFile(f"{d}/yellow_trips.parquet", Period.month(2025, 1), CURRENT_LAYOUT),
    ]


def _stored(spark, out):
    silver = spark.read.parquet(f"{out}/silver_trips").groupBy("pickup_year", "pickup_month").count()
    rejected = spark.read.parquet(f"{out}/rejected_trips").groupBy("source_month").count()
    return sorted(silver.collect()), sorted(rejected.collect())


def test_reload_is_idempotent_and_leaves_other_months(spark, small_dir, scratch):
    first = sorted(incremental_load(spark, _months(small_dir), scratch).collect())
    stored = _stored(spark, scratch)
    assert [r.source_month for r in first] == ["2024-12", "2025-01"]
    assert all(r.bronze_rows == r.silver_rows + r.rejected_rows for r in first)
    # reload January only: December is untouched and nothing doubles
    again = incremental_load(spark, _months(small_dir)[1:], scratch).collect()
    assert [tuple(r) for r in again] == [tuple(first[1])]
    assert _stored(spark, scratch) == stored
    silver_parts = {(r.pickup_year, r.pickup_month) for r in stored[0]}
    assert silver_parts == {(2024, 12), (2025, 1)}


def test_prior_month_january_rows_are_rejected(spark, small_dir, scratch):
    incremental_load(spark, _months(small_dir)[:1], scratch)
    rejected = spark.read.parquet(f"{scratch}/rejected_trips")
    jan = rejected.filter(F.year("tpep_pickup_datetime") == 2025).groupBy("rejection_reason").count().collect()
    reasons = {r.rejection_reason for r in jan}
    assert "outside_period" in reasons
    silver = spark.read.parquet(f"{scratch}/silver_trips")
    assert {(r.pickup_year, r.pickup_month) for r in silver.select("pickup_year", "pickup_month").distinct().collect()} == {(2024, 12)}


def test_reload_with_no_valid_rows_empties_the_month(spark, small_dir, scratch):
    from tests.edge_rows import row, trips_frame

    incremental_load(spark, _months(small_dir), f"{scratch}/tables")
    # made-up January file whose two rows both fail validation
    bad = trips_frame(spark, [row({"passenger_count": 0}, 1), row({"fare_amount": -3.0}, 2)])
    bad.write.parquet(f"{scratch}/bad.parquet")
    out = incremental_load(spark, [MonthFile(f"{scratch}/bad.parquet", Period.month(2025, 1))], f"{scratch}/tables")
    assert [tuple(r) for r in out.collect()] == [("2025-01", 2, 0, 2)]
    silver = spark.read.parquet(f"{scratch}/tables/silver_trips")
    months = {(r.pickup_year, r.pickup_month) for r in silver.select("pickup_year", "pickup_month").distinct().collect()}
    assert months == {(2024, 12)}
    rejected = spark.read.parquet(f"{scratch}/tables/rejected_trips").filter("source_month = '2025-01'")
    assert sorted(r.vendorid for r in rejected.collect()) == [1, 2]
