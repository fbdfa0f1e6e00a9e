"""Properties that hold on the sample tables whatever their content."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.operators import gold, reports, split
from tripmart.plans import jobs, monthly_build
from tripmart.sources.trips import read_trips, read_zone_lookup


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_trips(spark, f"{small_dir}/yellow_trips.parquet")


@pytest.fixture(scope="module")
def lookup(spark, small_dir):
    return read_zone_lookup(spark, f"{small_dir}/zone_lookup.parquet")


def test_split_partitions_the_raw_rows(raw):
    common = [c for c in split.REJECTED_COLUMNS if c != "rejection_reason"]
    cast = [F.col(c).cast("bigint").alias(c) if c == "passenger_count" else F.col(c) for c in common]
    both = split.silver_trips(raw).select(*cast).unionByName(split.rejected_trips(raw).select(*cast))
    base = raw.select(*cast)
    assert base.exceptAll(both).count() == 0
    assert both.exceptAll(base).count() == 0


def test_aggregates_account_for_every_validated_trip(spark, small_dir):
    rows = jobs.gold_totals_agreement(spark, small_dir).collect()
    assert len(rows) == 4 and all(r.matches_silver for r in rows)


def test_hourly_table_and_validated_trips_agree(raw):
    silver = split.silver_trips(raw)
    a = reports.demand_by_hour(gold.gold_hourly_demand(silver)).select("pickup_hour", "total_trips", "total_revenue")
    b = reports.demand_by_hour_from_silver(silver)
    assert a.collect() == b.collect()


def test_results_do_not_depend_on_partitioning(raw):
    a = gold.gold_hourly_demand(split.silver_trips(raw))
    b = gold.gold_hourly_demand(split.silver_trips(raw.repartition(7, "pulocationid")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, raw):
    before = sorted(gold.gold_hourly_demand(split.silver_trips(raw)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(gold.gold_hourly_demand(split.silver_trips(raw)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_rerun_replaces_outputs_whole(spark, small_dir, scratch):
    trips_path, zones_path = f"{small_dir}/yellow_trips.parquet", f"{small_dir}/zone_lookup.parquet"
    first = sorted(monthly_build.build_month(spark, trips_path, zones_path, scratch, export=False).collect())
    second = sorted(monthly_build.build_month(spark, trips_path, zones_path, scratch, export=False).collect())
    assert first == second
    partitions = os.listdir(f"{scratch}/silver_trips")
    assert sorted(p for p in partitions if p.startswith("pickup_year=")) == ["pickup_year=2025"]


def test_failing_control_check_stops_before_aggregates(spark, small_dir, scratch, monkeypatch):
    real = monthly_build.write_split

    def split_missing_a_row(spark_, trips, tables, cfg):
        return real(spark_, trips.limit(trips.count() - 1), tables, cfg)

    monkeypatch.setattr(monthly_build, "write_split", split_missing_a_row)
    with pytest.raises(monthly_build.ReconciliationError):
        monthly_build.build_month(
            spark, f"{small_dir}/yellow_trips.parquet", f"{small_dir}/zone_lookup.parquet", scratch, export=False
        )
    tables = monthly_build.MonthTables(scratch)
    assert os.path.exists(tables.silver)
    assert not any(os.path.exists(p) for p in (tables.hourly, tables.zones, tables.payments, tables.exports))


def test_reconcile_reports_fail_when_rows_are_missing(raw):
    silver = split.silver_trips(raw)
    rejected = split.rejected_trips(raw)
    r = split.reconcile(raw, silver, rejected.limit(rejected.count() - 1)).first()
    assert r.reconciliation_status == "FAIL" and r.silver_plus_rejected == r.bronze_rows - 1
