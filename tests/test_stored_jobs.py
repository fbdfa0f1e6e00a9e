"""Jobs that write tables: months without valid rows, folder tables, reruns and failed reloads.

All trips are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.edge_rows import row, trips_frame
from tripmart.config import Period
from tripmart.operators.zones import card_tipping_by_zone
from tripmart.plans import incremental, jobs
from tripmart.plans.monthly_build import ReconciliationError

ZONES = [(10, "North", "Pier", "Boro Zone"), (11, "North", "Pier", "Boro Zone"), (20, "South", "Mill", "Boro Zone")]


@pytest.fixture()
def tables(spark, scratch):
    """Writes a folder of input tables with the given trips, in so many files."""

    def write(rows, files=1):
        folder = f"{scratch}/in"
        trips_frame(spark, rows).repartition(files).write.mode("overwrite").parquet(f"{folder}/yellow_trips.parquet")
        zones = spark.createDataFrame(ZONES, "locationid int, borough string, zone string, service_zone string")
        zones.write.mode("overwrite").parquet(f"{folder}/zone_lookup.parquet")
        return folder

    return write


@pytest.mark.parametrize("rows", [[], [row({"passenger_count": 0}, 1), row({"fare_amount": -1.0}, 2)]])
def test_month_without_valid_rows(spark, tables, rows):
    folder, n = tables(rows), len(rows)
    check = jobs.reconcile_layers(spark, folder).first()
    assert (check.bronze_rows, check.silver_rows, check.rejected_rows, check.reconciliation_status) == (n, 0, n, "PASS")
    assert jobs.build_silver_trips(spark, folder).count() == 0
    assert jobs.silver_partition_counts(spark, folder).count() == 0
    assert jobs.silver_trips_with_zones(spark, folder).count() == 0
    built = {r.table_name: r.row_count for r in jobs.trip_month_build(spark, folder).collect()}
    assert built["silver_trips"] == 0 and built["rejected_trips"] == n
    assert {r.trips for r in jobs.gold_totals_agreement(spark, folder).collect()} == {0}
    streamed = jobs.stream_validate_split(spark, folder).first()
    assert (streamed.bronze_rows, streamed.silver_rows, streamed.reconciliation_status) == (n, 0, "PASS")


def test_streams_read_tables_of_many_files_and_resume(spark, tables):
    rows = [row({"passenger_count": i % 3}, i) for i in range(1, 31)]
    folder = tables(rows, files=4)
    check = jobs.stream_validate_split(spark, folder).first()
    assert (check.bronze_rows, check.silver_rows, check.rejected_rows) == (30, 20, 10)
    assert [r.trip_count for r in jobs.stream_hourly_demand(spark, folder).collect()] == [20]
    # later files are added to what the first calls processed
    more = trips_frame(spark, [row({}, 31), row({"passenger_count": 0}, 32)])
    more.write.mode("append").parquet(f"{folder}/yellow_trips.parquet")
    check = jobs.stream_validate_split(spark, folder).first()
    assert (check.bronze_rows, check.silver_rows, check.rejected_rows) == (32, 21, 11)
    assert [r.trip_count for r in jobs.stream_hourly_demand(spark, folder).collect()] == [21]


def test_second_run_replaces_the_first_table(spark, tables):
    first = jobs.build_silver_trips(spark, tables([row({}, 1), row({}, 2)])).inputFiles()
    second = jobs.build_silver_trips(spark, tables([row({}, 3)]))
    assert [r.vendorid for r in second.collect()] == [3]
    assert {f.rpartition("/silver_trips/")[0] for f in first} == {
        f.rpartition("/silver_trips/")[0] for f in second.inputFiles()
    }


def test_failed_reload_leaves_the_month_as_it_was(spark, tables, scratch, monkeypatch):
    month = incremental.MonthFile(f"{tables([row({}, i) for i in range(1, 6)])}/yellow_trips.parquet", Period.month(2025, 1))
    incremental.incremental_load(spark, [month], f"{scratch}/out")
    real = incremental.write_split

    def lose_a_row(spark_, trips, staging, cfg):
        return real(spark_, trips.limit(1), staging, cfg)

    monkeypatch.setattr(incremental, "write_split", lose_a_row)
    with pytest.raises(ReconciliationError):
        incremental.incremental_load(spark, [month], f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/silver_trips").count() == 5


def test_card_tipping_counts_zone_names_at_the_threshold(spark):
    from tripmart.operators.split import silver_trips

    # zones 10 and 11 share a name: 3 card trips together, tips 2 + 2 + 5 on fares of 10 each;
    # zone 20 has 2 card trips and one paid in cash
    rows = [row({}, 1), row({}, 2), row({"pulocationid": 11, "tip_amount": 5.0}, 3)]
    rows += [row({"pulocationid": 20}, 4), row({"pulocationid": 20}, 5), row({"pulocationid": 20, "payment_type": 2}, 6)]
    zones = spark.createDataFrame(ZONES, "locationid int, borough string, zone string, service_zone string")
    silver = silver_trips(trips_frame(spark, rows))

    def tipping(min_trips):
        found = card_tipping_by_zone(silver, zones, min_trips=min_trips).collect()
        return [(r.zone, r.card_trips, r.tip_pct_of_fare) for r in found]

    assert tipping(3) == [("Pier", 3, 30.0)]
    assert tipping(2) == [("Pier", 3, 30.0), ("Mill", 2, 20.0)]
    assert tipping(4) == []
