"""Layouts, landing and schema comparison."""

from __future__ import annotations
from tripmart.sources import trips as src


def test_prior_layout_is_conformed(spark, small_dir):
    df = src.read_trips(spark, f"{small_dir}/yellow_trips_prior.parquet", src.PRIOR_LAYOUT)
    assert df.schema == src.CURRENT_LAYOUT
    assert df.filter("cbd_congestion_fee IS NOT NULL").count() == 0
    raw = src.read_raw_trips(spark, f"{small_dir}/yellow_trips_prior.parquet")
    assert df.filter("passenger_count IS NULL").count() == raw.filter("passenger_count IS NULL").count()


def test_column_listing_and_landing(spark, smoke_dir):
    listing = src.list_columns(src.read_raw_trips(spark, f"{smoke_dir}/yellow_trips.parquet")).collect()
    assert listing[0].ordinal == 1 and listing[0].column_name == "vendorid"
    assert dict((r.column_name, r.data_type) for r in listing)["tpep_pickup_datetime"] == "timestamp_ntz"
    from tripmart.plans import jobs

    counts = jobs.land_bronze_trips(spark, smoke_dir).first()
    assert counts.bronze_lookup_count == 265
    assert spark.table("bronze_trips").count() == counts.bronze_trip_count


def test_zone_list_from_csv_keeps_quotes(spark, scratch):
    from tripmart.sources.sinks import export_csv

    # made-up zone rows with a quoted name
    rows = [(1, "North", 'The "Point"', "Core Zone"), (2, "South", "Plain/Yard", "Boro Zone")]
    export_csv(spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string"), f"{scratch}/z")
    back = src.read_zone_lookup(spark, f"{scratch}/z", fmt="csv").orderBy("locationid").collect()
    assert [tuple(r) for r in back] == rows
