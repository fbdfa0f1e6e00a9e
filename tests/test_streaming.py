"""Streaming runs end with the same tables as the batch jobs, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import diff
from tripmart.operators import gold, split, zones
from tripmart.sources.trips import read_trips
from tripmart.streaming import demand_stream, split_stream


def _land_in_pieces(spark, small_dir, folder, pieces, first):
    """Write the raw file as ``pieces`` files, pickup order shuffled; only ``first`` of them now."""
    raw = read_trips(spark, f"{small_dir}/yellow_trips.parquet")
    parts = raw.withColumn("piece", F.abs(F.xxhash64(*raw.columns)) % pieces)
    for i in range(pieces):
        (parts.filter(F.col("piece") == i).drop("piece").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/staging/p{i}"))
    os.makedirs(f"{folder}/landing", exist_ok=True)

    def land(i):
        (part,) = [f for f in os.listdir(f"{folder}/staging/p{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/staging/p{i}/{part}", f"{folder}/landing/piece{i}.parquet")

    for i in range(first):
        land(i)
    return raw, land


def test_split_stream_survives_a_restart(spark, small_dir, scratch):
    raw, land = _land_in_pieces(spark, small_dir, scratch, 4, 2)
    out, ck = f"{scratch}/tables", f"{scratch}/ck"
    split_stream.stream_validate_split(spark, f"{scratch}/landing", out, ck, max_files_per_trigger=1)
    land(2)
    land(3)
    # a restart on the same checkpoint picks up only the new files
    result = split_stream.stream_validate_split(spark, f"{scratch}/landing", out, ck, max_files_per_trigger=1).first()
    assert result.reconciliation_status == "PASS"
    assert result.bronze_rows == raw.count()
    silver = spark.read.parquet(f"{out}/silver_trips")
    want = split.silver_trips(raw)
    assert not diff([tuple(r) for r in silver.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    rejected = spark.read.parquet(f"{out}/rejected_trips")
    assert not diff([tuple(r) for r in rejected.collect()], [tuple(r) for r in split.rejected_trips(raw).collect()])


def test_hourly_stream_matches_batch_after_restart(spark, small_dir, scratch):
    raw, land = _land_in_pieces(spark, small_dir, scratch, 3, 1)
    table, ck = f"{scratch}/hourly", f"{scratch}/ck"
    demand_stream.stream_hourly_demand(spark, f"{scratch}/landing", table, ck, max_files_per_trigger=1)
    land(1)
    land(2)
    streamed = demand_stream.stream_hourly_demand(spark, f"{scratch}/landing", table, ck, max_files_per_trigger=1)
    batch = gold.gold_hourly_demand(split.silver_trips(raw))
    assert streamed.columns == batch.columns
    assert not diff([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_zone_window_stream_matches_batch(spark, small_dir, scratch):
    raw, _ = _land_in_pieces(spark, small_dir, scratch, 2, 2)
    streamed = demand_stream.stream_zone_demand_15min(
        spark, f"{scratch}/landing", f"{scratch}/zw", f"{scratch}/ck", max_files_per_trigger=1
    )
    batch = zones.zone_demand_15min(split.silver_trips(raw))
    assert not diff([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_split_stream_stopped_midway_then_restarted(spark, small_dir, scratch):
    import time

    raw, _ = _land_in_pieces(spark, small_dir, scratch, 5, 5)
    out, ck = f"{scratch}/tables", f"{scratch}/ck"
    queries = split_stream.start_split(spark, f"{scratch}/landing", out, ck, max_files_per_trigger=1)
    deadline = time.time() + 120
    while time.time() < deadline and not all((q.lastProgress or {}).get("batchId", -1) >= 1 for q in queries):
        time.sleep(0.2)
    for q in queries:
        q.stop()
    result = split_stream.stream_validate_split(spark, f"{scratch}/landing", out, ck, max_files_per_trigger=1).first()
    assert result.reconciliation_status == "PASS" and result.bronze_rows == raw.count()
    silver = spark.read.parquet(f"{out}/silver_trips")
    want = split.silver_trips(raw)
    assert not diff([tuple(r) for r in silver.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_streams_read_a_replaced_file_again(spark, scratch, smoke_dir, small_dir):
    """The jobs resume where they stopped, but a file with new content is no old file."""
    import shutil

    from tripmart.plans import jobs

    tables = f"{scratch}/tables"
    os.makedirs(tables)
    file = f"{tables}/yellow_trips.parquet"
    for source in (smoke_dir, smoke_dir, small_dir):
        if source == small_dir or not os.path.exists(file):
            shutil.copyfile(f"{source}/yellow_trips.parquet", file)  # the given tables may be read-only
        status = jobs.stream_validate_split(spark, tables).first()
        assert (status.reconciliation_status, status.bronze_rows) == ("PASS", spark.read.parquet(file).count())
        stream = jobs.stream_hourly_demand(spark, tables).agg({"trip_count": "sum"}).first()[0]
        assert stream == status.silver_rows
    # a further file is read on top of the first
    shutil.copy(f"{smoke_dir}/yellow_trips.parquet", f"{file}.2.parquet")
    more = jobs.stream_validate_split(spark, tables).first()
    assert more.reconciliation_status == "PASS" and more.bronze_rows > status.bronze_rows
