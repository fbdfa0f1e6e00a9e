"""Demand tables kept current over a stream of raw trips.

The streaming aggregation keeps exact sums per group in the state store, without a
watermark, so a trip that arrives late is still added to its group. Each micro-batch
publishes the complete, finished table with an overwrite; replaying a batch after a restart
publishes the same table again, so nothing is counted twice. The state is bounded by the
groups of the validated period (24 hours per date for the hourly table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthConfig
from tripmart.operators.gold import finish_hourly, hourly_sums
from tripmart.operators.zones import finish_zone_windows, zone_window_sums
from tripmart.operators.split import silver_trips
from tripmart.streaming.sources import trip_stream


def _publish_complete(spark: SparkSession, agg: DataFrame, finish, table: str, checkpoint: str, available_now: bool):
    def publish(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").option("compression", "snappy").parquet(table)

    w = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_hourly_demand(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint_dir: str,
    cfg: MonthConfig = MonthConfig(),
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the query that keeps the hourly demand table at ``table`` current."""
    stream = trip_stream(spark, folder, file_glob, max_files_per_trigger=max_files_per_trigger)
    return _publish_complete(
        spark, hourly_sums(silver_trips(stream, cfg)), finish_hourly, table, checkpoint_dir, available_now
    )


def stream_hourly_demand(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint_dir: str,
    cfg: MonthConfig = MonthConfig(),
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every file now available and return the hourly demand table as published."""
    q = start_hourly_demand(
        spark, folder, table, checkpoint_dir, cfg, file_glob, max_files_per_trigger=max_files_per_trigger
    )
    q.awaitTermination()
    return spark.read.parquet(table)


def stream_zone_demand_15min(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint_dir: str,
    cfg: MonthConfig = MonthConfig(),
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-zone 15-minute demand over a stream; the final table equals the batch report."""
    stream = trip_stream(spark, folder, file_glob, max_files_per_trigger=max_files_per_trigger)
    q = _publish_complete(
        spark, zone_window_sums(silver_trips(stream, cfg)), finish_zone_windows, table, checkpoint_dir, True
    )
    q.awaitTermination()
    return spark.read.parquet(table)


