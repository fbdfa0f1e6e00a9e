"""Continuous validation: each arriving raw row is appended to the validated or rejected table.

Two streaming queries read the same source, one per output, each writing with the Parquet
file sink. The sink records committed files in the table's metadata log and the source
records consumed files in the checkpoint, so every file's rows land exactly once even if a
query is stopped and restarted at any point. Row order and lateness do not matter: each row
is classified by the same rules as the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthConfig
from tripmart.operators.split import reconcile, rejected_trips, silver_trips
from tripmart.streaming.sources import trip_files, trip_stream


def start_split(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint_dir: str,
    cfg: MonthConfig = MonthConfig(),
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the two append queries; returns them (``availableNow`` stops once caught up)."""
    stream = trip_stream(spark, folder, file_glob, max_files_per_trigger=max_files_per_trigger)

    def sink(df: DataFrame, name: str, by: tuple[str, ...] = ()):
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        if by:
            w = w.partitionBy(*by)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    return [
        sink(silver_trips(stream, cfg), "silver_trips", ("pickup_year", "pickup_month")),
        sink(rejected_trips(stream, cfg), "rejected_trips"),
    ]


def stream_validate_split(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint_dir: str,
    cfg: MonthConfig = MonthConfig(),
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every file now available, then reconcile the written tables against the files."""
    for q in start_split(
        spark, folder, out_dir, checkpoint_dir, cfg, file_glob, max_files_per_trigger=max_files_per_trigger
    ):
        q.awaitTermination()
    trips = trip_files(spark, folder, file_glob)
    silver, rejected = silver_trips(trips, cfg).schema, rejected_trips(trips, cfg).schema
    return reconcile(
        trips,
        spark.read.schema(silver).parquet(f"{out_dir}/silver_trips"),
        spark.read.schema(rejected).parquet(f"{out_dir}/rejected_trips"),
    )
