"""Alerts for zones without a pickup for some time, kept right while trips arrive in any order.

Two pickups in the same stretch of ``minutes`` are never that far apart. So the first and the last
pickup of each zone and stretch are all that quiet spells depend on, however many trips there are;
the stream keeps these in its state. Each micro-batch publishes them and the alerts they give, so
an alert that a late trip disproves is gone from the next table on, and a batch repeated after a
restart publishes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import MonthConfig
from tripmart.operators.rules import PICKUP, period_bounds
from tripmart.operators.split import silver_trips
from tripmart.sources.sinks import replace_table
from tripmart.streaming.sources import trip_stream


def busy_stretches(silver: DataFrame, minutes: int = 60) -> DataFrame:
    """The first and last pickup of each zone in each stretch of so many minutes."""
    stretch = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {PICKUP}) DIV {minutes * 60_000_000}"
    return (
        silver.selectExpr("pulocationid AS location_id", f"{stretch} AS stretch", PICKUP)
        .groupBy("location_id", "stretch")
        .agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))
    )


def quiet_spells(stretches: DataFrame, now: str, minutes: int = 60) -> DataFrame:
    """Pickups after which their zone had none for so many minutes, as far as known at ``now``.

    ``next_pickup`` is NULL where none has come; such a zone is quiet once the time is up.
    """
    return (
        stretches.selectExpr(
            "location_id",
            "last AS last_pickup",
            f"last + INTERVAL {minutes} MINUTES AS alert_at",
            "lead(first) OVER (PARTITION BY location_id ORDER BY stretch) AS next_pickup",
        )
        .where(f"next_pickup >= alert_at OR (next_pickup IS NULL AND alert_at <= {now})")
    )


def start_quiet_zone_alerts(
    spark: SparkSession,
    folder: str,
    root: str,
    cfg: MonthConfig = MonthConfig(),
    minutes: int = 60,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the query that keeps the tables ``stretches`` and ``alerts`` under ``root`` current.

    While it runs, the latest pickup seen tells the time.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        stretches = replace_table(spark, batch, f"{root}/stretches")
        latest = stretches.agg({"last": "max"}).first()[0]
        if latest is not None:
            replace_table(spark, quiet_spells(stretches, f"TIMESTAMP_NTZ '{latest}'", minutes), f"{root}/alerts")

    trips = trip_stream(spark, folder, file_glob, max_files_per_trigger=max_files_per_trigger)
    writer = (
        busy_stretches(silver_trips(trips, cfg), minutes)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def quiet_zone_alerts(
    spark: SparkSession,
    folder: str,
    root: str,
    cfg: MonthConfig = MonthConfig(),
    minutes: int = 60,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every file now available and return the alerts as they stand at the period's end."""
    start_quiet_zone_alerts(
        spark, folder, root, cfg, minutes, file_glob, max_files_per_trigger=max_files_per_trigger
    ).awaitTermination()
    stretches = spark.read.parquet(f"{root}/stretches")
    return replace_table(spark, quiet_spells(stretches, period_bounds(cfg)[1], minutes), f"{root}/alerts")
