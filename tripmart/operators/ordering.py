"""Ordering of report outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sorted_report(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a report whose row count is bounded (hours, weekdays, zones, reasons).

    The rows are brought to one partition and sorted there, which skips the sampling pass a
    range-partitioned global sort needs; reports far larger than a few thousand rows keep
    ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
