"""Calendar fields of zone-free pickup timestamps, as Spark SQL expression text."""

from __future__ import annotations


def iso_weekday_sql(ts: str) -> str:
    """Day of week with Monday 1 .. Sunday 7 (``dayofweek`` would put Sunday first)."""
    return f"(weekday({ts}) + 1)"


def whole_seconds_sql(start: str, end: str) -> str:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"timestampdiff(SECOND, {start}, {end})"


def quarter_hour_start_sql(ts: str) -> str:
    """The timestamp truncated down to a multiple of 15 minutes, keeping its type."""
    return f"window({ts}, '15 minutes').start"
