"""Readers with declared layouts, table writers and the folder a job writes into."""

from tripmart.sources.sinks import export_csv, replace_table, write_partitioned
from tripmart.sources.trips import (
    CURRENT_LAYOUT,
    PRIOR_LAYOUT,
    ZONE_LAYOUT,
    conform_trips,
    landing_counts,
    list_columns,
    read_raw_trips,
    read_trips,
    read_zone_lookup,
    register_bronze,
)
from tripmart.sources.workspace import job_folder

__all__ = [
    "CURRENT_LAYOUT",
    "PRIOR_LAYOUT",
    "ZONE_LAYOUT",
    "conform_trips",
    "export_csv",
    "job_folder",
    "landing_counts",
    "list_columns",
    "read_raw_trips",
    "read_trips",
    "read_zone_lookup",
    "register_bronze",
    "replace_table",
    "write_partitioned",
]
