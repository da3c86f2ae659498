"""Readers, schema checks and committed tables."""

from zonecast.sources.trips import (
    REQUIRED_TRIP_COLUMNS,
    SchemaError,
    read_trips,
    check_trip_schema,
    trip_schema_report,
)
from zonecast.sources.tables import commit_table, read_table, committed_version, table_exists
from zonecast.sources.zones import read_zones, read_demand_store

__all__ = [
    "REQUIRED_TRIP_COLUMNS", "SchemaError", "read_trips", "check_trip_schema",
    "trip_schema_report", "commit_table", "read_table", "committed_version",
    "table_exists", "read_zones", "read_demand_store",
]
