"""Readers for the zone lookup and the stored hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.tables import read_table


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone (265 fixed rows)."""
    return spark.read.parquet(path)


def read_demand_store(spark: SparkSession, path: str) -> DataFrame:
    """Hourly demand kept from earlier runs, with ``updated_at`` per version.

    Accepts a committed table (see ``zonecast.sources.tables``) or plain Parquet.
    """
    return read_table(spark, path)
