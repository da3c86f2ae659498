"""Hourly pickup demand per zone.

The aggregation runs as a partial (map-side) aggregate followed by one shuffle
on (zone, hour).  The shuffle therefore moves at most one partial row per
zone-hour per task, not trips, so a hot zone cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.config import COUNT, DISTANCE, FARE, HOUR, PICKUP, ZONE
from zonecast.functions.time import floor_to_hour


def hourly_demand(cleaned: DataFrame) -> DataFrame:
    """One row per observed (PULocationID, pickup_hour) of cleaned trips.

    pickup_count counts rows (repeats included); avg_fare and avg_distance are
    arithmetic means, NaN skipped.  Hours without trips have no row.
    """
    return (
        cleaned
        .filter(F.col(ZONE).isNotNull())
        .groupBy(F.col(ZONE), floor_to_hour(PICKUP).alias(HOUR))
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.avg(F.nanvl(F.col(FARE), F.lit(None).cast("double"))).alias("avg_fare"),
            F.avg(F.nanvl(F.col(DISTANCE), F.lit(None).cast("double"))).alias("avg_distance"),
        )
    )
