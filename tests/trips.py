"""Small trip tables built in the tests, with the feed's column types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("pickup_hour", T.TimestampNTZType()),
    T.StructField("pickup_count", T.LongType()),
    T.StructField("avg_fare", T.DoubleType()),
    T.StructField("avg_distance", T.DoubleType()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def hourly_series(spark, zone: int, counts, start="2024-01-01 00:00:00", step_hours=1, hours=None):
    """Hourly rows of one zone; ``hours`` overrides the offsets from ``start``."""
    base = ts(start)
    offsets = hours if hours is not None else [i * step_hours for i in range(len(counts))]
    rows = [(zone, base + dt.timedelta(hours=h), int(c), 10.0, 2.0) for h, c in zip(offsets, counts)]
    return spark.createDataFrame(rows, HOURLY_SCHEMA)
