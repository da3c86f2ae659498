"""Hourly demand of a landing feed, each hour given once, when it closes.

Each micro-batch counts its trips per zone-hour and adds them to the counts of the
hours still open, so what is shuffled and kept follows the zone-hours and not the
trips.  Open hours lie in a folder per batch.  The next batch reads that one folder,
and a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.config import COUNT, DISTANCE, FARE, HOUR, INGESTED, PICKUP, ZONE, DemandConfig
from zonecast.functions.time import floor_to_hour, hour_end_instant
from zonecast.operators.cleaning import clean_trips, is_valid_trip
from zonecast.sources.tables import read_marker, write_marker

_MICROS_PER_HOUR = 3_600_000_000
_TOTALS = (COUNT, "fare", "distance")


def closing_instant(hour: Column, cfg: DemandConfig) -> Column:
    """When a zone-hour closes, in microseconds since 1970 (UTC)."""
    return F.unix_micros(hour_end_instant(hour, cfg.utc_offset_hours)) + F.lit(cfg.allowed_lateness_hours * _MICROS_PER_HOUR)


def landed_hours(feed: DataFrame, cfg: DemandConfig) -> tuple[DataFrame, Column]:
    """Cleaned rows with their hour and when it closes, and whether a row landed by then."""
    rows = clean_trips(feed, cfg).withColumn(HOUR, floor_to_hour(PICKUP)).withColumn(
        "__close_us", closing_instant(F.col(HOUR), cfg))
    return rows, F.unix_micros(F.col(INGESTED)) <= F.col("__close_us")


def hour_input(feed: DataFrame, cfg: DemandConfig) -> DataFrame:
    """What closing hours needs of each landed trip; a trip that breaks a cleaning rule has no hour.

    Streams select this before their micro-batches, which read every column of the
    stream, used or not, and would work out an hour again wherever they name it.
    """
    return feed.select(ZONE, FARE, DISTANCE, INGESTED, F.when(is_valid_trip(cfg), floor_to_hour(PICKUP)).alias(HOUR)).withColumn(
        "__close_us", closing_instant(F.col(HOUR), cfg))


def count_open_hours(batch: DataFrame, batch_id: int, root: str, disorder_hours: float) -> tuple[int, int]:
    """Store the totals of open hours after a batch of ``hour_input``; return up to when hours were and are closed.

    A trip that lands more than ``disorder_hours`` out of order, after its hour was
    closed though it was in time for it, is an error.
    """
    spark = batch.sparkSession
    before = int(read_marker(spark, f"{root}/clock/{batch_id - 1}")) if batch_id else 0
    done = read_marker(spark, f"{root}/clock/{batch_id}")
    if done is not None:
        return before, int(done)
    in_time = F.unix_micros(INGESTED) <= F.col("__close_us")
    counted = batch.groupBy(ZONE, HOUR, "__close_us").agg(
        F.count_if(in_time).alias(COUNT), F.sum(F.when(in_time, F.col(FARE))).alias("fare"),
        F.sum(F.when(in_time, F.col(DISTANCE))).alias("distance"), F.max(F.unix_micros(INGESTED)).alias("landed")).persist()
    landed = counted.agg(F.max("landed")).first()[0] or 0
    fresh = counted.filter(F.col(COUNT) > 0).drop("landed").filter(
        F.when(F.col("__close_us") >= before, True).otherwise(F.raise_error(F.lit(
            f"trips landed more than {disorder_hours} hours out of order, after their hour was closed")).cast("boolean")))
    if batch_id:
        fresh = fresh.unionByName(spark.read.parquet(f"{root}/open/batch_id={batch_id - 1}").filter(
            F.col("__close_us") >= before).dropDuplicates([ZONE, HOUR]))
    fresh.groupBy(ZONE, HOUR, "__close_us").agg(*[F.sum(t).alias(t) for t in _TOTALS]).write.mode("append").parquet(
        f"{root}/open/batch_id={batch_id}")
    counted.unpersist()
    now = max(before, landed - int(disorder_hours * _MICROS_PER_HOUR))
    write_marker(spark, f"{root}/clock/{batch_id}", str(now))
    return before, now


def close_hours(batch: DataFrame, batch_id: int, root: str, disorder_hours: float) -> DataFrame:
    """The hourly demand of the hours that a batch of ``hour_input`` closes."""
    _before, now = count_open_hours(batch, batch_id, root, disorder_hours)
    return batch.sparkSession.read.parquet(f"{root}/open/batch_id={batch_id}").filter(
        F.col("__close_us") < now).dropDuplicates([ZONE, HOUR]).select(
        ZONE, HOUR, COUNT, (F.col("fare") / F.col(COUNT)).alias("avg_fare"),
        (F.col("distance") / F.col(COUNT)).alias("avg_distance"))
