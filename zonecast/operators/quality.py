"""Feed quality: repeated records, impossible timings and landing delays.

Landing delay compares ``ingested_at`` (an instant) with the pickup, a wall
clock read at the configured UTC offset (UTC-5 for January in New York).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import (
    DEFAULT_CONFIG, DISTANCE, DROPOFF, INGESTED, PICKUP, TRIP_IDENTITY_COLUMNS, ZONE, DemandConfig,
)
from zonecast.functions.time import floor_to_hour, hour_end_instant, wall_date, wall_micros, wall_to_instant

_MICROS_PER_MINUTE = 60_000_000.0


def dedup_trip_records(trips: DataFrame) -> DataFrame:
    """One row per distinct trip with its first landing time and number of copies.

    Grouping compares NULL equal to NULL and normalises NaN, so exact copies
    and re-deliveries collapse.  Copies are combined map-side by the partial
    aggregate, so a heavily repeated record never reaches the shuffle as
    many rows.
    """
    cols = [c for c in TRIP_IDENTITY_COLUMNS if c in trips.columns]
    return trips.groupBy(*cols).agg(
        F.min(INGESTED).alias("first_ingested_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def trip_speed_outliers(cleaned: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Cleaned trips with no positive duration, or faster than ``max_mph`` on average."""
    duration_s = F.floor((wall_micros(DROPOFF) - wall_micros(PICKUP)) / F.lit(1_000_000)).cast("long")
    with_d = cleaned.select(ZONE, PICKUP, DROPOFF, DISTANCE, duration_s.alias("duration_s"))
    no_duration = F.col(DROPOFF).isNull() | (F.col("duration_s") <= 0)
    speed = F.col(DISTANCE) / (F.col("duration_s") / F.lit(3600.0))
    flagged = with_d.select(
        "*",
        F.when(no_duration, F.lit(None).cast("double")).otherwise(speed).alias("speed_mph"),
        F.when(no_duration, F.lit("no_duration"))
        .when(speed > max_mph, F.lit("too_fast")).alias("reason"),
    )
    return flagged.filter(F.col("reason").isNotNull()).select(
        ZONE, PICKUP, DROPOFF, DISTANCE, "duration_s", "speed_mph", "reason")


def landing_delay_minutes(cfg: DemandConfig = DEFAULT_CONFIG):
    """ingested_at minus the pickup instant, in minutes, as a double."""
    pickup_us = F.unix_micros(wall_to_instant(PICKUP, cfg.utc_offset_hours))
    return (F.unix_micros(F.col(INGESTED)) - pickup_us) / F.lit(_MICROS_PER_MINUTE)


def data_freshness_report(cleaned: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pickup date: rows, exact median / p99 / max landing delay and late share.

    Rows are counted per delay first; the quantiles, interpolated between
    neighbouring ranks, are then read off the running counts of a date.
    """
    late_min = cfg.allowed_lateness_hours * 60.0
    delay, n = F.col("delay_min"), F.col("n")
    counts = cleaned.select(wall_date(PICKUP).alias("pickup_date"), landing_delay_minutes(cfg).alias("delay_min")).groupBy(
        "pickup_date", "delay_min").agg(F.count(F.lit(1)).alias("n"))
    date = Window.partitionBy("pickup_date")
    known = F.when(delay.isNotNull(), n)
    ranked = counts.withColumn("upto", F.sum(known).over(date.orderBy(delay.asc_nulls_last()))).withColumn(
        "last", F.sum(known).over(date) - 1)

    def rank(q: float):
        return F.floor(F.col("last") * F.lit(q))

    def at(position) -> Column:
        return F.min(F.when(F.col("upto") > position, delay))

    def quantile(q: float, name: str) -> Column:
        share = F.max(F.col("last") * F.lit(q) - rank(q))
        low = at(rank(q))
        return (low + share * (F.coalesce(at(rank(q) + 1), low) - low)).alias(name)

    return ranked.groupBy("pickup_date").agg(
        F.sum("n").alias("n_rows"), quantile(0.5, "median_delay_min"), quantile(0.99, "p99_delay_min"),
        F.max("delay_min").alias("max_delay_min"),
        (F.sum(F.when(delay > late_min, n).otherwise(0)) / F.sum("n")).alias("late_share"))


def is_late(cfg: DemandConfig = DEFAULT_CONFIG):
    """True when a trip landed after the end of its pickup hour plus the allowed lateness."""
    deadline = hour_end_instant(floor_to_hour(PICKUP), cfg.utc_offset_hours)
    lateness_us = cfg.allowed_lateness_hours * 3_600_000_000
    return F.unix_micros(F.col(INGESTED)) > F.unix_micros(deadline) + F.lit(lateness_us)


def late_arrival_share_by_zone(cleaned: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pickup zone: rows, rows landing too late for their closed hour, and the share."""
    return (cleaned.groupBy(ZONE)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_late(cfg)).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))
