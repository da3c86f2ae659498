"""Demand breakdowns of cleaned trips: by borough, vendor, payment, route, day.

All of them aggregate trips first, with a partial aggregate before the
shuffle, and only then join the zone lookup to the aggregated rows.  The join
therefore never touches trip-sized data, and a hot pickup zone is collapsed
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import (
    DEFAULT_CONFIG, DISTANCE, DROPOFF, DROPOFF_ZONE, FARE, HOUR, PICKUP, ZONE, DemandConfig,
)
from zonecast.functions.text import nfc_trimmed, trimmed_lower
from zonecast.functions.time import floor_to_hour, wall_clock, wall_date, wall_from_micros, wall_micros


def zone_lookup(zones: DataFrame) -> DataFrame:
    """LocationID (as INT), normalised borough ('unknown' when NULL) and service zone."""
    return zones.select(
        F.col("LocationID").cast("int").alias(ZONE),
        F.coalesce(trimmed_lower("Borough"), F.lit("unknown")).alias("borough"),
        trimmed_lower("service_zone").alias("service_zone_norm"),
        F.col("Zone").alias("zone_raw"),
    )


def _with_borough(counts: DataFrame, zones: DataFrame) -> DataFrame:
    lookup = zone_lookup(zones).select(ZONE, "borough")
    return (counts.join(lookup, on=ZONE, how="left")
            .withColumn("borough", F.coalesce("borough", F.lit("unknown"))))


def borough_hourly_demand(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips per (normalised borough, pickup_hour)."""
    per_zone = (cleaned.groupBy(ZONE, floor_to_hour(PICKUP).alias(HOUR))
                .agg(F.count(F.lit(1)).alias("n")))
    return (_with_borough(per_zone, zones)
            .groupBy("borough", HOUR)
            .agg(F.sum("n").cast("long").alias("pickup_count")))


def demand_rollup(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily trips at zone, borough and city level as one table of subtotals."""
    per_zone = (cleaned.groupBy(ZONE, wall_date(PICKUP).alias("pickup_date"))
                .agg(F.count(F.lit(1)).alias("n")))
    with_b = _with_borough(per_zone, zones)
    sets = with_b.groupingSets(
        [["borough", ZONE, "pickup_date"], ["borough", "pickup_date"], ["pickup_date"]],
        "borough", ZONE, "pickup_date",
    ).agg(F.sum("n").cast("long").alias("n_trips"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("zone"))
             .when(F.col("gid") == 2, F.lit("borough"))
             .otherwise(F.lit("city")))
    return sets.select(level.alias("level"), "borough", ZONE, "pickup_date", "n_trips")


def od_flow_matrix(cleaned: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per (pickup zone, drop-off zone)."""
    return cleaned.groupBy(ZONE, DROPOFF_ZONE).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(DISTANCE).alias("avg_distance"),
        F.avg(FARE).alias("avg_fare"),
    )


def top_pickup_zones(cleaned: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones, ties to the smaller id, with clean zone names."""
    counts = cleaned.groupBy(ZONE).agg(F.count(F.lit(1)).alias("n_trips"))
    order = [F.col("n_trips").desc(), F.col(ZONE).asc()]
    top = counts.orderBy(*order).limit(k)
    names = zones.select(F.col("LocationID").cast("int").alias(ZONE), F.col("Zone"))
    return (
        top.join(names, on=ZONE, how="left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            ZONE, nfc_trimmed("Zone").alias("zone_name"), "n_trips",
        )
    )


def net_flow_by_zone_hour(cleaned: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (zone, hour) pickups, drop-offs and their difference, from one pass.

    Each trip emits a pickup event and, when its drop-off zone is valid and
    its drop-off falls inside the study window, a drop-off event; one
    aggregation then counts both.
    """
    do_zone = F.col(DROPOFF_ZONE)
    do_ts = F.col(DROPOFF)
    drop_ok = ((do_zone >= cfg.zone_min) & (do_zone <= cfg.zone_max)
               & (do_ts >= wall_clock(cfg.period_start)) & (do_ts < wall_clock(cfg.period_end)))
    pickup = F.struct(F.col(ZONE).alias("zone"), floor_to_hour(PICKUP).alias("hour_start"),
                      F.lit(1).alias("p"), F.lit(0).alias("d"))
    dropoff = F.when(drop_ok, F.struct(do_zone.alias("zone"), floor_to_hour(do_ts).alias("hour_start"),
                                       F.lit(0).alias("p"), F.lit(1).alias("d")))
    events = cleaned.select(F.inline(F.array_compact(F.array(pickup, dropoff))))
    return (events.groupBy("zone", "hour_start")
            .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
            .withColumn("net", F.col("pickups") - F.col("dropoffs")))


def trip_duration_stats(cleaned: DataFrame, max_hours: int = 6) -> DataFrame:
    """Per pickup zone: trips with a plausible duration, mean and exact median minutes.

    Exact ``percentile`` keeps one counter per distinct duration; durations
    are bounded by ``max_hours`` at the feed's time resolution, so the
    aggregation buffer stays bounded however many trips a zone has.
    """
    micros = wall_micros(DROPOFF) - wall_micros(PICKUP)
    ok = (micros > 0) & (micros <= F.lit(max_hours * 3_600_000_000))
    minutes = (micros / F.lit(60_000_000.0)).alias("minutes")
    return (cleaned.filter(F.col(DROPOFF).isNotNull() & ok)
            .select(ZONE, minutes)
            .groupBy(ZONE)
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg("minutes").alias("mean_minutes"),
                 F.percentile("minutes", 0.5).alias("median_minutes")))


def trips_under_way_per_hour(cleaned: DataFrame, max_hours: int = 6, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per clock hour: the most trips under way at one instant, and the mean number under way.

    Trips with a plausible duration count from their pickup up to their drop-off.
    Each is cut at the full hours, so an hour is summed up on its own.  Changes are
    added up per instant before they are put in order, so an hour's rows are bounded
    by the feed's time resolution, not by its trips.
    """
    hour = 3_600_000_000
    trips = cleaned.select(wall_micros(PICKUP).alias("a"), wall_micros(DROPOFF).alias("b")).filter(
        (F.col("b") > F.col("a")) & (F.col("b") - F.col("a") <= max_hours * hour))
    parts = trips.withColumn("h", F.explode(F.sequence(F.floor(F.col("a") / hour), F.floor((F.col("b") - 1) / hour)))).select(
        "h", F.greatest("a", F.col("h") * hour).alias("a"), F.least("b", (F.col("h") + 1) * hour).alias("b"))
    changes = parts.select("h", F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("change"), (F.col("b") - F.col("a")).alias("micros")),
        F.struct(F.col("b").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros"))))).groupBy(
        "h", "at").agg(F.sum("change").alias("change"), F.sum("micros").alias("micros"))
    now = F.sum("change").over(Window.partitionBy("h").orderBy("at"))
    start = wall_from_micros(F.col("h") * hour)
    return changes.withColumn("now", now).groupBy("h").agg(
        F.max("now").alias("peak"), (F.sum("micros") / hour).alias("mean_under_way")).select(
        start.alias("hour_start"), "peak", "mean_under_way").filter(F.col("hour_start") < wall_clock(cfg.period_end))


def payment_mix_by_zone(cleaned: DataFrame) -> DataFrame:
    """Trips and share of the zone's trips per (pickup zone, payment type)."""
    counts = cleaned.groupBy(ZONE, "payment_type").agg(F.count(F.lit(1)).alias("n_trips"))
    zone_total = F.sum("n_trips").over(Window.partitionBy(ZONE))
    return counts.withColumn("share", F.col("n_trips") / zone_total)


def tip_rate_by_hour(cleaned: DataFrame) -> DataFrame:
    """Mean tip / fare of card trips with a positive fare, per pickup hour of day."""
    card = cleaned.filter((F.col("payment_type") == 1) & (F.col(FARE) > 0)
                          & F.col("tip_amount").isNotNull())
    return (card.groupBy(F.hour(PICKUP).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg(F.col("tip_amount") / F.col(FARE)).alias("mean_tip_rate")))


def airport_trip_share(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date, trips, airport/port pickups and their share."""
    per_zone = (cleaned.groupBy(ZONE, wall_date(PICKUP).alias("pickup_date"))
                .agg(F.count(F.lit(1)).alias("n")))
    lookup = zone_lookup(zones).select(ZONE, "service_zone_norm")
    joined = per_zone.join(lookup, on=ZONE, how="left")
    is_airport = F.coalesce(F.col("service_zone_norm").isin("airport", "port"), F.lit(False))
    return (joined.groupBy("pickup_date")
            .agg(F.sum("n").cast("long").alias("n_trips"),
                 F.sum(F.when(is_airport, F.col("n")).otherwise(0)).cast("long").alias("n_airport"))
            .withColumn("airport_share", F.col("n_airport") / F.col("n_trips")))


def revenue_by_zone_day(cleaned: DataFrame) -> DataFrame:
    """Trips and sums of fare, tip and total per (pickup zone, date); NULL adds 0."""
    def total(c: str):
        return F.sum(F.coalesce(F.col(c), F.lit(0.0)))
    return (cleaned.groupBy(ZONE, wall_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 total(FARE).alias("fare_sum"),
                 total("tip_amount").alias("tip_sum"),
                 total("total_amount").alias("total_sum")))


def vendor_hourly_demand(cleaned: DataFrame) -> DataFrame:
    """Cleaned trips per (VendorID, pickup_hour)."""
    return (cleaned.groupBy("VendorID", floor_to_hour(PICKUP).alias(HOUR))
            .agg(F.count(F.lit(1)).alias("n_trips")))
