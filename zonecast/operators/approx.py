"""Bounded-memory estimates of distributions and distinct counts.

These use Spark's mergeable sketches: ``percentile_approx`` (a
Greenwald-Khanna summary whose rank error is at most n / accuracy) and
``approx_count_distinct`` (HyperLogLog++).  Sketches are built per task and
merged after the shuffle, so a hot zone costs one sketch per task, not its
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import COUNT, DROPOFF_ZONE, FARE, HOUR, PICKUP, TRIP_IDENTITY_COLUMNS, ZONE
from zonecast.functions.time import floor_to_hour, wall_date

# Rank error of at most n / 10000: below 1 for groups under 10,000 rows, so
# small groups get their exact nearest-rank quantile.
QUANTILE_ACCURACY = 10_000

# Stored sketches: about 0.5% rank error for fares, 1.6% for distinct trips.
FARE_SKETCH_SIZE = 500
TRIP_SKETCH_BITS = 12


def approx_zone_demand_quantiles(hourly: DataFrame) -> DataFrame:
    """Per zone: exact row count and approximate p50 / p90 / p99 of pickup_count."""
    q = F.percentile_approx(F.col(COUNT), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (hourly.groupBy(ZONE)
            .agg(F.count(F.lit(1)).alias("n_hours"), q.alias("q"))
            .select(ZONE, "n_hours",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


def approx_active_zones_per_hour(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per clock hour: exact trips and an estimate of distinct pickup zones."""
    per_hour = (cleaned.groupBy(floor_to_hour(PICKUP).alias(HOUR))
                .agg(F.count(F.lit(1)).alias("n_trips"),
                     F.approx_count_distinct(ZONE, rsd).alias("est")))
    clamped = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n_trips"))
    return per_hour.select(HOUR, "n_trips", clamped.cast("long").alias("approx_zones"))


def approx_fare_quantiles(cleaned: DataFrame) -> DataFrame:
    """Per pickup zone: exact trips and approximate median and 95th percentile fare."""
    q = F.percentile_approx(F.col(FARE), [0.5, 0.95], QUANTILE_ACCURACY)
    return (cleaned.groupBy(ZONE)
            .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
            .select(ZONE, "n_trips", F.col("q")[0].alias("fare_p50"),
                    F.col("q")[1].alias("fare_p95")))


def heavy_od_pairs(cleaned: DataFrame, share: float = 0.001) -> DataFrame:
    """Pickup / drop-off pairs carrying at least ``share`` of all cleaned trips.

    The pair space is bounded by the zone ids (265 x 265), so counting every
    pair with a partial aggregate already runs in bounded memory per task,
    and its counts are exact; they add up to the total.
    """
    pairs = cleaned.groupBy(ZONE, DROPOFF_ZONE).agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    return pairs.withColumn("__total", total).filter(F.col("est_trips") >= F.col("__total") * F.lit(share)).drop(
        "__total")


def trip_identity_hash(columns: tuple[str, ...] = TRIP_IDENTITY_COLUMNS) -> Column:
    """64-bit hash of a trip's identity columns, NULL-aware and NaN / -0.0 normalised.

    Each value is hashed together with a NULL flag, so (NULL, 5) and (5, NULL)
    differ; doubles are normalised so that every NaN hashes alike and -0.0
    equals 0.0, matching equality under grouping.
    """
    parts = []
    for c in columns:
        col = F.col(c)
        parts.append(col.isNull())
        parts.append(col)
    return F.xxhash64(*parts)


def _normalised(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    exprs = {}
    for c in columns:
        if c in doubles:
            exprs[c] = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c) + F.lit(0.0))
    return df.withColumns(exprs) if exprs else df


def approx_distinct_trips(trips: DataFrame, buckets: int = 256, rsd: float = 0.04) -> DataFrame:
    """Exact input rows and an estimate of distinct trips (all columns but landing time).

    One high-precision HyperLogLog keeps tens of thousands of registers in a
    single aggregation buffer, which is slow to update and merges in one
    task.  Instead the identity hash picks one of ``buckets`` disjoint
    sub-streams and each gets a small sketch; the estimates add up.  With
    256 buckets of 1024 registers the combined relative error is about 0.2%,
    the partial aggregates stay small, and the final merge is spread over
    ``buckets`` keys.
    """
    cols = tuple(c for c in TRIP_IDENTITY_COLUMNS if c in trips.columns)
    hashed = _normalised(trips, cols).select(trip_identity_hash(cols).alias("_h"))
    per_bucket = hashed.groupBy(F.pmod(F.col("_h"), F.lit(buckets)).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.approx_count_distinct("_h", rsd).alias("_d"),
    )
    return per_bucket.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )


def daily_trip_sketches(cleaned: DataFrame) -> DataFrame:
    """Per pickup zone and date: exact trips, and sketches of distinct trips and of fares.

    A row takes a few kilobytes whatever the day's trips, so days can be kept for
    years after their trips are gone.  ``merge_trip_sketches`` sums up any of them.
    """
    cols = tuple(c for c in TRIP_IDENTITY_COLUMNS if c in cleaned.columns)
    return _normalised(cleaned, cols).withColumn("__trip", trip_identity_hash(cols)).groupBy(
        ZONE, wall_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.hll_sketch_agg("__trip", TRIP_SKETCH_BITS).alias("trips"),
        F.kll_sketch_agg_double(FARE, FARE_SKETCH_SIZE).alias("fares"))


def merge_trip_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: days and exact trips, with estimates of distinct trips and of fare quantiles."""
    merged = sketches.groupBy(*keys).agg(
        F.count_distinct("pickup_date").alias("n_days"), F.sum("n_trips").alias("n_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"), F.kll_merge_agg_double("fares").alias("fares"))
    at = lambda q: F.kll_sketch_get_quantile_double("fares", F.lit(q))
    return merged.select(*keys, "n_days", "n_trips", F.least("distinct_trips", "n_trips").alias("distinct_trips"),
                         at(0.5).alias("fare_p50"), at(0.95).alias("fare_p95"))
