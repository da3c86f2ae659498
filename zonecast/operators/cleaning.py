"""Trip validity rules and everything derived from them.

A trip is kept when all four rules hold:

* zone      PULocationID between ``zone_min`` and ``zone_max`` inclusive
* fare      fare_amount >= ``min_fare`` (zero kept, no upper bound)
* distance  trip_distance <= ``max_distance`` (zero and negative kept)
* time      pickup in [period_start, period_end) on the wall clock

NULL or NaN in a rule's column fails that rule.  Spark orders NaN above every
number, so ``NaN >= 0`` is true; the fare and distance rules therefore test
``isnan`` explicitly.  The comparisons are written against the raw columns so
that Catalyst pushes the bounds into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_CONFIG, DISTANCE, FARE, INGESTED, PICKUP, ZONE, DemandConfig
from zonecast.functions.time import wall_clock

RULES = ("zone", "fare", "distance", "time")


def rule_checks(cfg: DemandConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Per rule, a boolean column that is true only when the rule holds (never NULL)."""
    zone = F.col(ZONE)
    fare = F.col(FARE)
    dist = F.col(DISTANCE)
    ts = F.col(PICKUP)
    checks = {
        "zone": (zone >= cfg.zone_min) & (zone <= cfg.zone_max),
        "fare": (fare >= cfg.min_fare) & ~F.isnan(fare),
        "distance": (dist <= cfg.max_distance) & ~F.isnan(dist),
        "time": (ts >= wall_clock(cfg.period_start)) & (ts < wall_clock(cfg.period_end)),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


def is_valid_trip(cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    """True when the trip passes all four rules."""
    c = rule_checks(cfg)
    return c["zone"] & c["fare"] & c["distance"] & c["time"]


def clean_trips(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the trips that pass every rule, all columns unchanged, repeats kept."""
    zone = F.col(ZONE)
    fare = F.col(FARE)
    dist = F.col(DISTANCE)
    ts = F.col(PICKUP)
    # Plain comparisons (no coalesce) so every bound reaches PushedFilters;
    # a NULL comparison already rejects the row in a filter.
    return trips.filter(
        (zone >= cfg.zone_min) & (zone <= cfg.zone_max)
        & (fare >= cfg.min_fare) & ~F.isnan(fare)
        & (dist <= cfg.max_distance) & ~F.isnan(dist)
        & (ts >= wall_clock(cfg.period_start)) & (ts < wall_clock(cfg.period_end))
    )


def cleaning_audit(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: n_before, n_after, n_removed, counted in a single pass."""
    return trips.agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(is_valid_trip(cfg)).alias("n_after"),
    ).select(
        "n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_removed")
    )


def cleaning_rule_breakdown(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing each rule (overlapping), plus 'any', from one aggregation pass."""
    checks = rule_checks(cfg)
    aggs = [F.count_if(~checks[r]).alias(r) for r in RULES]
    aggs.append(F.count_if(~is_valid_trip(cfg)).alias("any"))
    counts = trips.agg(*aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n_failed"))
        for r in RULES + ("any",)
    ])))


def failed_rules(cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    """Sorted array of the names of the rules a trip fails (empty when valid)."""
    checks = rule_checks(cfg)
    return F.array_compact(F.array(*[
        F.when(~checks[r], F.lit(r)) for r in sorted(RULES)
    ]))


def with_reasons(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """All input rows with a ``reasons`` array of the rules each breaks."""
    return trips.withColumn("reasons", failed_rules(cfg))


def quarantined_trips(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing at least one rule, with all their columns and ``reasons``."""
    return with_reasons(trips, cfg).filter(F.size("reasons") > 0)


def quarantine_view(trips: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reporting columns of the quarantined rows."""
    return quarantined_trips(trips, cfg).select(
        PICKUP, ZONE, FARE, DISTANCE, INGESTED, "reasons"
    )
