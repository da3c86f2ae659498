"""Correct stored lag features after late trips, touching only the rows they reach.

A late trip changes the count of its own zone-hour and, through lags and trailing
means, the features of the following hours up to the longest lag.  Everything here
works on tables of zone-hours; trips are only counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.config import COUNT, DEFAULT_CONFIG, HOUR, INGESTED, PICKUP, ZONE, DemandConfig
from zonecast.functions.time import floor_to_hour
from zonecast.operators.series import clock_hour_lag_features, dense_hourly_grid

KEYS = [ZONE, HOUR]


def landed_before(day: dt.date):
    """Whether a trip landed before ``day`` began, in UTC."""
    begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return F.unix_micros(INGESTED) < F.lit(int(begin.timestamp()) * 1_000_000)


def late_hour_counts(cleaned: DataFrame, day: dt.date) -> DataFrame:
    """Trips landed by the end of ``day`` in each zone-hour that got a trip on that day.

    Counting them anew, instead of adding the day's trips to what is stored, lets a
    repair run twice without harm.
    """
    known = cleaned.filter(landed_before(day + dt.timedelta(days=1)))
    return known.groupBy(F.col(ZONE), floor_to_hour(PICKUP).alias(HOUR)).agg(
        F.count(F.lit(1)).alias(COUNT), F.count_if(~landed_before(day)).alias("__late")).filter("__late > 0").drop("__late")


def repaired_features(stored: DataFrame, counts: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of a clock-hour feature table that new counts alter, with their new values.

    ``stored`` comes from ``clock_hour_lag_features`` and ``counts`` from
    ``late_hour_counts``.  ``change`` is 'changed' where a value differs and 'added'
    for all hours of a zone that is not stored yet.  Other rows are not returned.
    """
    reach = max(*cfg.lags, *cfg.rolling_windows)
    # A reached row needs the hours before it too, which lie as far back again at most.
    near = counts.select(ZONE, HOUR, F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("__k")).groupBy(
        ZONE, F.timestamp_add("HOUR", F.col("__k"), F.col(HOUR)).alias(HOUR)).agg(F.max(F.col("__k") >= 0).alias("__reached"))
    fresh = counts.withColumnRenamed(COUNT, "__fresh")
    series = stored.select(*KEYS, COUNT).join(near, KEYS).join(fresh, KEYS, "left").select(
        *KEYS, F.coalesce("__fresh", COUNT).alias(COUNT))
    before = stored.select(*KEYS, F.struct(*[c for c in stored.columns if c not in KEYS]).alias("__before"))
    values = [c for c in stored.columns if c not in KEYS]
    same = F.struct(*values).eqNullSafe(F.col("__before"))
    changed = clock_hour_lag_features(series, cfg).join(near.filter("__reached"), KEYS).join(before, KEYS).filter(~same)
    unknown = counts.join(stored.select(ZONE).distinct(), ZONE, "left_anti").withColumns(
        {c: F.lit(None).cast("double") for c in ("avg_fare", "avg_distance")})
    added = clock_hour_lag_features(dense_hourly_grid(unknown, cfg), cfg)
    return changed.select(*stored.columns, F.lit("changed").alias("change")).unionByName(
        added.select(*stored.columns, F.lit("added").alias("change")))
