"""Forecasts that agree between zones, boroughs and the city, and estimates of unfinished counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import COUNT, DEFAULT_CONFIG, HOUR, INGESTED, PICKUP, ZONE, DemandConfig
from zonecast.functions.time import floor_to_hour, wall_clock, wall_date, wall_micros, wall_to_instant
from zonecast.operators.analytics import zone_lookup
from zonecast.operators.models import fit_day_profile

_MICROS_PER_HOUR = 3_600_000_000
RECONCILED = (f"level string, borough string, {ZONE} int, {HOUR} timestamp_ntz, base double, forecast double, "
              "actual_count long")


def nearest_sums(zones: np.ndarray, group: np.ndarray, groups: np.ndarray, total: float) -> np.ndarray:
    """Non-negative zone values for which zones, group sums and total lie nearest to the given ones.

    Nearest means the least sum of squared differences over all three levels.  At
    that point each zone is its given value less what its group's sum and the total
    exceed theirs by, or zero.  So one number, the excess of the total, fixes the
    rest, and it is found by halving.
    """
    members = [np.flatnonzero(group == g) for g in range(len(groups))]
    ordered = [np.sort(zones[m])[::-1] for m in members]
    upto = [np.concatenate([[0.0], np.cumsum(o)]) for o in ordered]

    def group_sums(excess: float) -> np.ndarray:
        sums = np.zeros(len(groups))
        for g, (o, u) in enumerate(zip(ordered, upto)):
            k = np.arange(len(o) + 1)
            found = (u + k * (groups[g] - excess)) / (1 + k)  # if the k largest zones stay above zero
            k = np.count_nonzero(o + groups[g] - excess > found[1:])
            sums[g] = found[k]
        return sums

    low, high = -total - 1.0, max(0.0, group_sums(-total - 1.0).sum() - total) + 1.0
    for _ in range(100):
        middle = (low + high) / 2
        if group_sums(middle).sum() - total > middle:
            low = middle
        else:
            high = middle
    sums = group_sums(high)
    return np.maximum(0.0, zones - (sums - groups)[group] - high)


def level_profile(counts: DataFrame, by: list[str], day: dt.date, cfg: DemandConfig = DEFAULT_CONFIG,
                  half_life_days: float = 7.0) -> DataFrame:
    """Expected trips of each group and hour of ``day``, from earlier days of its kind, recent ones counting more."""
    start = dt.date.fromisoformat(cfg.period_start[:10])
    past = [start + dt.timedelta(days=n) for n in range((day - start).days)]
    alike = [d for d in past if (d.weekday() >= 5) == (day.weekday() >= 5)] or past
    weight = {d: 0.5 ** ((day - d).days / half_life_days) for d in alike}
    own = F.pow(F.lit(0.5), F.date_diff(F.lit(day), wall_date(HOUR)) / half_life_days)
    return counts.filter(wall_date(HOUR).isin(alike)).groupBy(*by, F.hour(HOUR).alias("hour")).agg(
        (F.sum(own * F.col("n_known")) / (sum(weight.values()) or 1.0)).alias("expected"))


def reconciled_forecasts(counts: DataFrame, zones: DataFrame, day: dt.date, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecasts of each hour of ``day`` for every zone with a known trip, their boroughs and the city.

    ``base`` is what each level's own model expects: zones as in ``fit_day_profile``,
    boroughs and the city as in ``level_profile``.  ``forecast`` holds the nearest
    values that add up; as the true counts add up too, it is never farther from them
    than ``base`` in the sum of squares.  ``counts`` comes from ``day_counts``.
    """
    lookup = zone_lookup(zones).select(ZONE, "borough")
    placed = counts.join(lookup, ZONE, "left").withColumn("borough", F.coalesce("borough", F.lit("unknown")))
    actual = counts.filter(wall_date(HOUR) == F.lit(day)).groupBy(ZONE, F.hour(HOUR).alias("hour")).agg(F.sum(COUNT).alias("actual"))
    wide = (fit_day_profile(counts, day, cfg).withColumnRenamed("expected", "zone_base")
            .join(lookup, ZONE, "left").withColumn("borough", F.coalesce("borough", F.lit("unknown")))
            .join(level_profile(placed, ["borough"], day, cfg).withColumnRenamed("expected", "borough_base"), ["borough", "hour"], "left")
            .join(level_profile(placed, [], day, cfg).withColumnRenamed("expected", "city_base"), "hour", "left")
            .join(actual, [ZONE, "hour"], "left").na.fill(0, ["borough_base", "city_base", "actual"])
            .withColumn(HOUR, F.timestamp_add("HOUR", F.col("hour"), wall_clock(f"{day} 00:00:00"))))

    def reconcile(hour: pd.DataFrame) -> pd.DataFrame:
        """One hour's rows: as many as there are zones."""
        group, names = pd.factorize(hour["borough"])
        boroughs = hour.groupby(group)["borough_base"].first().to_numpy()
        city = float(hour["city_base"].iloc[0])
        found = nearest_sums(hour["zone_base"].to_numpy(), group, boroughs, city)
        actual = hour["actual"].to_numpy()
        sums = lambda x: np.bincount(group, weights=x, minlength=len(names))
        n = len(names)
        return pd.DataFrame({
            "level": ["zone"] * len(hour) + ["borough"] * n + ["city"], "borough": [*hour["borough"], *names, None],
            ZONE: pd.array([*hour[ZONE], *[None] * (n + 1)], dtype="Int32"), HOUR: hour[HOUR].iloc[0],
            "base": [*hour["zone_base"], *boroughs, city], "forecast": [*found, *sums(found), found.sum()],
            "actual_count": [*actual, *sums(actual).astype(np.int64), actual.sum()]})

    return wide.groupBy("hour").applyInPandas(reconcile, RECONCILED)


def landed_shares(known: DataFrame, moment) -> DataFrame:
    """By ``age``, in hours since a clock hour began: the ``share`` of its trips that have landed by then.

    ``known`` holds trips that had landed by ``moment``.  A recent trip is only among
    them if it landed fast, so plain shares would be too high.  Instead each delay is
    compared with the shorter delays of those trips that are old enough to show both.
    """
    since = lambda t: F.ceil((t - wall_micros(floor_to_hour(PICKUP))) / F.lit(_MICROS_PER_HOUR)).cast("int")
    counts = known.groupBy(F.greatest(F.lit(1), since(moment["landed"])).alias("delay"), since(moment["now"]).alias("age")).agg(
        F.count(F.lit(1)).alias("n"))
    # One row per hour of the time span from here on.
    by_hour = counts.select(F.inline(F.array(
        F.struct(F.col("delay").alias("t"), F.col("n").alias("landed"), F.lit(0).cast("long").alias("as_old")),
        F.struct(F.col("age").alias("t"), F.lit(0).cast("long").alias("landed"), F.col("n").alias("as_old"))))).groupBy(
        "t").agg(F.sum("landed").alias("landed"), F.sum("as_old").alias("as_old"))
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.sum("landed").over(upto) - F.coalesce(F.sum("as_old").over(before), F.lit(0))
    later = Window.orderBy("t").rowsBetween(1, Window.unboundedFollowing)
    return by_hour.withColumn("__not", 1 - F.when(F.col("landed") > 0, F.col("landed") / seen).otherwise(0.0)).select(
        F.col("t").alias("age"), F.coalesce(F.product("__not").over(later), F.lit(1.0)).alias("share"))


def nowcast(counts: DataFrame, cleaned: DataFrame, day: dt.date, days: int = 2, cfg: DemandConfig = DEFAULT_CONFIG,
            prior_hours: float = 4.0) -> DataFrame:
    """Expected final counts of the last ``days`` before ``day``, from the trips known when it began.

    A zone-hour's rate is estimated from its landed trips and, with the weight of
    ``prior_hours`` such hours, from the zone's usual demand at that hour.  The trips
    still to land are that rate times the share that usually has not landed yet.
    ``counts`` comes from ``day_counts``.  Each zone with a known trip has a row for every hour.
    """
    midnight = wall_clock(f"{day} 00:00:00")
    instant = wall_to_instant(midnight, cfg.utc_offset_hours)
    known = cleaned.filter((F.col(PICKUP) < midnight) & (F.col(INGESTED) <= instant))
    shares = landed_shares(known, {
        "landed": F.unix_micros(INGESTED) + F.lit(cfg.utc_offset_hours * _MICROS_PER_HOUR), "now": wall_micros(midnight)})
    usual = None
    for back in range(days, 0, -1):
        date = day - dt.timedelta(days=back)
        own = fit_day_profile(counts, date, cfg).select(
            ZONE, F.timestamp_add("HOUR", F.col("hour"), wall_clock(f"{date} 00:00:00")).alias(HOUR), "expected",
            (F.lit(24 * back) - F.col("hour")).alias("age"))
        usual = own if usual is None else usual.union(own)
    # An age without any trip has the share of the next younger one with a trip.
    aged = usual.select("age").distinct().join(shares, "age", "full").select("age", F.coalesce(
        "share", F.last("share", ignorenulls=True).over(Window.orderBy("age")), F.lit(0.0)).alias("share"))
    rate = (F.col("landed_count") + prior_hours * F.col("expected")) / (F.col("share") + prior_hours)
    return (usual.join(aged, "age").join(counts.select(ZONE, HOUR, F.col("n_known").alias("landed_count"), F.col(COUNT).alias(
        "final_count")), [ZONE, HOUR], "left").na.fill(0, ["landed_count", "final_count"])
        .select(ZONE, HOUR, "landed_count", (F.col("landed_count") + (1 - F.col("share")) * rate).alias("estimate"), "final_count"))
