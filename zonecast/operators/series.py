"""Per-zone series diagnostics and clock-hour variants of the features.

The hourly table is sparse: an hour without trips has no row.  These
operators measure the gaps, fill them with zeros when clock-hour semantics are
wanted, and fit zone means without looking ahead.  All work on hourly demand,
which is bounded by zones x hours whatever the trip volume, and partition by
zone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import COUNT, DEFAULT_CONFIG, HOUR, INGESTED, PICKUP, ZONE, DemandConfig
from zonecast.functions.time import day_of_week, floor_to_hour, wall_clock, wall_micros

_MICROS_PER_HOUR = 3_600_000_000


def hour_index(c=HOUR):
    """Whole clock hours since 1970-01-01 00:00 on the wall clock."""
    return F.floor(wall_micros(c) / F.lit(_MICROS_PER_HOUR)).cast("long")


def _w():
    return Window.partitionBy(ZONE).orderBy(HOUR)


def dense_hourly_grid(hourly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every clock hour of the study window for every zone with an hourly row.

    Each row also gives the missing hours before it, back to the zone's previous
    row, and a zone's last row those after it; they get count 0 and NULL means.
    """
    last_hour = F.timestamp_add("HOUR", F.lit(-1), wall_clock(cfg.period_end))
    hours = lambda a, b: F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp_ntz>"))
    after = lambda c: F.timestamp_add("HOUR", F.lit(1), c)
    own = F.col(HOUR)
    begin = F.coalesce(after(F.lag(own).over(_w())), wall_clock(cfg.period_start))
    tail = F.when(F.lead(own).over(_w()).isNull(), hours(after(own), last_hour)).otherwise(
        F.array().cast("array<timestamp_ntz>"))
    filled = hourly.withColumn("__hours", F.concat(hours(begin, own), tail)).withColumn(
        "__hour", F.explode("__hours"))
    real = F.col("__hour") == own
    return filled.select(
        ZONE, F.col("__hour").alias(HOUR), F.when(real, F.col(COUNT)).otherwise(F.lit(0)).cast("long").alias(COUNT),
        F.when(real, F.col("avg_fare")).alias("avg_fare"), F.when(real, F.col("avg_distance")).alias("avg_distance"))


def clock_hour_lag_features(grid: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lags and trailing means in clock hours over a zero-filled grid.

    Frames are range frames over the hour index, so "k hours back" is exact
    even if the grid had holes; hours before the grid's start contribute
    nothing (NULL lag, shorter trailing mean).
    """
    w = Window.partitionBy(ZONE).orderBy(F.col("__h"))
    cols = {}
    for k in cfg.lags:
        cols[f"lag_{k}h"] = F.first(F.col(COUNT)).over(w.rangeBetween(-k, -k)).cast("double")
    for k in cfg.rolling_windows:
        cols[f"rolling_{k}h_mean"] = F.avg(F.col(COUNT)).over(w.rangeBetween(-k, -1))
    out = grid.withColumn("__h", hour_index()).withColumns(cols)
    return out.select(ZONE, HOUR, COUNT, *cols.keys())


def point_in_time_features(cleaned: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clock-hour lags and trailing means from the trips that had landed when each hour began.

    One row per observed zone-hour, whose ``pickup_count`` counts all its trips.  A
    trip picked up k hours earlier counts for the other columns only if it landed
    by the start of the row's hour; a trip without a landing time never does.
    Hours before the study window are unknown, so their lags are NULL and they
    don't count for the means.

    Trips are first counted by zone, hour and the number of hours until they were
    known.  Each count is then handed to the later hours that saw it, so no join
    and no second scan are needed.
    """
    reach = max(*cfg.lags, *cfg.rolling_windows)
    landed = F.unix_micros(INGESTED) + F.lit(cfg.utc_offset_hours * _MICROS_PER_HOUR)
    known_after = F.greatest(F.lit(1), F.ceil((landed - wall_micros(HOUR)) / F.lit(_MICROS_PER_HOUR)))
    counts = (cleaned.withColumn(HOUR, floor_to_hour(PICKUP))
              .groupBy(ZONE, HOUR, F.when(landed.isNull(), reach + 1).otherwise(
                  F.least(known_after, F.lit(reach + 1))).cast("int").alias("__after"))
              .agg(F.count(F.lit(1)).alias("__n")))
    seen_at = F.concat(F.array(F.lit(0)), F.when(
        F.col("__after") <= reach, F.sequence("__after", F.lit(reach))).otherwise(F.array().cast("array<int>")))
    seen = counts.withColumn("__k", F.explode(seen_at)).withColumn(HOUR, F.timestamp_add("HOUR", F.col("__k"), F.col(HOUR)))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("__n"))), F.lit(0))
    k, age = F.col("__k"), F.timestamp_diff("HOUR", wall_clock(cfg.period_start), F.col(HOUR))
    sums = {f"lag_{n}h": total(k == n) for n in cfg.lags} | {
        f"rolling_{n}h_mean": total((k >= 1) & (k <= n)) for n in cfg.rolling_windows}
    rows = seen.groupBy(ZONE, HOUR).agg(
        total(k == 0).alias(COUNT), *[c.alias(name) for name, c in sums.items()]).filter(F.col(COUNT) > 0)
    return rows.select(
        ZONE, HOUR, COUNT,
        *[F.when(age >= n, F.col(f"lag_{n}h").cast("double")).alias(f"lag_{n}h") for n in cfg.lags],
        *[F.when(age > 0, F.col(f"rolling_{n}h_mean") / F.least(age, F.lit(n))).alias(f"rolling_{n}h_mean")
          for n in cfg.rolling_windows])


def expanding_zone_means(hourly: DataFrame) -> DataFrame:
    """For each hourly row, the zone's row count and mean demand over earlier rows."""
    w = _w().rowsBetween(Window.unboundedPreceding, -1)
    return hourly.select(
        ZONE, HOUR,
        F.count(F.col(COUNT)).over(w).cast("long").alias("past_rows"),
        F.avg(F.col(COUNT)).over(w).alias("past_mean_demand"),
    )


def _with_step(hourly: DataFrame) -> DataFrame:
    h = hour_index()
    return hourly.withColumn("__h", h).withColumn(
        "__step", F.col("__h") - F.lag("__h").over(_w()))


def zone_coverage_gaps(hourly: DataFrame) -> DataFrame:
    """Per zone: rows, first and last hour, missing hours inside the span, gap runs."""
    missing = F.col("__step") - 1
    return (_with_step(hourly).groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min(HOUR).alias("first_hour"),
        F.max(HOUR).alias("last_hour"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("n_missing"),
        F.count_if(missing > 0).alias("n_gaps"),
        F.coalesce(F.max(missing), F.lit(0)).cast("long").alias("longest_gap_hours"),
    ))


def lag_gap_audit(hourly: DataFrame) -> DataFrame:
    """Per zone with two or more rows: consecutive pairs and those over an hour apart."""
    return (_with_step(hourly).groupBy(ZONE).agg(
        F.count(F.col("__step")).alias("n_pairs"),
        F.count_if(F.col("__step") > 1).alias("n_pairs_over_1h"),
    ).filter(F.col("n_pairs") > 0)
     .withColumn("share", F.col("n_pairs_over_1h") / F.col("n_pairs")))


def short_series_zones(hourly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zones with too few hourly rows to yield any feature row."""
    warmup = max(cfg.lags)
    return (hourly.groupBy(ZONE)
            .agg(F.count(F.lit(1)).alias("n_hours"), F.sum(COUNT).cast("long").alias("n_trips"))
            .filter((F.col("n_hours") >= 1) & (F.col("n_hours") <= warmup)))


def weekday_hour_profile(hourly: DataFrame) -> DataFrame:
    """Mean observed demand per (zone, Monday-based weekday, hour of day)."""
    return (hourly.groupBy(ZONE, day_of_week(HOUR).cast("int").alias("day_of_week"),
                           F.hour(HOUR).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_obs"), F.avg(COUNT).alias("mean_demand")))


def peak_hour_per_zone(hourly: DataFrame) -> DataFrame:
    """Each zone's busiest hourly row; ties go to the earliest hour."""
    best = F.min_by(F.struct(F.col(HOUR), F.col(COUNT)),
                    F.struct((-F.col(COUNT)).alias("c"), F.col(HOUR).alias("h")))
    return (hourly.groupBy(ZONE).agg(best.alias("b"))
            .select(ZONE, F.col("b").getField(HOUR).alias(HOUR),
                    F.col("b").getField(COUNT).alias(COUNT)))


def demand_anomalies(hourly: DataFrame, history: int = 24, min_history: int = 8,
                     threshold: float = 3.0) -> DataFrame:
    """Zone-hours more than ``threshold`` sample deviations from the trailing rows' mean."""
    w = _w().rowsBetween(-history, -1)
    x = F.col(COUNT).cast("double")
    scored = hourly.select(
        ZONE, HOUR, COUNT,
        F.count(x).over(w).alias("__k"),
        F.avg(x).over(w).alias("trailing_mean"),
        F.stddev_samp(x).over(w).alias("trailing_std"),
    )
    dev = F.col(COUNT) - F.col("trailing_mean")
    return (scored.filter((F.col("__k") >= min_history) & (F.col("trailing_std") > 0)
                          & (F.abs(dev) > threshold * F.col("trailing_std")))
            .select(ZONE, HOUR, COUNT, "trailing_mean", "trailing_std",
                    (dev / F.col("trailing_std")).alias("z_score")))


def exponential_smoothing_level(hourly: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per zone, the smoothed level alpha*x + (1-alpha)*previous level and its forecast.

    The recurrence is sequential within a zone, so it runs as a grouped pandas
    function per zone.  A zone's group is its hourly series, bounded by the
    number of hours covered (not by trips), and pandas' ``ewm`` evaluates it in
    vectorised code.
    """
    schema = f"{ZONE} int, {HOUR} timestamp_ntz, {COUNT} long, level double, forecast double"

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(HOUR)
        level = pdf[COUNT].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame({
            ZONE: pdf[ZONE].to_numpy(), HOUR: pdf[HOUR].to_numpy(),
            COUNT: pdf[COUNT].to_numpy(), "level": level.to_numpy(),
            "forecast": level.shift(1).to_numpy(),
        })

    return hourly.select(ZONE, HOUR, COUNT).groupBy(ZONE).applyInPandas(smooth, schema)


def demand_discords(grid: DataFrame, hours: int = 24) -> DataFrame:
    """Per zone, the stretch of ``hours`` clock hours that is least like any other of the zone.

    A stretch is compared with all that do not overlap it, hour by hour; its nearest
    one is its neighbour.  The stretch farthest from its neighbour is returned, the
    earliest on ties.  Counts are whole numbers, so squared distances are exact.  A
    zone's group is its series, bounded by the hours covered.  Series shorter than
    two stretches give no row.
    """
    schema = f"{ZONE} int, start_hour timestamp_ntz, n_trips long, distance double, neighbour_start timestamp_ntz"

    def find(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values(HOUR, ignore_index=True)
        x, n = zone[COUNT].to_numpy(), len(zone) - hours + 1
        if n <= hours:
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        start, none = np.arange(n), np.iinfo(np.int64).max
        nearest = np.full(n, none)  # squared distance times n, plus the neighbour's start
        for lag in range(hours, n):
            upto = np.concatenate([[0], np.cumsum((x[lag:] - x[:-lag]) ** 2)])
            apart = (upto[hours:] - upto[:-hours]) * n
            nearest[:n - lag] = np.minimum(nearest[:n - lag], apart + start[lag:])
            nearest[lag:] = np.minimum(nearest[lag:], apart + start[:n - lag])
        k = int(np.argmax(np.where(nearest == none, -1, nearest // n)))
        return pd.DataFrame({
            ZONE: zone[ZONE].iloc[:1], "start_hour": zone[HOUR].iloc[k], "n_trips": x[k:k + hours].sum(),
            "distance": np.sqrt(nearest[k] // n), "neighbour_start": zone[HOUR].iloc[nearest[k] % n]})

    return grid.select(ZONE, HOUR, COUNT).groupBy(ZONE).applyInPandas(find, schema)
