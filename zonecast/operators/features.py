"""Calendar, series-window and zone-level features of hourly demand.

Each zone's rows form one series ordered by hour.  Gaps are not filled, so
"1 row back" can be more than one clock hour back; ``zonecast.operators.series``
has the clock-hour variants on a zero-filled grid.

``build_features`` computes everything with window functions over one
partitioning by zone: one shuffle and one sort feed the lag, trailing-mean and
zone-mean windows.  The hourly table is bounded by zones x hours whatever the
trip volume, so each zone's window partition stays small.

Zone statistics cover the whole table, including each zone's warm-up rows and
the later validation and test hours, exactly as the demand job defines them;
``zone_avg_demand`` therefore carries information about the target.
``zonecast.operators.series.leak_free_zone_stats`` fits them on the training
split only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import (
    COUNT, DEFAULT_CONFIG, FEATURE_COLUMNS, HOUR, ZONE, DemandConfig,
)
from zonecast.functions.time import day_of_week, wall_clock


def _series_window():
    return Window.partitionBy(ZONE).orderBy(HOUR)


def calendar_columns() -> dict:
    """hour, day_of_week (Monday 0), is_weekend (0/1), day_of_month of pickup_hour."""
    h = F.col(HOUR)
    dow = day_of_week(h)
    return {
        "hour": F.hour(h).cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("long"),
        "day_of_month": F.dayofmonth(h).cast("int"),
    }


def add_calendar_features(hourly: DataFrame) -> DataFrame:
    """Append the four calendar columns, read from the wall clock of pickup_hour."""
    return hourly.withColumns(calendar_columns())


def series_window_columns(cfg: DemandConfig = DEFAULT_CONFIG) -> dict:
    """lag_{k}h and rolling_{k}h_mean columns over earlier rows of the zone."""
    w = _series_window()
    cols = {}
    for k in cfg.lags:
        cols[f"lag_{k}h"] = F.lag(F.col(COUNT), k).over(w).cast("double")
    for k in cfg.rolling_windows:
        cols[f"rolling_{k}h_mean"] = F.avg(F.col(COUNT)).over(w.rowsBetween(-k, -1))
    return cols


def add_series_window_features(hourly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append lags and trailing means; the current row is never included."""
    return hourly.withColumns(series_window_columns(cfg))


def zone_stat_columns() -> dict:
    """Per-zone unweighted means over the zone's hourly rows, as window aggregates."""
    w = Window.partitionBy(ZONE)
    return {
        "zone_avg_fare": F.avg("avg_fare").over(w),
        "zone_avg_distance": F.avg("avg_distance").over(w),
        "zone_avg_demand": F.avg(F.col(COUNT).cast("double")).over(w),
    }


def zone_stats(hourly: DataFrame) -> DataFrame:
    """One row per zone: means of avg_fare, avg_distance and pickup_count.

    Every observed hour weighs the same, whatever its number of trips.
    """
    return (
        hourly.filter(F.col(ZONE).isNotNull())
        .groupBy(ZONE)
        .agg(
            F.avg("avg_fare").alias("zone_avg_fare"),
            F.avg("avg_distance").alias("zone_avg_distance"),
            F.avg(F.col(COUNT).cast("double")).alias("zone_avg_demand"),
        )
    )


def add_zone_stats(hourly: DataFrame) -> DataFrame:
    """Left-join each hourly row to its zone's statistics (row count unchanged)."""
    return hourly.join(zone_stats(hourly), on=ZONE, how="left")


def all_feature_columns(hourly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly rows with all 17 columns, warm-up rows still present."""
    cols = {}
    cols.update(calendar_columns())
    cols.update(series_window_columns(cfg))
    cols.update(zone_stat_columns())
    return hourly.withColumns(cols).select(*FEATURE_COLUMNS)


def build_features(hourly: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 17-column feature table.

    Zone statistics are computed before the drop; then every row with a NULL
    is dropped, which removes exactly the first ``max(lags)`` rows of each
    zone, so a zone with that many rows or fewer disappears.
    """
    return all_feature_columns(hourly, cfg).na.drop(how="any")


def continue_features(hourly: DataFrame, history: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 17-column feature table of ``hourly``, with ``history`` as each zone's earlier rows.

    ``history`` has the columns of hourly demand and ends before the study window;
    later rows of it are ignored.  Lags, trailing means and zone means reach into
    it, and a row needs ``max(lags)`` earlier rows of either kind.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
    earlier = history.filter(F.col(HOUR) < wall_clock(cfg.period_start)).select(
        ZONE, HOUR, COUNT, number("avg_fare"), number("avg_distance"), F.lit(False).alias("__new"))
    series = hourly.select(ZONE, HOUR, COUNT, "avg_fare", "avg_distance", F.lit(True).alias("__new")).unionByName(earlier)
    before = F.count(F.lit(1)).over(_series_window().rowsBetween(Window.unboundedPreceding, -1))
    columns = {**calendar_columns(), **series_window_columns(cfg), **zone_stat_columns(), "__before": before}
    return series.withColumns(columns).filter(
        F.col("__new") & (F.col("__before") >= max(cfg.lags))).select(*FEATURE_COLUMNS)
