"""Audits and summaries printed by each stage of the demand job.

Each is one aggregation pass returning a small DataFrame; none is computed
unless asked for, so the jobs do not pay for reports they do not print.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import COUNT, DISTANCE, FARE, FEATURE_COLUMNS, HOUR, PICKUP, ZONE
from zonecast.operators.ordering import with_row_numbers


def trip_profile(trips: DataFrame) -> DataFrame:
    """n_rows (every row) and the earliest / latest non-NULL pickup."""
    return trips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
    )


def hourly_coverage(hourly: DataFrame) -> DataFrame:
    """Rows, exact distinct zones and exact distinct hours of hourly demand."""
    return hourly.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(ZONE).alias("n_zones"),
        F.count_distinct(HOUR).alias("n_hours"),
    )


def target_summary(df: DataFrame, column: str = COUNT, by: tuple[str, ...] = ()) -> DataFrame:
    """n, mean, sample std, min, exact interpolated quartiles and max of a column.

    Quartiles interpolate linearly at position (n - 1) * q, the same rule as
    pandas' ``describe``.  Spark's exact ``percentile`` keeps one counter per
    distinct value, and demand counts have few distinct values, so its
    partial aggregates stay small at any volume.
    """
    c = F.col(column).cast("double")
    q = F.percentile(c, [0.25, 0.5, 0.75])
    return df.groupBy(*by).agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("q"),
        F.max(c).alias("max"),
    ).select(
        *by, "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max",
    )


def feature_audit(features: DataFrame) -> DataFrame:
    """Rows entering feature building, kept, dropped, and the feature column count.

    ``features`` still holds the rows with missing values, so one pass counts both.
    """
    complete = ~F.exists(F.array(*[F.col(c).isNull() | F.coalesce(F.isnan(c), F.lit(False))
                                   if t in ("double", "float") else F.col(c).isNull()
                                   for c, t in features.dtypes]), lambda x: x)
    return features.agg(F.count(F.lit(1)).alias("n_before"), F.count_if(complete).alias("n_after")).select(
        "n_before", "n_after",
        (F.col("n_before") - F.col("n_after")).alias("n_dropped"),
        F.lit(len(FEATURE_COLUMNS)).cast("int").alias("n_columns"),
    )


def preview_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw trips ordered by pickup, zone, fare, distance.

    NULLs sort after all values and NaN after all numbers (Spark's order for
    doubles).  The top-k runs as a distributed TakeOrderedAndProject.
    """
    order = [F.col(PICKUP).asc_nulls_last(), F.col(ZONE).asc_nulls_last(),
             F.col(FARE).asc_nulls_last(), F.col(DISTANCE).asc_nulls_last()]
    top = trips.select(PICKUP, ZONE, FARE, DISTANCE).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_num"),
        PICKUP, ZONE, FARE, DISTANCE,
    )


def hourly_demand_sorted(hourly: DataFrame) -> DataFrame:
    """Hourly demand with 1-based positions in (zone, hour) order."""
    numbered = with_row_numbers(hourly, [ZONE, HOUR])
    return numbered.select("row_num", ZONE, HOUR, COUNT, "avg_fare", "avg_distance")


def features_by_hour(features: DataFrame) -> DataFrame:
    """Feature rows with 1-based positions in (hour, zone) order."""
    numbered = with_row_numbers(features.select(ZONE, HOUR, COUNT), [HOUR, ZONE])
    return numbered.select("row_num", ZONE, HOUR, COUNT)
