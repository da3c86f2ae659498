"""Keeping the stored hourly demand table current.

The store may hold several versions of a (zone, hour) key, told apart by
``updated_at``; the current one is the latest.  Picking it uses ``max_by``
in a grouped aggregate, which combines versions map-side and needs no sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import COUNT, HOUR, ZONE
from zonecast.functions.time import wall_clock

STORE_COLUMNS = (ZONE, HOUR, COUNT, "avg_fare", "avg_distance", "updated_at")


def _latest(df: DataFrame, order_key) -> DataFrame:
    value_cols = [c for c in STORE_COLUMNS if c not in (ZONE, HOUR)]
    picked = df.groupBy(ZONE, HOUR).agg(
        F.max_by(F.struct(*value_cols), order_key).alias("v"))
    return picked.select(ZONE, HOUR, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def compact_demand_store(store: DataFrame) -> DataFrame:
    """One row per (zone, hour): the version with the latest ``updated_at``."""
    return _latest(store.select(*STORE_COLUMNS), F.col("updated_at"))


def upsert_hourly_demand(fresh: DataFrame, store: DataFrame, run_at: _dt.datetime | str) -> DataFrame:
    """Merge fresh hourly demand into the store.

    Fresh keys take the fresh values with ``updated_at = run_at``; other keys
    keep the store's latest version; no key is removed.  One grouped
    aggregate ranks each key's candidates by (is_fresh, updated_at), so the
    merge is a single shuffle and rerunning it with the same inputs gives the
    same store.
    """
    run_at_col = F.lit(run_at).cast("timestamp")
    fresh_rows = fresh.select(ZONE, HOUR, COUNT, "avg_fare", "avg_distance",
                              run_at_col.alias("updated_at"), F.lit(1).alias("__fresh"))
    stored = store.select(*STORE_COLUMNS, F.lit(0).alias("__fresh"))
    both = fresh_rows.unionByName(stored)
    return _latest(both, F.struct(F.col("__fresh"), F.col("updated_at")))


def reconcile_demand_store(store: DataFrame, fresh: DataFrame,
                           start: str = "2024-01-01 00:00:00",
                           end: str = "2024-01-04 00:00:00") -> DataFrame:
    """Zone-hours in [start, end) whose stored and recomputed counts differ.

    status is 'changed', 'missing_in_store' or 'missing_in_fresh'.  Both sides
    are bounded by zones x hours.  The filter on pickup_hour reaches the store's
    scan; recomputed demand is best restricted by pickup time before it is counted.
    """
    in_range = (F.col(HOUR) >= wall_clock(start)) & (F.col(HOUR) < wall_clock(end))
    s = compact_demand_store(store.filter(in_range)).select(
        ZONE, HOUR, F.col(COUNT).alias("store_count"))
    f = fresh.filter(in_range).select(ZONE, HOUR, F.col(COUNT).alias("fresh_count"))
    joined = s.join(f, on=[ZONE, HOUR], how="full_outer")
    status = (F.when(F.col("store_count").isNull(), F.lit("missing_in_store"))
              .when(F.col("fresh_count").isNull(), F.lit("missing_in_fresh"))
              .when(F.col("store_count") != F.col("fresh_count"), F.lit("changed")))
    return (joined.withColumn("status", status)
            .filter(F.col("status").isNotNull())
            .select(ZONE, HOUR, "store_count", "fresh_count", "status"))


def store_as_known_at(asked: DataFrame, store: DataFrame, at: str) -> DataFrame:
    """``asked`` with each zone-hour's count as the store had it at the instant in column ``at``.

    Adds ``known_count`` and ``known_since``, when that version was written; both are
    NULL if there was none yet.  Versions and questions of a key are put in order
    together, so each key is read once, however many versions and questions it has.
    """
    questions = asked.select(F.col(ZONE).cast("int").alias("__zone"), F.col(HOUR).alias("__hour"), F.col(at).alias("__at"),
                             F.lit(1).alias("__asks"), F.struct(*asked.columns).alias("__asked"))
    versions = store.select(F.col(ZONE).cast("int").alias("__zone"), F.col(HOUR).alias("__hour"), F.col("updated_at").alias("__at"),
                            F.lit(0).alias("__asks"), F.struct(F.col(COUNT).alias("n"), F.col("updated_at").alias("since")).alias("__version"))
    # A version written at the very instant of a question is known.
    so_far = Window.partitionBy("__zone", "__hour").orderBy("__at", "__asks").rowsBetween(Window.unboundedPreceding, 0)
    both = questions.unionByName(versions, allowMissingColumns=True)
    return both.withColumn("__known", F.last("__version", ignorenulls=True).over(so_far)).filter("__asks = 1").select(
        "__asked.*", F.col("__known.n").alias("known_count"), F.col("__known.since").alias("known_since"))
