"""The batch jobs of the demand workload.

Each job reads its input, runs the lazy transforms and stores the result
as a committed table (see ``zonecast.sources.tables``): a rerun, or a run
after a stop, leaves exactly one complete current version.  Jobs hand tables
to each other through storage, which also cuts the lineage between stages.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import DEFAULT_CONFIG, FEATURE_COLUMNS, HOUR, SPLITS, DemandConfig
from zonecast.functions.time import wall_clock
from zonecast.operators.cleaning import clean_trips, with_reasons
from zonecast.operators.demand import hourly_demand
from zonecast.operators.features import build_features, continue_features
from zonecast.operators.models import day_ahead_forecast, day_counts, fit_day_profile
from zonecast.operators.outlook import nowcast, reconciled_forecasts
from zonecast.operators.repair import KEYS, late_hour_counts, repaired_features
from zonecast.operators.splitting import (
    check_ratios, label_splits, split_cutoffs, split_summary,
)
from zonecast.operators.store import compact_demand_store, upsert_hourly_demand
from zonecast.sources.tables import commit_table, input_version, read_marker, read_table, write_marker
from zonecast.sources.trips import read_mixed_trips, read_trips
from zonecast.sources.zones import read_zones


def harmonize_job(spark: SparkSession, paths: Iterable[str], out_path: str,
                  cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store trip files of differing layouts as one trip table, which all other jobs can read."""
    commit_table(read_mixed_trips(spark, paths, cfg.utc_offset_hours), out_path)
    return read_table(spark, out_path)


def preprocess_job(spark: SparkSession, trips_path: str, out_path: str,
                   cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read trips (schema checked), clean, aggregate to zone-hours, store; return the table."""
    trips = read_trips(spark, trips_path, check=True)
    commit_table(hourly_demand(clean_trips(trips, cfg)), out_path)
    return read_table(spark, out_path)


def feature_job(spark: SparkSession, hourly_path: str, out_path: str,
                cfg: DemandConfig = DEFAULT_CONFIG) -> tuple[DataFrame, dict]:
    """Build and store the feature table from stored hourly demand.

    Returns the stored table and a report of rows before, dropped and kept.
    """
    hourly = read_table(spark, hourly_path)
    commit_table(build_features(hourly, cfg), out_path)
    features = read_table(spark, out_path)
    n_before = hourly.count()
    n_after = features.count()
    return features, {"n_before": n_before, "n_dropped": n_before - n_after, "n_after": n_after}


def continue_features_job(spark: SparkSession, trips_path: str, store_path: str, out_path: str,
                          cfg: DemandConfig = DEFAULT_CONFIG) -> None:
    """Build the month's feature table with the stored demand before it as history, replacing the last one.

    Zones that the store knows lose no rows to warm-up.
    """
    hourly = hourly_demand(clean_trips(read_trips(spark, trips_path, check=True), cfg))
    history = read_table(spark, store_path).filter(F.col(HOUR) < wall_clock(cfg.period_start))
    commit_table(continue_features(hourly, compact_demand_store(history), cfg), out_path)


def day_ahead_job(spark: SparkSession, trips_path: str, root: str, day: _dt.date,
                  cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit expected demand at the midnight before ``day``, store the model and its forecasts, return these."""
    trips = clean_trips(read_trips(spark, trips_path, check=True), cfg)
    commit_table(day_counts(trips, day, cfg), f"{root}/counts")
    counts = read_table(spark, f"{root}/counts")
    commit_table(fit_day_profile(counts, day, cfg), f"{root}/model")
    commit_table(day_ahead_forecast(read_table(spark, f"{root}/model"), counts, day), f"{root}/forecasts")
    return read_table(spark, f"{root}/forecasts")


def reconciled_forecast_job(spark: SparkSession, trips_path: str, zones_path: str, root: str, day: _dt.date,
                            cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store forecasts for zones, boroughs and the city that add up, made at the midnight before ``day``; return them."""
    commit_table(day_counts(clean_trips(read_trips(spark, trips_path, check=True), cfg), day, cfg), f"{root}/counts")
    counts = read_table(spark, f"{root}/counts")
    commit_table(reconciled_forecasts(counts, read_zones(spark, zones_path), day, cfg), f"{root}/forecasts")
    return read_table(spark, f"{root}/forecasts")


def nowcast_job(spark: SparkSession, trips_path: str, root: str, day: _dt.date, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store estimates of the final counts of the two days before ``day``, as of its midnight; return them."""
    trips = clean_trips(read_trips(spark, trips_path, check=True), cfg)
    commit_table(day_counts(trips, day, cfg), f"{root}/counts")
    commit_table(nowcast(read_table(spark, f"{root}/counts"), trips, day, cfg=cfg), f"{root}/estimates")
    return read_table(spark, f"{root}/estimates")


def repair_features_job(spark: SparkSession, trips_path: str, features_path: str, repairs_path: str, day: _dt.date,
                        cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring stored clock-hour features up to the trips that landed on ``day``; return the rows it wrote.

    The rows are stored first and then put into a new version of the feature table,
    so an interrupted repair leaves the old table and can simply be run again.
    """
    trips = clean_trips(read_trips(spark, trips_path, check=True), cfg)
    stored = read_table(spark, features_path)
    commit_table(repaired_features(stored, late_hour_counts(trips, day), cfg), repairs_path)
    repairs = read_table(spark, repairs_path)
    if not repairs.isEmpty():
        commit_table(stored.join(repairs, KEYS, "left_anti").unionByName(repairs.drop("change")), features_path)
    return repairs


def split_job(spark: SparkSession, features_path: str, out_root: str,
              train_ratio: float | None = None, val_ratio: float | None = None,
              cfg: DemandConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Store train, val and test tables (each even when empty) from the feature table.

    Returns the stored rows labelled with ``split`` and the per-split summary.
    """
    tr = cfg.train_ratio if train_ratio is None else train_ratio
    va = cfg.val_ratio if val_ratio is None else val_ratio
    check_ratios(tr, va)
    features = read_table(spark, features_path)
    cutoffs = split_cutoffs(features, tr, va, cfg)
    labelled = label_splits(features, cutoffs)
    for s in SPLITS:
        commit_table(labelled.filter(F.col("split") == s).select(*FEATURE_COLUMNS),
                     f"{out_root}/{s}")
    stored = read_splits(spark, out_root)
    return stored, split_summary(stored, cutoffs)


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    """The three stored splits as one DataFrame with a ``split`` column."""
    frames = [read_table(spark, f"{root}/{s}").select(*FEATURE_COLUMNS)
              .withColumn("split", F.lit(s)) for s in SPLITS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


STAGES = ("raw", "cleaned", "hourly", "features", "train", "val", "test")


def refresh_job(spark: SparkSession, trips_path: str, root: str,
                cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips -> hourly demand -> features -> splits, resumable after a stop.

    Each stage reads the table the previous stage stored.  After a stage
    commits, a progress marker records its row counts and what input they stem
    from.  A rerun with the same ``root`` skips the stages that are marked for the
    present input and settings, so it resumes after a stop, and starts anew once
    the feed has changed.  Returns one row per stage with its row count.
    """
    progress = f"{root}/_progress"
    source = f"{input_version(spark, trips_path)} {cfg}"
    counts: dict[str, int] = {}

    def done(stage: str) -> dict | None:
        text = read_marker(spark, f"{progress}/{stage}")
        mark = None if text is None else json.loads(text)
        return mark["counts"] if mark and mark["source"] == source else None

    def mark(stage: str, state: dict) -> None:
        write_marker(spark, f"{progress}/{stage}", json.dumps({"source": source, "counts": state}))

    state = done("preprocess")
    if state is None:
        trips = read_trips(spark, trips_path, check=True)
        hourly_path = f"{root}/hourly_demand"
        commit_table(hourly_demand(clean_trips(trips, cfg)), hourly_path)
        hourly = read_table(spark, hourly_path)
        # Raw rows need no column data; cleaned rows are the hourly counts' sum.
        state = {"raw": trips.count(),
                 "cleaned": int(hourly.agg(F.coalesce(F.sum("pickup_count"), F.lit(0))).first()[0]),
                 "hourly": hourly.count()}
        mark("preprocess", state)
    counts.update(state)

    state = done("features")
    if state is None:
        _features, report = feature_job(spark, f"{root}/hourly_demand", f"{root}/features", cfg)
        state = {"features": report["n_after"]}
        mark("features", state)
    counts.update(state)

    state = done("splits")
    if state is None:
        stored, _summary = split_job(spark, f"{root}/features", root, cfg=cfg)
        per = {r["split"]: r["n"] for r in stored.groupBy("split").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        state = {s: int(per.get(s, 0)) for s in SPLITS}
        mark("splits", state)
    counts.update(state)

    schema = T.StructType([T.StructField("stage", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES], schema)


def quarantine_job(spark: SparkSession, trips_path: str, out_root: str,
                   cfg: DemandConfig = DEFAULT_CONFIG) -> None:
    """Split raw trips into a table of kept and one of rejected rows, each even when empty.

    ``cleaned`` has exactly the input columns, ``quarantine`` also ``reasons``.
    """
    labelled = with_reasons(read_trips(spark, trips_path, check=True), cfg)
    commit_table(labelled.filter(F.size("reasons") > 0), f"{out_root}/quarantine")
    commit_table(labelled.filter(F.size("reasons") == 0).drop("reasons"), f"{out_root}/cleaned")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with all input columns and their ``reasons``."""
    return read_table(spark, f"{root}/quarantine")


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with exactly the input columns."""
    return read_table(spark, f"{root}/cleaned")


def compact_store_job(spark: SparkSession, store_path: str, out_path: str) -> DataFrame:
    """Rewrite the demand store with one current version per (zone, hour)."""
    commit_table(compact_demand_store(read_table(spark, store_path)), out_path)
    return read_table(spark, out_path)


def upsert_job(spark: SparkSession, trips_path: str, store_path: str,
               run_at: _dt.datetime | str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge hourly demand recomputed from trips into the committed store at ``store_path``.

    The merged store is written as a new version and then made current, so an
    interrupted merge leaves the old store in place.
    """
    fresh = hourly_demand(clean_trips(read_trips(spark, trips_path), cfg))
    merged = upsert_hourly_demand(fresh, read_table(spark, store_path), run_at)
    commit_table(merged, store_path)
    return read_table(spark, store_path)


def hour_bounds(df: DataFrame) -> DataFrame:
    """First and last pickup hour of a table (a quick look at coverage)."""
    return df.agg(F.min(HOUR).alias("first_hour"), F.max(HOUR).alias("last_hour"))
