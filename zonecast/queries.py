"""Named queries over a folder of input tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
``trip_records.parquet`` (the raw trip feed), ``taxi_zones.parquet`` (the
zone lookup) and ``demand_store.parquet`` (hourly demand kept from earlier
runs), and returns a DataFrame.  Queries that run a storing job write under
a fresh folder of the session's checkpoint directory and return what they
stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import (
    COUNT, DEFAULT_CONFIG, DISTANCE, FARE, FEATURE_COLUMNS, HOUR, PICKUP, SPLITS, ZONE,
)
from zonecast.functions.time import floor_to_hour, wall_clock
from zonecast.operators import analytics, approx, cleaning, features, graph, models
from zonecast.operators import quality, repair, reports, series, splitting, store
from zonecast.operators.demand import hourly_demand as _hourly
from zonecast.operators.ordering import with_row_numbers
from zonecast.plans import jobs
from zonecast.session import work_root
from zonecast.sources.tables import commit_table, read_table
from zonecast.sources.trips import read_trips, trip_schema_report
from zonecast.sources.zones import read_demand_store, read_zones

# Instant used as ``updated_at`` when merging fresh demand into the store; a
# fixed value keeps the merge reproducible (rerunning it changes nothing).
DEFAULT_RUN_AT = _dt.datetime(2024, 2, 21, 0, 0, tzinfo=_dt.timezone.utc)
FORECAST_DAY = _dt.date(2024, 1, 31)
REPAIR_DAY = _dt.date(2024, 2, 2)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, f"{data_dir}/trip_records.parquet")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, f"{data_dir}/taxi_zones.parquet")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_demand_store(spark, f"{data_dir}/demand_store.parquet")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_trips(spark, data_dir))


def _hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly(_cleaned(spark, data_dir))


def _feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(_hourly_rows(spark, data_dir))


def _stored_chain(spark: SparkSession, data_dir: str, name: str) -> str:
    """Run preprocess and feature jobs into a fresh folder; return that folder."""
    root = work_root(spark, name)
    jobs.preprocess_job(spark, f"{data_dir}/trip_records.parquet", f"{root}/hourly_demand")
    jobs.feature_job(spark, f"{root}/hourly_demand", f"{root}/features")
    return root


def _stored_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = _stored_chain(spark, data_dir, name)
    labelled, _summary = jobs.split_job(spark, f"{root}/features", root)
    return labelled


# ---------------------------------------------------------------- cleaning


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the four validity rules, all columns, repeats kept."""
    return _cleaned(spark, data_dir)


def trip_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, type and missing-value counts of the four required trip columns."""
    return trip_schema_report(read_trips(spark, f"{data_dir}/trip_records.parquet", check=False))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips before and after cleaning, and removed."""
    return cleaning.cleaning_audit(_trips(spark, data_dir))


def cleaning_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips failing each rule (overlapping) and failing any rule."""
    return cleaning.cleaning_rule_breakdown(_trips(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store kept and rejected trips in a table each; return the rejected rows' key columns."""
    path = work_root(spark, "quarantine")
    jobs.quarantine_job(spark, f"{data_dir}/trip_records.parquet", path)
    return jobs.read_quarantine(spark, path).select(
        PICKUP, ZONE, FARE, DISTANCE, "ingested_at", "reasons")


def dedup_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with first landing time and number of copies."""
    return quality.dedup_trip_records(_trips(spark, data_dir))


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and pickup range of the raw feed."""
    return reports.trip_profile(_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw trips in a fixed order."""
    return reports.preview_trips(_trips(spark, data_dir))


# ----------------------------------------------------------- hourly demand


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips counted and averaged per (zone, clock hour)."""
    return _hourly_rows(spark, data_dir)


def preprocess_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessing job: store hourly demand and return the stored rows."""
    path = f"{work_root(spark, 'preprocess')}/hourly_demand"
    return jobs.preprocess_job(spark, f"{data_dir}/trip_records.parquet", path)


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, zones and hours of hourly demand."""
    return reports.hourly_coverage(_hourly_rows(spark, data_dir))


def target_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of pickup_count over hourly demand."""
    return reports.target_summary(_hourly_rows(spark, data_dir))


def hourly_demand_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand with positions in (zone, hour) order."""
    return reports.hourly_demand_sorted(_hourly_rows(spark, data_dir))


# ---------------------------------------------------------------- features


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of each hourly row."""
    cal = features.add_calendar_features(_hourly_rows(spark, data_dir))
    return cal.select(ZONE, HOUR, "hour", "day_of_week", "is_weekend", "day_of_month")


def series_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lags and trailing means of each zone's series."""
    w = features.add_series_window_features(_hourly_rows(spark, data_dir))
    return w.select(ZONE, HOUR, COUNT, "lag_1h", "lag_2h", "lag_24h",
                    "rolling_3h_mean", "rolling_24h_mean")


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted zone means over the zone's hourly rows."""
    return features.zone_stats(_hourly_rows(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job over stored hourly demand; returns the stored feature table."""
    root = _stored_chain(spark, data_dir, "features")
    return read_table(spark, f"{root}/features")


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering, dropped by and kept after feature building."""
    return reports.feature_audit(features.all_feature_columns(_hourly_rows(spark, data_dir)))


def target_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of pickup_count over the feature table."""
    return reports.target_summary(_feature_rows(spark, data_dir))


def features_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with positions in (hour, zone) order."""
    return reports.features_by_hour(_feature_rows(spark, data_dir))


# ------------------------------------------------------------------ splits


def split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two hour cutoffs of the chronological split."""
    return splitting.split_cutoffs(_feature_rows(spark, data_dir))


def temporal_split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split job: store train, val and test; return the stored rows labelled."""
    return _stored_splits(spark, data_dir, "splits")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, rows and hour bounds with the cutoffs as inner bounds."""
    feats = _feature_rows(spark, data_dir)
    cutoffs = splitting.split_cutoffs(feats)
    return splitting.split_summary(splitting.label_splits(feats, cutoffs), cutoffs)


def demand_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole chain to stored train / val / test, resumable; rows per stage."""
    return jobs.refresh_job(spark, f"{data_dir}/trip_records.parquet",
                            work_root(spark, "refresh"))


# ----------------------------------------------------------------- store


def compact_demand_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand store rewritten with its current version per key."""
    out = f"{work_root(spark, 'compact')}/demand_store"
    return jobs.compact_store_job(spark, f"{data_dir}/demand_store.parquet", out)


def upsert_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh hourly demand merged into a committed copy of the demand store."""
    path = f"{work_root(spark, 'upsert')}/demand_store"
    commit_table(_store(spark, data_dir), path)
    return jobs.upsert_job(spark, f"{data_dir}/trip_records.parquet", path, DEFAULT_RUN_AT)


def reconcile_demand_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours in the store's January hours whose counts disagree with the feed."""
    start, end = "2024-01-01 00:00:00", "2024-01-04 00:00:00"
    trips = _cleaned(spark, data_dir).filter(
        (F.col(PICKUP) >= wall_clock(start)) & (F.col(PICKUP) < wall_clock(end)))
    return store.reconcile_demand_store(_store(spark, data_dir), _hourly(trips), start, end)


def store_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored forecast, the demand a week earlier as the store knew it when the forecast was issued."""
    forecasts = spark.read.parquet(f"{data_dir}/demand_forecasts.parquet")
    asked = forecasts.select(ZONE, F.timestamp_add("DAY", F.lit(-7), F.col(HOUR)).alias(HOUR), "issued_at")
    return store.store_as_known_at(asked, _store(spark, data_dir), "issued_at")


# -------------------------------------------------------------- analytics


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cleaned trips per normalised borough."""
    return analytics.borough_hourly_demand(_cleaned(spark, data_dir), _zones(spark, data_dir))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips at zone, borough and city level."""
    return analytics.demand_rollup(_cleaned(spark, data_dir), _zones(spark, data_dir))


def od_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and means per (pickup zone, drop-off zone)."""
    return analytics.od_flow_matrix(_cleaned(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones with their names."""
    return analytics.top_pickup_zones(_cleaned(spark, data_dir), _zones(spark, data_dir))


def net_flow_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups minus drop-offs per (zone, hour)."""
    return analytics.net_flow_by_zone_hour(_cleaned(spark, data_dir))


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median trip minutes per pickup zone."""
    return analytics.trip_duration_stats(_cleaned(spark, data_dir))


def trips_under_way_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once, and on average, in each hour."""
    return analytics.trips_under_way_per_hour(_cleaned(spark, data_dir))


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per (pickup zone, payment type)."""
    return analytics.payment_mix_by_zone(_cleaned(spark, data_dir))


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip share of fare on card trips by hour of day."""
    return analytics.tip_rate_by_hour(_cleaned(spark, data_dir))


def airport_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of trips picked up at an airport or port zone."""
    return analytics.airport_trip_share(_cleaned(spark, data_dir), _zones(spark, data_dir))


def revenue_by_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, tips and totals per (pickup zone, date)."""
    return analytics.revenue_by_zone_day(_cleaned(spark, data_dir))


def vendor_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips per technology vendor."""
    return analytics.vendor_hourly_demand(_cleaned(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with impossible timing."""
    return quality.trip_speed_outliers(_cleaned(spark, data_dir))


def data_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing delay distribution per pickup date."""
    return quality.data_freshness_report(_cleaned(spark, data_dir))


def late_arrival_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each zone's trips landing after their hour closed."""
    return quality.late_arrival_share_by_zone(_cleaned(spark, data_dir))


# ------------------------------------------------------------ estimates


def approx_zone_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of hourly demand per zone."""
    return approx.approx_zone_demand_quantiles(_hourly_rows(spark, data_dir))


def approx_active_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup zones per clock hour."""
    return approx.approx_active_zones_per_hour(_cleaned(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile fare per pickup zone."""
    return approx.approx_fare_quantiles(_cleaned(spark, data_dir))


def demand_sketch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each zone's days, and sum up the stored days per zone."""
    path = f"{work_root(spark, 'sketches')}/daily"
    commit_table(approx.daily_trip_sketches(_cleaned(spark, data_dir)), path)
    return approx.merge_trip_sketches(read_table(spark, path), ZONE)


def approx_heavy_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs carrying at least 0.1% of cleaned trips."""
    return approx.heavy_od_pairs(_cleaned(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trips of the raw feed."""
    return approx.approx_distinct_trips(_trips(spark, data_dir))


# ------------------------------------------------------- series and models


def dense_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled hourly demand over every hour of the study window."""
    return series.dense_hourly_grid(_hourly_rows(spark, data_dir))


def clock_hour_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-hour lags and trailing means on the zero-filled grid."""
    return series.clock_hour_lag_features(series.dense_hourly_grid(_hourly_rows(spark, data_dir)))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-hour lags and trailing means as they were known when each hour began; stored."""
    path = f"{work_root(spark, 'point-in-time')}/features"
    commit_table(series.point_in_time_features(_cleaned(spark, data_dir)), path)
    return read_table(spark, path)


def continue_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's feature table with stored demand of earlier months as history; stored."""
    path = f"{work_root(spark, 'continued-features')}/features"
    jobs.continue_features_job(spark, f"{data_dir}/trip_records.parquet", f"{data_dir}/demand_store.parquet", path)
    return read_table(spark, path)


def expanding_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's mean demand over its earlier rows."""
    return series.expanding_zone_means(_hourly_rows(spark, data_dir))


def zone_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, missing hours and gap runs per zone."""
    return series.zone_coverage_gaps(_hourly_rows(spark, data_dir))


def lag_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive rows more than an hour apart, per zone."""
    return series.lag_gap_audit(_hourly_rows(spark, data_dir))


def short_series_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones too short to yield a feature row."""
    return series.short_series_zones(_hourly_rows(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per (zone, weekday, hour of day)."""
    return series.weekday_hour_profile(_hourly_rows(spark, data_dir))


def peak_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's busiest hour."""
    return series.peak_hour_per_zone(_hourly_rows(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours far from their trailing 24-row history."""
    return series.demand_anomalies(_hourly_rows(spark, data_dir))


def demand_discords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's most unusual day-long stretch of demand."""
    return series.demand_discords(series.dense_hourly_grid(_hourly_rows(spark, data_dir)))


def late_trip_feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clock-hour features as of a day, repair them for the trips that landed on it, return the repaired rows."""
    root = work_root(spark, "feature-repair")
    before = _cleaned(spark, data_dir).filter(repair.landed_before(REPAIR_DAY))
    commit_table(series.clock_hour_lag_features(series.dense_hourly_grid(_hourly(before))), f"{root}/features")
    return jobs.repair_features_job(
        spark, f"{data_dir}/trip_records.parquet", f"{root}/features", f"{root}/repairs", REPAIR_DAY)


def exponential_smoothing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed demand level and one-step forecast per zone."""
    return series.exponential_smoothing_level(_hourly_rows(spark, data_dir))


def leak_free_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone means fitted on the training split only."""
    feats = _feature_rows(spark, data_dir)
    return models.leak_free_zone_stats(splitting.temporal_split(feats))


def naive_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of naive forecasts on each split."""
    return models.naive_baseline_eval(splitting.temporal_split(_feature_rows(spark, data_dir)))


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fold label per feature row; return the folds' rows and hour bounds."""
    path = f"{work_root(spark, 'folds')}/fold_labels"
    commit_table(models.fold_labels(_feature_rows(spark, data_dir)), path)
    return models.rolling_origin_folds(read_table(spark, path))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a linear demand model fold by fold; store its predictions and return each fold's errors."""
    root = work_root(spark, "walk-forward")
    commit_table(models.fold_labels(_feature_rows(spark, data_dir)), f"{root}/fold_labels")
    commit_table(models.walk_forward_predictions(read_table(spark, f"{root}/fold_labels")), f"{root}/predictions")
    return models.walk_forward_errors(read_table(spark, f"{root}/predictions"))


def day_ahead_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every hour of a day from the trips known at its midnight; model and forecasts stored."""
    path = work_root(spark, "day-ahead")
    return jobs.day_ahead_job(spark, f"{data_dir}/trip_records.parquet", path, FORECAST_DAY)


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for a day's hours by zone, borough and city that add up; stored."""
    return jobs.reconciled_forecast_job(spark, f"{data_dir}/trip_records.parquet", f"{data_dir}/taxi_zones.parquet",
                                        work_root(spark, "reconciled"), FORECAST_DAY)


def nowcast_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the final hourly counts of the last two days, late trips included; stored."""
    return jobs.nowcast_job(spark, f"{data_dir}/trip_records.parquet", work_root(spark, "nowcast"), FORECAST_DAY)


def demand_ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients fitted on the training split."""
    labelled = splitting.temporal_split(_feature_rows(spark, data_dir))
    return models.ridge_coefficients(labelled.filter(F.col("split") == "train"))


def zone_demand_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge forecasts of the test rows with per-zone 90% bands calibrated on val."""
    return models.forecast_intervals(_stored_splits(spark, data_dir, "intervals"))


def demand_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree demand model: train, tune on val, MAE per split; model saved."""
    labelled = _stored_splits(spark, data_dir, "gbt")
    model, _params = models.fit_gbt(labelled)
    if model is not None:
        model.write().save(f"{work_root(spark, 'gbt-model')}/model")
    return models.gbt_split_errors(labelled, model)


def demand_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the test rows from a saved boosted-tree model; stored."""
    from pyspark.ml.regression import GBTRegressionModel

    labelled = _stored_splits(spark, data_dir, "scoring")
    model, _params = models.fit_gbt(labelled)
    root = work_root(spark, "scoring")
    if model is not None:
        model.write().save(f"{root}/model")
        model = GBTRegressionModel.load(f"{root}/model")
    test = labelled.filter(F.col("split") == "test")
    commit_table(models.score_features(test, model), f"{root}/forecasts")
    return read_table(spark, f"{root}/forecasts")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of zones with similar weekly demand shape."""
    return models.zone_profile_clusters(preprocess_hourly_demand(spark, data_dir))


def od_zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of zones in the trip network."""
    return graph.pagerank(graph.trip_edges(_cleaned(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones that exchange more trips with each other than their totals explain."""
    return graph.communities(graph.trip_edges(_cleaned(spark, data_dir)))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train vs test distribution shift per model feature."""
    return models.feature_drift_report(splitting.temporal_split(_feature_rows(spark, data_dir)))


# --------------------------------------- single steps of the demand chain


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the raw trips."""
    return _trips(spark, data_dir)


def scan_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand read back from the table the preprocessing job stored."""
    return preprocess_hourly_demand(spark, data_dir)


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features read back from the table the feature job stored."""
    return build_feature_table(spark, data_dir)


def sink_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand written as a committed table (replacing any earlier one), read back."""
    return preprocess_hourly_demand(spark, data_dir)


def sink_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as a committed table, read back."""
    return build_feature_table(spark, data_dir)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw trips in (pickup time, zone, fare, distance) order."""
    return preview_trips(spark, data_dir)


def sink_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test read back from their stored tables, labelled."""
    return temporal_split_datasets(spark, data_dir)


def filter_zone_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose pickup zone is in the valid range."""
    return _trips(spark, data_dir).filter(cleaning.rule_checks()["zone"])


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a non-negative, non-NaN fare."""
    return _trips(spark, data_dir).filter(cleaning.rule_checks()["fare"])


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a distance of at most 100 miles (not NaN)."""
    return _trips(spark, data_dir).filter(cleaning.rule_checks()["distance"])


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips picked up inside the study month, wall clock."""
    return _trips(spark, data_dir).filter(cleaning.rule_checks()["time"])


def hour_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips' pickup time and its clock hour."""
    return _cleaned(spark, data_dir).select(ZONE, PICKUP, floor_to_hour(PICKUP).alias(HOUR))


def _calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _hourly_rows(spark, data_dir).select(ZONE, HOUR, features.calendar_columns()[name].alias(name))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day (0-23) of each hourly row, from the wall clock."""
    return _calendar_field(spark, data_dir, "hour")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each hourly row, Monday 0 to Sunday 6."""
    return _calendar_field(spark, data_dir, "day_of_week")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for hourly rows on Saturday or Sunday, else 0."""
    return _calendar_field(spark, data_dir, "is_weekend")


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month (1-31) of each hourly row."""
    return _calendar_field(spark, data_dir, "day_of_month")


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand with the four calendar columns appended."""
    return features.add_calendar_features(_hourly_rows(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand with lag_1h, lag_2h and lag_24h."""
    w = features.add_series_window_features(_hourly_rows(spark, data_dir))
    return w.drop("rolling_3h_mean", "rolling_24h_mean")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand with rolling_3h_mean and rolling_24h_mean."""
    w = features.add_series_window_features(_hourly_rows(spark, data_dir))
    return w.drop("lag_1h", "lag_2h", "lag_24h")


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand left-joined to its zone statistics."""
    return features.add_zone_stats(_hourly_rows(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows left after dropping rows with any missing value."""
    return _feature_rows(spark, data_dir)


def feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, windows, zone statistics and the warm-up drop, lazily chained."""
    return _hourly_rows(spark, data_dir).transform(features.build_features)


def preprocess_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean, aggregate and store hourly demand."""
    return preprocess_hourly_demand(spark, data_dir)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows labelled train / val / test (not stored)."""
    return splitting.temporal_split(_feature_rows(spark, data_dir))


def _split_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labelled = splitting.temporal_split(_feature_rows(spark, data_dir))
    return labelled.filter(F.col("split") == name).select(*FEATURE_COLUMNS)


def split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows before the first cutoff."""
    return _split_rows(spark, data_dir, "train")


def split_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows from the first cutoff up to the second."""
    return _split_rows(spark, data_dir, "val")


def split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows from the second cutoff on."""
    return _split_rows(spark, data_dir, "test")


def distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature hours with their 0-based ascending position."""
    return models.hour_positions(_feature_rows(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of pickup_count over hourly demand and over each split of the features."""
    path = f"{work_root(spark, 'target-summary')}/hourly_demand"
    commit_table(_hourly_rows(spark, data_dir), path)
    hourly = read_table(spark, path)
    labelled = splitting.temporal_split(features.build_features(hourly)).select(F.col("split").alias("part"), COUNT)
    return reports.target_summary(hourly.select(F.lit("hourly").alias("part"), COUNT).union(labelled), by=("part",))


def sort_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand ordered by zone, then hour, with positions."""
    return reports.hourly_demand_sorted(_hourly_rows(spark, data_dir))


def sort_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows ordered by hour, then zone, with positions."""
    return reports.features_by_hour(_feature_rows(spark, data_dir))


def sorted_with_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """Any DataFrame with 1-based positions in the given column order."""
    return with_row_numbers(df, order)

