"""Backtests and day-ahead forecasts: refits against NumPy, and what forecasts may not know."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import zonecast.queries as Q
from zonecast.operators import features, models, series
from zonecast.operators.cleaning import clean_trips

from tests.trips import hourly_series

DAY = dt.date(2024, 1, 31)


def test_backtest_refits_on_earlier_hours_only(spark):
    counts = np.random.default_rng(3).poisson(6, 150)
    rows = features.build_features(hourly_series(spark, 7, counts))
    got = {r.fold: r for r in models.walk_forward_errors(
        models.walk_forward_predictions(models.fold_labels(rows))).collect()}
    pdf = rows.orderBy("pickup_hour").toPandas()
    x = np.column_stack([pdf[list(models.WALK_FORWARD_PREDICTORS)].to_numpy(dtype=float), np.ones(len(pdf))])
    y, width = pdf["pickup_count"].to_numpy(dtype=float), len(pdf) // 6
    for fold in range(1, 6):
        fit, check = slice(0, fold * width), slice(fold * width, (fold + 1) * width)
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        error = y[check] - x[check] @ np.linalg.solve(x[fit].T @ x[fit] + penalty, x[fit].T @ y[fit])
        r = got[fold]
        assert (r.n_fit, r.n_check) == (fold * width, width)
        assert r.mae == pytest.approx(np.abs(error).mean()) and r.rmse == pytest.approx(np.sqrt((error**2).mean()))


def test_backtest_of_a_short_series_is_empty(spark):
    rows = features.build_features(hourly_series(spark, 7, [1] * 29))
    assert models.walk_forward_predictions(models.fold_labels(rows)).count() == 0


def _forecast(trips):
    counts = models.day_counts(clean_trips(trips), DAY)
    return models.day_ahead_forecast(models.fit_day_profile(counts, DAY), counts, DAY)


def test_forecasts_beat_last_week_and_know_no_later_trip(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    forecast = _forecast(trips).cache()
    error = lambda c: forecast.agg(F.avg(F.pow(F.col(c) - F.col("actual_count"), 2))).first()[0]
    assert error("forecast") < error("last_week_count")
    per_zone = forecast.groupBy("PULocationID").agg(F.count_distinct("pickup_hour").alias("n"), F.min("forecast").alias("least"))
    assert per_zone.filter("n <> 24 or least < 0 or isnan(least)").count() == 0
    # Without the trips that landed too late, or were picked up on the day, nothing changes.
    known = trips.filter((F.col("tpep_pickup_datetime") < "2024-01-31") & (F.unix_seconds("ingested_at") <= 1706677200))
    same = forecast.join(_forecast(known).select("PULocationID", "pickup_hour", F.col("forecast").alias("again")),
                         ["PULocationID", "pickup_hour"])
    assert same.filter("abs(forecast - again) < 1e-12").count() == forecast.count()


def test_forecast_without_known_trips_is_empty(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    assert _forecast(trips.filter("tpep_pickup_datetime >= '2024-01-31'")).count() == 0


def test_late_trips_count_once_they_have_landed(spark, data_root):
    one = clean_trips(spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")).limit(1)
    at = lambda text: F.lit(text).cast("timestamp_ntz")
    trip = lambda pickup, landing: one.withColumn("tpep_pickup_datetime", at(pickup)).withColumn(
        "ingested_at", F.timestamp_seconds(F.lit(int(dt.datetime.fromisoformat(landing + "+00:00").timestamp()))))
    trips = trip("2024-01-10 08:10:00", "2024-01-10 14:20:00").union(
        trip("2024-01-10 09:30:00", "2024-01-10 14:40:00")).union(trip("2024-01-10 10:05:00", "2024-01-10 15:10:00"))
    got = [(r.pickup_hour.hour, r.pickup_count, r.lag_1h, r.lag_2h, r.rolling_3h_mean)
           for r in series.point_in_time_features(trips).orderBy("pickup_hour").collect()]
    assert got == [(8, 1, 0, 0, 0), (9, 1, 0, 0, 0), (10, 1, 1, 1, pytest.approx(2 / 3))]


def test_without_history_continued_features_are_the_feature_table(spark, data_root):
    hourly = Q.hourly_demand(spark, f"{data_root}/sf0.001")
    got, plain = features.continue_features(hourly, hourly.limit(0)), features.build_features(hourly)
    assert got.columns == plain.columns and got.count() == plain.count()
    keys = ["PULocationID", "pickup_hour", "lag_24h", "rolling_24h_mean", "hour"]
    assert got.select(keys).exceptAll(plain.select(keys)).count() == 0
