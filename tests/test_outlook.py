"""Fleet load, unusual days, feature repair, reconciled forecasts and unfinished counts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators import analytics, features, models, outlook, repair, reports, series, splitting
from zonecast.operators.cleaning import clean_trips
from zonecast.operators.demand import hourly_demand
from zonecast.plans import jobs
from zonecast.sources.tables import commit_table, read_table, versions

from tests.trips import hourly_series, ts

DAY = dt.date(2024, 1, 31)


def test_trips_that_meet_are_not_under_way_at_once(spark):
    rows = [("08:50", "09:10"), ("09:10", "09:40"), ("10:00", "11:00"), ("12:00", "12:00"), ("13:00", "19:01"), ("14:59", "15:01")]
    trips = spark.createDataFrame([(ts(f"2024-01-05 {a}:00"), ts(f"2024-01-05 {b}:00")) for a, b in rows] + [
        (ts("2024-01-31 23:30:00"), ts("2024-02-01 00:30:00"))], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    got = {(r.hour_start.day, r.hour_start.hour): (r.peak, r.mean_under_way) for r in analytics.trips_under_way_per_hour(trips).collect()}
    assert got == {(5, 8): (1, pytest.approx(1 / 6)), (5, 9): (1, pytest.approx(2 / 3)), (5, 10): (1, 1), (5, 14): (1, pytest.approx(1 / 60)),
                   (5, 15): (1, pytest.approx(1 / 60)), (31, 23): (1, 0.5)}


def test_discords_match_comparing_all_stretches(spark):
    rng = np.random.default_rng(5)
    zones = {1: rng.integers(0, 4, 120), 2: np.tile(np.arange(24), 5), 3: np.zeros(60, dtype=int), 4: np.arange(47)}
    zones[2][50:53] = 40  # a made-up event
    grid = None
    for zone, x in zones.items():
        own = hourly_series(spark, zone, x)
        grid = own if grid is None else grid.union(own)
    start = dt.datetime(2024, 1, 1)
    got = {r.PULocationID: (r.start_hour, r.n_trips, r.distance, r.neighbour_start) for r in series.demand_discords(grid).collect()}
    expected = {}
    for zone, x in zones.items():
        found = []
        for i in range(len(x) - 23):
            others = [(int(((x[i:i + 24] - x[j:j + 24]) ** 2).sum()), j) for j in range(len(x) - 23) if abs(i - j) >= 24]
            if others:
                found.append((-min(others)[0], i, min(others)[1]))
        if found:
            d, i, j = min(found)
            expected[zone] = (start + dt.timedelta(hours=i), int(x[i:i + 24].sum()), pytest.approx((-d) ** 0.5), start + dt.timedelta(hours=j))
    assert got == expected and 4 not in got


def test_repair_equals_a_rebuild_and_writes_only_what_changes(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/trip_records.parquet"
    trips, day = clean_trips(spark.read.parquet(path)), dt.date(2024, 1, 19)
    build = lambda before: series.clock_hour_lag_features(series.dense_hourly_grid(hourly_demand(trips.filter(repair.landed_before(before)))))
    old, new = build(day).cache(), build(day + dt.timedelta(days=1)).cache()
    commit_table(old, f"{scratch}/features")
    repairs = jobs.repair_features_job(spark, path, f"{scratch}/features", f"{scratch}/repairs", day)
    keys = ["PULocationID", "pickup_hour"]
    assert repairs.count() == new.exceptAll(old).count() > 0
    assert repairs.drop("change").exceptAll(new).count() == 0
    assert {r[0] for r in repairs.join(old, keys, "left_anti").select("change").distinct().collect()} <= {"added"}
    assert repairs.filter("change = 'added'").join(old, keys, "left_semi").count() == 0
    repaired = read_table(spark, f"{scratch}/features")
    assert repaired.exceptAll(new).count() == new.exceptAll(repaired).count() == 0
    written = versions(spark, f"{scratch}/features")
    assert jobs.repair_features_job(spark, path, f"{scratch}/features", f"{scratch}/repairs", day).count() == 0
    assert versions(spark, f"{scratch}/features") == written


def test_nearest_sums_are_the_projection():
    rng = np.random.default_rng(6)
    for _ in range(30):
        n, m = int(rng.integers(1, 12)), int(rng.integers(1, 4))
        group = np.concatenate([np.arange(min(n, m)), rng.integers(0, min(n, m), max(0, n - m))])
        zones, groups, total = rng.normal(2, 3, n), rng.normal(5, 8, min(n, m)), float(rng.normal(10, 20))
        found = outlook.nearest_sums(zones, group, groups, total)
        sums = np.bincount(group, weights=found)
        slope = (found - zones) + (sums - groups)[group] + found.sum() - total
        # Optimal: no slope where a zone is above zero, none downwards where it is zero.
        assert (found >= 0).all() and np.abs(slope[found > 1e-9]).max(initial=0) < 1e-6 and slope.min() > -1e-6


def test_reconciled_levels_add_up_and_lose_no_accuracy(spark, data_root):
    trips = clean_trips(spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet"))
    zones = spark.read.parquet(f"{data_root}/sf0.01/taxi_zones.parquet")
    got = outlook.reconciled_forecasts(models.day_counts(trips, DAY), zones, DAY).toPandas()
    for _, hour in got.groupby("pickup_hour"):
        own, boroughs, city = (hour[hour.level == level] for level in ("zone", "borough", "city"))
        assert own.groupby("borough").forecast.sum().to_numpy() == pytest.approx(boroughs.sort_values("borough").forecast.to_numpy())
        assert boroughs.forecast.sum() == pytest.approx(city.forecast.iloc[0]) and own.forecast.min() >= 0
        assert ((hour.forecast - hour.actual_count) ** 2).sum() <= ((hour.base - hour.actual_count) ** 2).sum() + 1e-6
    assert got.pickup_hour.nunique() == 24
    none = trips.filter("tpep_pickup_datetime >= '2024-01-31'")
    assert outlook.reconciled_forecasts(models.day_counts(none, DAY), zones, DAY).count() == 0


def test_nowcast_is_nearer_to_the_final_counts(spark, data_root):
    trips = clean_trips(spark.read.parquet(f"{data_root}/sf0.1/trip_records.parquet"))
    got = outlook.nowcast(models.day_counts(trips, DAY), trips, DAY).toPandas()
    assert (got.groupby("PULocationID").size() == 48).all() and (got.estimate >= got.landed_count).all()
    missing = got.final_count.sum() - got.landed_count.sum()
    assert missing >= 100 and abs(got.final_count.sum() - got.estimate.sum()) < missing / 2
    error = lambda c: ((got[c] - got.final_count) ** 2).mean()
    assert error("estimate") < error("landed_count")
    known = trips.filter((F.col("tpep_pickup_datetime") < "2024-01-31") & (F.unix_seconds("ingested_at") <= 1706677200))
    again = outlook.nowcast(models.day_counts(known, DAY), known, DAY).toPandas()
    same = got.merge(again, on=["PULocationID", "pickup_hour"])
    assert len(same) == len(got) and same.estimate_x.to_numpy() == pytest.approx(same.estimate_y.to_numpy())


def test_target_summary_of_hourly_demand_and_each_split(spark):
    hourly = hourly_series(spark, 7, range(1, 45))  # 44 hours, 20 feature rows with counts 25 to 44
    labelled = splitting.temporal_split(features.build_features(hourly)).select(F.col("split").alias("part"), "pickup_count")
    parts = hourly.select(F.lit("hourly").alias("part"), "pickup_count").union(labelled)
    got = {r.part: (r.n, r["mean"], r["min"], r.p25, r.p50, r.p75, r["max"]) for r in reports.target_summary(parts, by=("part",)).collect()}
    assert got == {"hourly": (44, 22.5, 1, 11.75, 22.5, 33.25, 44), "train": (14, 31.5, 25, 28.25, 31.5, 34.75, 38),
                   "val": (3, 40, 39, 39.5, 40, 40.5, 41), "test": (3, 43, 42, 42.5, 43, 43.5, 44)}
