"""Laws of the feed-quality and store operators on the given tables."""

from pyspark.sql import functions as F

import zonecast.queries as Q
from zonecast.config import TRIP_IDENTITY_COLUMNS
from zonecast.operators.store import upsert_hourly_demand


def test_dedup_laws(spark, data_root):
    d = f"{data_root}/odd"
    trips = spark.read.parquet(f"{d}/trip_records.parquet")
    dedup = Q.dedup_trip_records(spark, d)
    assert dedup.agg(F.sum("n_copies")).first()[0] == trips.count()
    assert dedup.count() == dedup.select(*TRIP_IDENTITY_COLUMNS).distinct().count()


def test_upsert_is_idempotent_and_keeps_every_key(spark, data_root):
    d = f"{data_root}/sf0.01"
    fresh = Q.hourly_demand(spark, d)
    store = spark.read.parquet(f"{d}/demand_store.parquet")
    once = upsert_hourly_demand(fresh, store, "2024-02-21 00:00:00")
    twice = upsert_hourly_demand(fresh, once, "2024-02-21 00:00:00")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = store.select("PULocationID", "pickup_hour").union(
        fresh.select("PULocationID", "pickup_hour")).distinct().count()
    assert once.count() == keys


def test_speed_outliers_reasons(spark, data_root):
    rows = Q.trip_speed_outliers(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        if r.reason == "no_duration":
            assert r.speed_mph is None and (r.duration_s is None or r.duration_s <= 0)
        else:
            assert r.reason == "too_fast" and r.speed_mph > 80


def test_rollup_levels_add_up(spark, data_root):
    d = f"{data_root}/sf0.01"
    roll = Q.demand_rollup(spark, d)
    totals = {r.level: r.n for r in roll.groupBy("level").agg(F.sum("n_trips").alias("n")).collect()}
    n = Q.clean_trips(spark, d).count()
    assert totals == {"zone": n, "borough": n, "city": n}


def test_net_flow_sums(spark, data_root):
    d = f"{data_root}/sf0.01"
    flow = Q.net_flow_by_zone_hour(spark, d).agg(F.sum("pickups"), F.sum("net")).first()
    assert flow[0] == Q.clean_trips(spark, d).count()
