"""Laws that must hold whatever the data: counts, warm-up, causality, split order, invariance."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import zonecast.queries as Q
from zonecast.operators.cleaning import clean_trips
from zonecast.operators.demand import hourly_demand
from zonecast.operators.features import add_series_window_features, build_features
from zonecast.operators.splitting import temporal_split

from tests.trips import HOURLY_SCHEMA, ts


def test_hourly_counts_sum_to_cleaned_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    cleaned = Q.clean_trips(spark, d)
    total = hourly_demand(cleaned).agg(F.sum("pickup_count")).first()[0]
    assert total == cleaned.count()


def test_feature_rows_per_zone(spark, data_root):
    hourly = Q.hourly_demand(spark, f"{data_root}/sf0.01")
    n_hourly = {r.PULocationID: r["count"] for r in hourly.groupBy("PULocationID").count().collect()}
    n_feat = {r.PULocationID: r["count"]
              for r in build_features(hourly).groupBy("PULocationID").count().collect()}
    for zone, n in n_hourly.items():
        assert n_feat.get(zone, 0) == max(0, n - 24)


@settings(max_examples=15, deadline=None)
@given(counts=st.lists(st.integers(1, 50), min_size=3, max_size=40),
       gaps=st.lists(st.integers(1, 5), min_size=40, max_size=40),
       pos=st.integers(0, 39), bump=st.integers(1, 9))
def test_changing_a_count_never_changes_earlier_features(spark, counts, gaps, pos, bump):
    pos = pos % len(counts)
    hours, h = [], 0
    for g in gaps[:len(counts)]:
        hours.append(h)
        h += g
    base = dt.datetime(2024, 1, 1)

    def frame(cs):
        rows = [(3, base + dt.timedelta(hours=x), c, 1.0, 1.0) for x, c in zip(hours, cs)]
        return add_series_window_features(spark.createDataFrame(rows, HOURLY_SCHEMA))

    changed = list(counts)
    changed[pos] += bump
    cols = ["lag_1h", "lag_2h", "lag_24h", "rolling_3h_mean", "rolling_24h_mean"]
    a = frame(counts).orderBy("pickup_hour").select(*cols).collect()
    b = frame(changed).orderBy("pickup_hour").select(*cols).collect()
    assert a[:pos + 1] == b[:pos + 1]


def test_splits_are_disjoint_complete_and_ordered(spark, data_root):
    feats = build_features(Q.hourly_demand(spark, f"{data_root}/sf0.01"))
    labelled = temporal_split(feats)
    assert labelled.count() == feats.count()
    bounds = {r.split: (r.lo, r.hi) for r in labelled.groupBy("split").agg(
        F.min("pickup_hour").alias("lo"), F.max("pickup_hour").alias("hi")).collect()}
    assert bounds["train"][1] < bounds["val"][0] <= bounds["val"][1] < bounds["test"][0]
    per_hour = labelled.groupBy("pickup_hour").agg(F.count_distinct("split").alias("k"))
    assert per_hour.filter("k > 1").count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_results_do_not_depend_on_partitioning_or_time_zone(spark, data_root, zone):
    trips = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    reference = sorted(tuple(r) for r in build_features(hourly_demand(clean_trips(trips))).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shuffled = trips.repartition(13).orderBy(F.rand(5))
        got = sorted(tuple(r) for r in build_features(hourly_demand(clean_trips(shuffled))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(got) == len(reference)
    for x, y in zip(got, reference):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert abs(u - v) <= 1e-9 * max(1.0, abs(v))


def test_sorted_outputs_have_total_order(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = Q.hourly_demand_sorted(spark, d).orderBy("row_num").collect()
    assert [r.row_num for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.PULocationID, r.pickup_hour) for r in rows]
    assert keys == sorted(keys)
    rows = Q.features_by_hour(spark, d).orderBy("row_num").collect()
    assert [r.row_num for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.pickup_hour, r.PULocationID) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_stored_positions_lose_no_row(spark, data_root, scratch, coalesce):
    d = f"{data_root}/sf0.1"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        for name, rows in (("hourly", Q.hourly_demand_sorted(spark, d)), ("features", Q.features_by_hour(spark, d))):
            rows.write.parquet(f"{scratch}/{name}")
        expected = {"hourly": Q.hourly_demand(spark, d).count(), "features": Q.build_feature_table(spark, d).count()}
        for name, order in (("hourly", ["PULocationID", "pickup_hour"]), ("features", ["pickup_hour", "PULocationID"])):
            got = spark.read.parquet(f"{scratch}/{name}").toPandas().sort_values(order)
            assert got["row_num"].tolist() == list(range(1, expected[name] + 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
