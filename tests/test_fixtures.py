"""Hand-computed cases of the demand rules (small tables built here)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from zonecast.functions.time import floor_to_hour
from zonecast.operators.cleaning import cleaning_audit, cleaning_rule_breakdown, clean_trips
from zonecast.operators.demand import hourly_demand
from zonecast.operators.features import (
    add_calendar_features, add_series_window_features, all_feature_columns, build_features, zone_stats,
)
from zonecast.operators.reports import feature_audit, target_summary
from zonecast.operators.splitting import check_ratios, label_splits, split_cutoffs, split_summary, temporal_split

from tests.trips import HOURLY_SCHEMA, hourly_series, trips_df, ts

NAN = float("nan")

CLEANING_ROWS = [
    (1, ts("2024-01-01 00:00:00"), 0.0, 100.0),            # four inclusive bounds
    (1, ts("2024-01-01 00:59:59"), 20.0, -4.0),            # negative distance; floor
    (1, ts("2024-01-01 01:00:00"), 40.0, 0.0),             # next hour
    (263, ts("2024-01-31 23:59:59.999999"), 10.0, 2.0),    # last zone, last instant
    (263, ts("2024-01-31 23:59:59.999999"), 10.0, 2.0),    # repeat counts
    (0, ts("2024-01-10 12:00:00"), 10.0, 2.0),
    (264, ts("2024-01-10 12:00:00"), 10.0, 2.0),
    (1, ts("2024-01-10 12:00:00"), -0.01, 2.0),
    (1, ts("2024-01-10 12:00:00"), 10.0, 100.01),
    (1, ts("2023-12-31 23:59:59.999999"), 10.0, 2.0),
    (1, ts("2024-02-01 00:00:00"), 10.0, 2.0),
    (1, ts("2024-01-10 12:00:00"), NAN, 2.0),
    (1, ts("2024-01-10 12:00:00"), 10.0, NAN),
    (None, ts("2024-01-10 12:00:00"), 10.0, 2.0),
    (1, None, 10.0, 2.0),
    (1, ts("2024-01-10 12:00:00"), None, 2.0),
    (1, ts("2024-01-10 12:00:00"), 10.0, None),
]


def test_cleaning_keeps_exactly_the_valid_rows(spark):
    trips = trips_df(spark, CLEANING_ROWS)
    kept = sorted(tuple(r) for r in clean_trips(trips).collect())
    assert kept == sorted([tuple(r) for r in CLEANING_ROWS[:5]])
    audit = cleaning_audit(trips).first()
    assert (audit.n_before, audit.n_after, audit.n_removed) == (17, 5, 12)
    rules = {r.rule: r.n_failed for r in cleaning_rule_breakdown(trips).collect()}
    assert rules == {"zone": 3, "fare": 3, "distance": 3, "time": 3, "any": 12}


def test_hourly_demand_and_zone_stats(spark):
    hourly = hourly_demand(clean_trips(trips_df(spark, CLEANING_ROWS)))
    got = sorted(tuple(r) for r in hourly.collect())
    assert got == [
        (1, ts("2024-01-01 00:00:00"), 2, 10.0, 48.0),
        (1, ts("2024-01-01 01:00:00"), 1, 40.0, 0.0),
        (263, ts("2024-01-31 23:00:00"), 2, 10.0, 2.0),
    ]
    z1 = zone_stats(hourly).filter("PULocationID = 1").first()
    assert (z1.zone_avg_fare, z1.zone_avg_distance, z1.zone_avg_demand) == (25.0, 24.0, 1.5)


def test_row_lags_and_trailing_means_ignore_gaps(spark):
    hourly = hourly_series(spark, 7, [2, 4, 6, 8, 10], hours=[0, 1, 5, 6, 9])
    rows = add_series_window_features(hourly).orderBy("pickup_hour").collect()
    assert [r.lag_1h for r in rows] == [None, 2.0, 4.0, 6.0, 8.0]
    assert [r.lag_2h for r in rows] == [None, None, 2.0, 4.0, 6.0]
    assert [r.lag_24h for r in rows] == [None] * 5
    assert [r.rolling_3h_mean for r in rows] == [None, 2.0, 3.0, 4.0, 6.0]
    assert [r.rolling_24h_mean for r in rows] == [None, 2.0, 3.0, 4.0, 5.0]


def test_warm_up_rows_are_dropped_after_zone_stats(spark):
    hourly = (hourly_series(spark, 1, range(1, 25))
              .unionByName(hourly_series(spark, 2, range(1, 26)))
              .unionByName(hourly_series(spark, 3, range(1, 27))))
    feats = build_features(hourly)
    per_zone = {r.PULocationID: r["count"] for r in feats.groupBy("PULocationID").count().collect()}
    assert per_zone == {2: 1, 3: 2}
    row = feats.filter("PULocationID = 2").first()
    assert row.pickup_count == 25
    assert (row.lag_1h, row.lag_2h, row.lag_24h) == (24.0, 23.0, 1.0)
    assert (row.rolling_3h_mean, row.rolling_24h_mean) == (23.0, 12.5)
    assert row.zone_avg_demand == 13.0
    assert len(feats.columns) == 17


def _hours_table(spark, n):
    """A feature table with exactly n distinct hours (one zone, 24 warm-up rows)."""
    return build_features(hourly_series(spark, 5, [1] * (n + 24)))


@pytest.mark.parametrize("n,expected", [
    (0, (0, 0, 0)), (1, (0, 0, 1)), (3, (2, 0, 1)), (10, (7, 1, 2)),
    (20, (14, 3, 3)), (90, (62, 14, 14)), (720, (503, 109, 108)),
])
def test_split_sizes_follow_binary_double_cut_positions(spark, n, expected):
    feats = _hours_table(spark, n)
    assert feats.select("pickup_hour").distinct().count() == n
    labelled = temporal_split(feats)
    got = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert tuple(got.get(s, 0) for s in ("train", "val", "test")) == expected
    cut = split_cutoffs(feats).first()
    assert cut.n_hours == n
    if n == 0:
        assert cut.train_end is None and cut.val_end is None


def test_full_month_cutoffs(spark):
    feats = build_features(hourly_series(spark, 9, [3] * 744))
    cut = split_cutoffs(feats).first()
    assert cut.n_hours == 720
    assert cut.train_end == ts("2024-01-22 23:00:00")
    assert cut.val_end == ts("2024-01-27 12:00:00")


@pytest.mark.parametrize("ratios", [(0.8, 0.2), (-0.1, 0.5), (0.5, -0.1), (0.9, 0.15)])
def test_invalid_ratios_raise(ratios):
    with pytest.raises(ValueError):
        check_ratios(*ratios)


def test_target_summary(spark):
    one = hourly_series(spark, 1, [1, 2, 3, 4])
    r = target_summary(one).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 2.5, 1.0, 4.0)
    assert math.isclose(r.std, 1.290994, rel_tol=1e-6)
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)
    single = target_summary(hourly_series(spark, 1, [5])).first()
    assert single.n == 1 and single.std is None and single.p50 == 5.0
    empty = target_summary(spark.createDataFrame([], HOURLY_SCHEMA)).first()
    assert empty.n == 0 and empty.mean is None and empty.p50 is None and empty.max is None


CALENDAR = [
    ("2024-01-01 00:30:00", "2024-01-01 00:00:00", 0, 0, 0, 1),
    ("2024-01-05 23:59:59", "2024-01-05 23:00:00", 23, 4, 0, 5),
    ("2024-01-06 00:00:00", "2024-01-06 00:00:00", 0, 5, 1, 6),
    ("2024-01-07 12:15:00", "2024-01-07 12:00:00", 12, 6, 1, 7),
    ("2024-03-10 02:30:00", "2024-03-10 02:00:00", 2, 6, 1, 10),  # New York DST gap
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_calendar_fields_ignore_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = trips_df(spark, [(1, ts(p), 1.0, 1.0) for p, *_ in CALENDAR])
        hourly = df.select(floor_to_hour("tpep_pickup_datetime").alias("pickup_hour"),
                           F.col("tpep_pickup_datetime"))
        got = add_calendar_features(hourly).orderBy("tpep_pickup_datetime").collect()
        for row, (_p, hour, h, dow, wk, dom) in zip(got, CALENDAR):
            assert row.pickup_hour == ts(hour)
            assert (row.hour, row.day_of_week, row.is_weekend, row.day_of_month) == (h, dow, wk, dom)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_feature_audit_on_known_rows(spark):
    hourly = hourly_series(spark, 1, range(30)).union(hourly_series(spark, 2, range(10)))
    # 24 warm-up rows of zone 1 and all of zone 2 are dropped.
    assert tuple(feature_audit(all_feature_columns(hourly)).first())[:3] == (40, 6, 34)


def test_cleaning_audit_on_known_rows(spark):
    good = ts("2024-01-05 10:00:00")
    trips = trips_df(spark, [(1, good, 5.0, 1.0), (1, good, 5.0, 1.0), (264, good, 5.0, 1.0), (1, good, -1.0, 1.0),
                             (1, good, 5.0, 101.0), (None, None, None, None)])
    row = cleaning_audit(trips).first().asDict()
    assert sorted(v for v in row.values() if isinstance(v, int)) == [2, 4, 6], row


def test_split_bounds_on_known_hours(spark):
    features = build_features(hourly_series(spark, 1, range(44)))  # 20 hours from 2024-01-02 00:00
    cutoffs = split_cutoffs(features, 0.5, 0.25)
    # The cutoffs themselves are the inner bounds.
    rows = {r.split: [v.day * 100 + v.hour for v in r if hasattr(v, "hour")] for r in split_summary(
        label_splits(features, cutoffs), cutoffs).collect()}
    assert {k: v[:2] for k, v in rows.items()} == {"train": [200, 210], "val": [210, 215], "test": [215, 219]}
