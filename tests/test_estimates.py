"""Sketch-based estimates against brute-force answers over the same rows."""

import math

import zonecast.queries as Q
from zonecast.operators import approx


def _values_by_key(rows):
    out = {}
    for k, v in rows:
        out.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, got, q, n):
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not a value of the group"
    return min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_zone_demand_quantiles_are_actual_values_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    brute = _values_by_key(
        [(r.PULocationID, r.pickup_count) for r in Q.hourly_demand(spark, d).collect()])
    for r in Q.approx_zone_demand_quantiles(spark, d).collect():
        vals = brute[r.PULocationID]
        assert r.n_hours == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q, len(vals))


def test_fare_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    brute = _values_by_key([(r.PULocationID, r.fare_amount)
                            for r in Q.clean_trips(spark, d).select("PULocationID", "fare_amount").collect()])
    for r in Q.approx_fare_quantiles(spark, d).collect():
        vals = brute[r.PULocationID]
        assert r.n_trips == len(vals)
        assert _rank_ok(vals, r.fare_p50, 0.5, len(vals))
        assert _rank_ok(vals, r.fare_p95, 0.95, len(vals))


def test_active_zones_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    truth = {}
    for r in Q.hour_floor(spark, d).collect():
        truth.setdefault(r.pickup_hour, set()).add(r.PULocationID)
    rows = Q.approx_active_zones_per_hour(spark, d).collect()
    assert len(rows) == len(truth)
    good = 0
    for r in rows:
        n = len(truth[r.pickup_hour])
        assert 1 <= r.approx_zones <= r.n_trips
        good += abs(r.approx_zones - n) <= 0.05 * n
    assert good >= 0.95 * len(rows)


def test_heavy_pairs_guarantees(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.PULocationID, r.DOLocationID): r.n_trips for r in Q.od_flow_matrix(spark, d).collect()}
    n = sum(exact.values())
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in Q.approx_heavy_od_pairs(spark, d).collect()}
    for pair, c in exact.items():
        if c >= 0.001 * n:
            assert pair in got
        if c < 0.0005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0005 * n


def test_distinct_trips_within_two_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = Q.dedup_trip_records(spark, d).count()
    r = Q.approx_distinct_trips(spark, d).first()
    assert r.n_rows == spark.read.parquet(f"{d}/trip_records.parquet").count()
    assert abs(r.approx_distinct - exact) <= 0.02 * exact


def test_distinct_trips_small_and_odd_rows(spark):
    from zonecast.operators import approx

    # Repeats, NULLs in different places, NaN and -0.0: five distinct trips.
    rows = [(1, 5.0, 0.0), (1, 5.0, -0.0), (1, None, 1.0), (None, 5.0, 1.0),
            (2, float("nan"), 1.0), (2, float("nan"), 1.0), (3, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "VendorID int, trip_distance double, fare_amount double")
    r = approx.approx_distinct_trips(df).first()
    assert (r.n_rows, r.approx_distinct) == (7, 5)
    empty = approx.approx_distinct_trips(df.limit(0)).first()
    assert (empty.n_rows, empty.approx_distinct) == (0, 0)


def test_merged_days_match_all_trips(spark, data_root):
    d = f"{data_root}/sf0.01"
    trips = Q.clean_trips(spark, d)
    fares = _values_by_key([(r.PULocationID, r.fare_amount) for r in trips.select("PULocationID", "fare_amount").collect()])
    distinct = {r[0]: r[1] for r in trips.drop("ingested_at").distinct().groupBy("PULocationID").count().collect()}
    got = Q.demand_sketch_store(spark, d).collect()
    assert {r.PULocationID for r in got} == fares.keys()
    for r in got:
        values = fares[r.PULocationID]
        n = len(values)
        assert r.n_trips == n and 1 <= r.n_days <= 31
        assert abs(r.distinct_trips - distinct[r.PULocationID]) <= max(1, 0.07 * n)
        for q, fare in ((0.5, r.fare_p50), (0.95, r.fare_p95)):
            below, upto = sum(v < fare for v in values), sum(v <= fare for v in values)
            assert fare in values and below - 0.015 * n - 1 <= q * n <= upto + 0.015 * n + 1


def test_sketches_of_no_trips(spark, data_root):
    none = approx.daily_trip_sketches(Q.clean_trips(spark, f"{data_root}/sf0.001").limit(0))
    assert approx.merge_trip_sketches(none, "PULocationID").count() == 0
