"""Models and iterative operators against direct computations on small inputs."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import zonecast.queries as Q
from zonecast.config import PREDICTOR_COLUMNS
from zonecast.operators.graph import pagerank
from zonecast.operators.models import fold_labels, forecast_intervals, ridge_coefficients, rolling_origin_folds
from zonecast.operators.series import exponential_smoothing_level, dense_hourly_grid, clock_hour_lag_features
from zonecast.operators.splitting import temporal_split
from zonecast.operators.features import build_features

from tests.trips import HOURLY_SCHEMA, hourly_series


def test_ridge_matches_closed_form(spark, data_root):
    labelled = temporal_split(build_features(Q.hourly_demand(spark, f"{data_root}/sf0.001")))
    train = labelled.filter("split = 'train'")
    pdf = train.select(*PREDICTOR_COLUMNS, "pickup_count").toPandas()
    x = np.column_stack([pdf[list(PREDICTOR_COLUMNS)].to_numpy(float), np.ones(len(pdf))])
    y = pdf["pickup_count"].to_numpy(float)
    pen = np.eye(x.shape[1])
    pen[-1, -1] = 0
    w = np.linalg.solve(x.T @ x + pen, x.T @ y)
    got = {r.term: r.coefficient for r in ridge_coefficients(train).collect()}
    for term, v in zip(list(PREDICTOR_COLUMNS) + ["intercept"], w):
        assert math.isclose(got[term], v, rel_tol=1e-6, abs_tol=1e-8)
    # The fit is a minimiser: nudging any coefficient raises the objective.
    def objective(c):
        r = y - x @ c
        return r @ r + c[:-1] @ c[:-1]
    base = objective(w)
    for i in range(len(w)):
        for eps in (1e-3, -1e-3):
            c = w.copy()
            c[i] += eps
            assert objective(c) >= base
    empty = ridge_coefficients(train.filter("false"))
    assert empty.count() == 0


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(
        [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (3, 1, 1.0)],
        "src int, dst int, w double")  # node 4 has no out-edges
    got = {r.zone: r.rank for r in pagerank(edges).collect()}
    nodes = [1, 2, 3, 4]
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (3, 1, 1.0)]:
        m[nodes.index(s), nodes.index(d)] += w
    r = np.full(n, 1 / n)
    for _ in range(1000):
        out = m.sum(axis=1)
        flow = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i] == 0:
                dangling += r[i]
            else:
                flow += r[i] * m[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for i, z in enumerate(nodes):
        assert math.isclose(got[z], r[i], rel_tol=1e-8)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_exponential_smoothing_recurrence(spark):
    counts = [5, 1, 7, 3, 3, 9]
    hourly = hourly_series(spark, 2, counts, hours=[0, 1, 4, 5, 9, 10]).unionByName(
        hourly_series(spark, 3, [2]))
    rows = exponential_smoothing_level(hourly).filter("PULocationID = 2").orderBy("pickup_hour").collect()
    level = None
    for c, r in zip(counts, rows):
        forecast = level
        level = c if level is None else 0.3 * c + 0.7 * level
        assert math.isclose(r.level, level, rel_tol=1e-12)
        assert (r.forecast is None) == (forecast is None)
        if forecast is not None:
            assert math.isclose(r.forecast, forecast, rel_tol=1e-12)
    single = exponential_smoothing_level(hourly).filter("PULocationID = 3").collect()
    assert single[0].level == 2.0 and single[0].forecast is None


def test_rolling_origin_folds_on_known_hours(spark):
    feats = build_features(hourly_series(spark, 1, [1] * (24 + 12)))  # 12 distinct hours
    rows = {(r.fold, r.role): r for r in rolling_origin_folds(fold_labels(feats)).collect()}
    assert len(rows) == 10
    b = 12 // 6
    for i in range(1, 6):
        assert rows[(i, "fit")].n_rows == i * b
        assert rows[(i, "check")].n_rows == b


def test_clock_hour_lags_on_dense_grid(spark):
    hourly = hourly_series(spark, 8, [4, 6], hours=[1, 3])
    grid = dense_hourly_grid(hourly)
    assert grid.count() == 744
    rows = clock_hour_lag_features(grid).orderBy("pickup_hour").limit(5).collect()
    assert [r.pickup_count for r in rows] == [0, 4, 0, 6, 0]
    assert [r.lag_1h for r in rows] == [None, 0.0, 4.0, 0.0, 6.0]
    assert [r.lag_2h for r in rows] == [None, None, 0.0, 4.0, 0.0]
    assert rows[0].rolling_3h_mean is None
    assert rows[4].rolling_3h_mean == pytest.approx((4 + 0 + 6) / 3)
    assert rows[2].rolling_24h_mean == pytest.approx(2.0)


def test_gbt_beats_previous_row_on_test(spark, data_root):
    res = {r.split: r for r in Q.demand_gbt_regressor(spark, f"{data_root}/sf0.01").collect()}
    assert set(res) == {"train", "val", "test"}
    assert res["test"].mae < res["test"].mae_lag_1h


def test_forecast_intervals_match_direct_computation(spark, data_root):
    labelled = temporal_split(build_features(Q.hourly_demand(spark, f"{data_root}/sf0.001")))
    got = forecast_intervals(labelled).toPandas()
    pdf = labelled.toPandas()
    cols = list(PREDICTOR_COLUMNS)
    train = pdf[pdf.split == "train"]
    x = np.column_stack([train[cols].to_numpy(float), np.ones(len(train))])
    pen = np.eye(x.shape[1])
    pen[-1, -1] = 0
    w = np.linalg.solve(x.T @ x + pen, x.T @ train.pickup_count.to_numpy(float))

    def predict(df):
        return df[cols].to_numpy(float) @ w[:-1] + w[-1]

    val = pdf[pdf.split == "val"].assign(resid=lambda d: d.pickup_count - predict(d))
    q = val.groupby("PULocationID").resid.agg(
        lo=lambda r: np.percentile(r, 5), hi=lambda r: np.percentile(r, 95), n="size")
    test = pdf[pdf.split == "test"].assign(forecast=lambda d: predict(d))
    assert len(got) == len(test)
    merged = got.merge(test[["PULocationID", "pickup_hour", "forecast"]],
                       on=["PULocationID", "pickup_hour"], suffixes=("", "_np"))
    assert len(merged) == len(test)
    assert np.allclose(merged.forecast, merged.forecast_np, rtol=1e-6, atol=1e-6)
    for r in merged.itertuples():
        if r.PULocationID in q.index:
            band = q.loc[r.PULocationID]
            assert math.isclose(r.lower, r.forecast_np + band.lo, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.upper, r.forecast_np + band.hi, rel_tol=1e-6, abs_tol=1e-6)
            assert r.calibration_rows == band.n
            assert r.covered == (r.lower <= r.pickup_count <= r.upper)
        else:
            assert pd.isna(r.lower) and pd.isna(r.upper) and r.calibration_rows == 0


def test_forecast_intervals_zone_without_calibration_rows(spark):
    base = {c: 1.0 for c in PREDICTOR_COLUMNS}
    t0 = dt.datetime(2024, 1, 2)
    rows = []
    for i in range(6):
        rows.append({**base, "lag_1h": float(i), "PULocationID": 1,
                     "pickup_hour": t0 + dt.timedelta(hours=i), "pickup_count": 2 * i + 1,
                     "split": "train"})
    rows.append({**base, "PULocationID": 1, "pickup_hour": t0 + dt.timedelta(hours=7),
                 "pickup_count": 9, "split": "val"})
    rows.append({**base, "PULocationID": 1, "pickup_hour": t0 + dt.timedelta(hours=8),
                 "pickup_count": 4, "split": "test"})
    # zone 2 appears only in the test split, so it has nothing to calibrate on
    rows.append({**base, "PULocationID": 2, "pickup_hour": t0 + dt.timedelta(hours=8),
                 "pickup_count": 4, "split": "test"})
    labelled = spark.createDataFrame(pd.DataFrame(rows))
    got = {r.PULocationID: r for r in forecast_intervals(labelled).collect()}
    assert got[2].lower is None and got[2].upper is None and got[2].covered is None
    assert got[2].calibration_rows == 0
    one = got[1]
    assert one.calibration_rows == 1
    assert math.isclose(one.upper - one.lower, 0.0, abs_tol=1e-9)
