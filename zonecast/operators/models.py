"""Forecasting baselines, validation folds and models on the feature table.

Model fitting reads only the training split.  The ridge fit aggregates its
normal equations in Spark (a 13 x 13 Gram matrix summed over all rows with
partial aggregation) and solves that fixed-size system on the driver, the
same way Spark ML's normal-equation solver works.  The boosted-tree model is
Spark ML's distributed GBT.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import (
    CALENDAR_COLUMNS, COUNT, DEFAULT_CONFIG, HOUR, INGESTED, LAG_COLUMNS, PICKUP, PREDICTOR_COLUMNS,
    ROLLING_COLUMNS, ZONE, DemandConfig,
)
from zonecast.functions.time import floor_to_hour, wall_clock, wall_date, wall_to_instant

BASELINE_PREDICTORS = ("lag_1h", "lag_24h", "rolling_24h_mean")
# Zone means are left out: they know the hours to predict.
WALK_FORWARD_PREDICTORS = LAG_COLUMNS + ROLLING_COLUMNS + CALENDAR_COLUMNS


def leak_free_zone_stats(labelled: DataFrame) -> DataFrame:
    """Zone means of avg_fare, avg_distance and pickup_count over training rows only."""
    train = labelled.filter(F.col("split") == "train")
    return train.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n_train_rows"),
        F.avg("avg_fare").alias("zone_avg_fare"),
        F.avg("avg_distance").alias("zone_avg_distance"),
        F.avg(F.col(COUNT).cast("double")).alias("zone_avg_demand"),
    )


def naive_baseline_eval(labelled: DataFrame,
                        predictors: tuple[str, ...] = BASELINE_PREDICTORS) -> DataFrame:
    """MAE and RMSE of predicting pickup_count by a single feature, per split."""
    long = labelled.select("split", F.col(COUNT).cast("double").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("yhat"))
        for p in predictors])))
    err = F.col("y") - F.col("yhat")
    return (long.groupBy("split", "predictor")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


def hour_positions(features: DataFrame) -> DataFrame:
    """Distinct pickup hours with their 0-based ascending position."""
    hours = features.select(HOUR).distinct()
    # One row per hour of the time span, however many trips there are.
    return hours.select(HOUR, (F.row_number().over(Window.orderBy(HOUR)) - 1).cast("long").alias("hour_pos"))


def fold_labels(features: DataFrame, k: int = 5) -> DataFrame:
    """Feature rows with ``hour_pos`` and ``check_fold`` for expanding-window CV.

    With n distinct hours and b = floor(n / (k + 1)), a row is a 'check' row of
    fold floor(hour_pos / b) when that lies in 1..k, and a 'fit' row of every
    fold i with hour_pos < i * b.
    """
    pos = hour_positions(features)
    n = pos.agg(F.count(F.lit(1))).scalar()
    b = F.floor(n / F.lit(k + 1)).cast("long")
    labelled = features.join(pos, on=HOUR, how="inner").withColumn("fold_width", b)
    fold = F.when(F.col("fold_width") > 0, F.floor(F.col("hour_pos") / F.col("fold_width")))
    return labelled.withColumn(
        "check_fold",
        F.when((fold >= 1) & (fold <= k), fold.cast("int")),
    )


def rolling_origin_folds(labelled: DataFrame, k: int = 5) -> DataFrame:
    """Per (fold, role): rows, first and last hour, for k expanding-window folds.

    ``labelled`` comes from ``fold_labels``.  Rows are first counted per hour (bounded by the time span); the hours are
    then expanded into their k fold roles.
    """
    per_hour = labelled.groupBy(HOUR, "hour_pos", "fold_width").agg(
        F.count(F.lit(1)).alias("n"))
    folds = F.sequence(F.lit(1), F.lit(k))
    roles = per_hour.select("*", F.explode(folds).alias("fold"))
    start = F.col("fold") * F.col("fold_width")
    role = (F.when(F.col("hour_pos") < start, F.lit("fit"))
            .when(F.col("hour_pos") < start + F.col("fold_width"), F.lit("check")))
    assigned = roles.withColumn("role", role).filter(F.col("role").isNotNull())
    stats = assigned.groupBy("fold", "role").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.min(HOUR).alias("start_hour"), F.max(HOUR).alias("end_hour"))
    spark = labelled.sparkSession
    spine = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold")).select(
        "fold", F.explode(F.array(F.lit("fit"), F.lit("check"))).alias("role"))
    return (spine.join(stats.withColumn("fold", F.col("fold").cast("int")),
                       on=["fold", "role"], how="left")
            .select("fold", "role", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    "start_hour", "end_hour"))


def gram_columns(predictors=PREDICTOR_COLUMNS, target: str = COUNT) -> list[Column]:
    """Aggregates that a least-squares fit needs: n, sums of z_i z_j and z_i y, z = (x, 1)."""
    z = [F.col(p).cast("double") for p in predictors] + [F.lit(1.0)]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    m = len(z)
    for i in range(m):
        for j in range(i, m):
            aggs.append(F.sum(z[i] * z[j]).alias(f"zz_{i}_{j}"))
        aggs.append(F.sum(z[i] * y).alias(f"zy_{i}"))
    return aggs


def solve_ridge(sums: Mapping[str, float], n_predictors: int, l2: float) -> np.ndarray:
    """Weights, the unpenalised intercept last, from the sums of ``gram_columns``."""
    m = n_predictors + 1
    a = np.zeros((m, m))
    b = np.zeros(m)
    for i in range(m):
        for j in range(i, m):
            a[i, j] = a[j, i] = sums[f"zz_{i}_{j}"]
        b[i] = sums[f"zy_{i}"]
    penalty = np.full(m, l2)
    penalty[-1] = 0.0
    return np.linalg.solve(a + np.diag(penalty), b)


def ridge_coefficients(train: DataFrame, l2: float = 1.0,
                       predictors=PREDICTOR_COLUMNS, target: str = COUNT) -> DataFrame:
    """Coefficients minimising SSE + l2 * ||w||^2 with an unpenalised intercept.

    Returns one row per predictor plus 'intercept'; empty when there are no
    training rows.
    """
    spark = train.sparkSession
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    row = train.agg(*gram_columns(predictors, target)).first()
    if row is None or row["n"] == 0:
        return spark.createDataFrame([], schema)
    w = solve_ridge(row.asDict(), len(predictors), l2)
    terms = list(predictors) + ["intercept"]
    return spark.createDataFrame([(t, float(v)) for t, v in zip(terms, w)], schema)


def walk_forward_predictions(labelled: DataFrame, k: int = 5, l2: float = 1.0,
                             predictors=WALK_FORWARD_PREDICTORS) -> DataFrame:
    """Check rows with ``fold``, ``n_fit`` and the ``prediction`` of a model fitted on earlier hours.

    ``labelled`` comes from ``fold_labels`` with the same ``k``.  A fold's fit rows
    are those of all earlier blocks of hours, so one aggregate per block serves
    every refit: k rows of sums reach the driver.
    """
    block = F.floor(F.col("hour_pos") / F.col("fold_width"))
    blocks = (labelled.filter((F.col("fold_width") > 0) & (F.col("hour_pos") < k * F.col("fold_width")))
              .groupBy(block.alias("block")).agg(*gram_columns(predictors)).orderBy("block").collect())
    n_fit, prediction, sums = F.lit(None).cast("long"), F.lit(None).cast("double"), Counter()
    for row in blocks:
        sums.update({name: v for name, v in row.asDict().items() if name != "block"})
        weights = solve_ridge(sums, len(predictors), l2)
        value = F.lit(float(weights[-1]))
        for p, w in zip(predictors, weights):
            value = value + F.lit(float(w)) * F.col(p)
        own = F.col("check_fold") == row["block"] + 1
        n_fit, prediction = F.when(own, sums["n"]).otherwise(n_fit), F.when(own, value).otherwise(prediction)
    return labelled.filter(F.col("check_fold").isNotNull()).select(
        F.col("check_fold").alias("fold"), n_fit.cast("long").alias("n_fit"), ZONE, HOUR, COUNT, "lag_1h",
        prediction.alias("prediction"))


def walk_forward_errors(predicted: DataFrame) -> DataFrame:
    """Per fold: fit and check rows, the model's MAE and RMSE, and the MAE of predicting by lag_1h."""
    error = F.col(COUNT) - F.col("prediction")
    return predicted.groupBy("fold", "n_fit").agg(
        F.count(F.lit(1)).alias("n_check"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(F.col(COUNT) - F.col("lag_1h"))).alias("mae_lag_1h"))


def day_counts(cleaned: DataFrame, day: dt.date, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips per zone and hour up to the end of ``day``, and how many were known when it began.

    Known are the trips picked up before the day that had also landed by then.
    """
    midnight = wall_clock(f"{day} 00:00:00")
    known = (F.col(PICKUP) < midnight) & (F.col(INGESTED) <= wall_to_instant(midnight, cfg.utc_offset_hours))
    return (cleaned.filter(F.col(PICKUP) < wall_clock(f"{day + dt.timedelta(days=1)} 00:00:00"))
            .groupBy(ZONE, floor_to_hour(PICKUP).alias(HOUR))
            .agg(F.count(F.lit(1)).alias(COUNT), F.count_if(known).alias("n_known")))


def fit_day_profile(counts: DataFrame, day: dt.date, cfg: DemandConfig = DEFAULT_CONFIG,
                    prior_days: float = 10.0) -> DataFrame:
    """Expected trips of each zone with a known trip in each hour of ``day``.

    Looks at earlier days of the same kind, working days or weekends, or at all
    days if there was none.  A zone's own mean for the hour is blended with its
    daily level spread like the whole city's day; the latter weighs as much as
    ``prior_days`` days, so that sparse zones lean on it.  ``counts`` comes from
    ``day_counts``; only its ``n_known`` is used.
    """
    start = dt.date.fromisoformat(cfg.period_start[:10])
    past = [start + dt.timedelta(days=n) for n in range((day - start).days)]
    alike = [d for d in past if (d.weekday() >= 5) == (day.weekday() >= 5)] or past
    n_days = max(1, len(alike))
    known = counts.filter(F.col("n_known") > 0).select(
        ZONE, F.hour(HOUR).alias("hour"), F.when(wall_date(HOUR).isin(alike), F.col("n_known")).otherwise(0).alias("n"))
    own = known.groupBy(ZONE, "hour").agg(F.sum("n").alias("own"))
    city = known.groupBy("hour").agg(F.sum("n").alias("city"))
    total = known.agg(F.sum("n")).scalar()
    zones = known.groupBy(ZONE).agg(F.sum("n").alias("zone")).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    spread = F.coalesce(F.col("zone") * number("city") / F.nullif(total, F.lit(0)), F.lit(0.0))
    return zones.join(own, [ZONE, "hour"], "left").join(city, "hour", "left").select(
        ZONE, "hour", ((number("own") + prior_days * spread / n_days) / (n_days + prior_days)).alias("expected"))


def day_ahead_forecast(model: DataFrame, counts: DataFrame, day: dt.date) -> DataFrame:
    """The model's forecast for each hour of ``day`` beside that day's trips and those a week earlier."""
    midnight = wall_clock(f"{day} 00:00:00")
    on = lambda d: F.coalesce(F.sum(F.when(wall_date(HOUR) == F.lit(d), F.col(COUNT))), F.lit(0))
    week_ago = day - dt.timedelta(days=7)
    seen = counts.filter(wall_date(HOUR).isin(day, week_ago)).groupBy(ZONE, F.hour(HOUR).alias("hour")).agg(
        on(day).alias("actual_count"), on(week_ago).alias("last_week_count"))
    return model.join(seen, [ZONE, "hour"], "left").select(
        ZONE, F.timestamp_add("HOUR", F.col("hour"), midnight).alias(HOUR), F.col("expected").alias("forecast"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("actual_count", "last_week_count")])


def _assembled(df: DataFrame, predictors=PREDICTOR_COLUMNS):
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(predictors), outputCol="features",
                           handleInvalid="keep").transform(
        df.withColumn("label", F.col(COUNT).cast("double")))


def _mae(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]


def fit_gbt(labelled: DataFrame,
            grid=(("absolute", 2, 10), ("absolute", 4, 40), ("absolute", 6, 40), ("squared", 4, 40)),
            seed: int = 7):
    """Fit GBT models on train for each (loss, maxDepth, maxIter), keep the best val MAE.

    Absolute loss fits conditional medians, which suits an MAE target on
    small counts; squared loss is kept as a candidate for busier tables.

    Returns (model, chosen params).  Validation rows are used only to choose
    among the candidates; no val or test row is used for fitting.  Without a
    training row there is no model: the result is (None, {}).
    """
    from pyspark.ml.regression import GBTRegressor

    train = _assembled(labelled.filter(F.col("split") == "train")).select("features", "label").cache()
    val = _assembled(labelled.filter(F.col("split") == "val")).select("features", "label").cache()
    if not train.take(1):
        return None, {}
    best = None
    for loss, depth, iters in grid:
        model = GBTRegressor(lossType=loss, maxDepth=depth, maxIter=iters, stepSize=0.1,
                             seed=seed, subsamplingRate=0.8).fit(train)
        score = _mae(model.transform(val)) if val.take(1) else 0.0
        if best is None or score < best[0]:
            best = (score, model, {"lossType": loss, "maxDepth": depth, "maxIter": iters})
    train.unpersist()
    val.unpersist()
    return best[1], best[2]


def _predicted(features: DataFrame, model) -> DataFrame:
    """Feature rows with a ``prediction``, NULL if there is no model."""
    rows = _assembled(features)
    return rows.withColumn("prediction", F.lit(None).cast("double")) if model is None else model.transform(rows)


def gbt_split_errors(labelled: DataFrame, model) -> DataFrame:
    """Per split: rows, the model's MAE and the MAE of predicting by lag_1h."""
    scored = _predicted(labelled, model)
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
                 F.avg(F.abs(F.col("label") - F.col("lag_1h"))).alias("mae_lag_1h")))


def score_features(features: DataFrame, model) -> DataFrame:
    """Forecast pickup_count for feature rows with a trained model."""
    scored = _predicted(features, model)
    return scored.select(ZONE, HOUR, COUNT, F.col("prediction").alias("forecast"),
                         (F.col("prediction") - F.col("label")).alias("error"))


def linear_forecast(coefficients: DataFrame) -> Column:
    """Column expression ``intercept + sum(coefficient * predictor)``.

    ``coefficients`` has one row per term (at most one per predictor plus the
    intercept), so it is read once on the driver and inlined as literals; the
    forecast then stays inside the generated code of whatever scans the rows.
    """
    terms = {r["term"]: r["coefficient"] for r in coefficients.collect()}
    expr = F.lit(terms.get("intercept", 0.0))
    for term, w in terms.items():
        if term != "intercept":
            expr = expr + F.lit(w) * F.col(term).cast("double")
    return expr


def forecast_intervals(labelled: DataFrame, l2: float = 1.0, coverage: float = 0.9,
                       calibrate_on: str = "val", score: str = "test") -> DataFrame:
    """Ridge forecasts for the ``score`` rows with per-zone empirical bands.

    The ridge model is fitted on the training split.  Its residuals
    (actual - forecast) on the ``calibrate_on`` split give, per zone, the
    ``(1 - coverage) / 2`` and ``(1 + coverage) / 2`` quantiles (exact,
    linearly interpolated); each scored row's band is its forecast plus those
    two residual quantiles.  A zone without calibration rows gets no band.
    Calibration groups are bounded by the zone's hours in the split, and the
    per-zone band table (one row per zone) joins back without a shuffle of
    the scored rows when the planner broadcasts it.
    """
    coef = ridge_coefficients(labelled.filter(F.col("split") == "train"), l2=l2)
    forecast = linear_forecast(coef) if coef.count() else F.lit(None).cast("double")
    lo_q, hi_q = round((1.0 - coverage) / 2.0, 12), round((1.0 + coverage) / 2.0, 12)
    resid = F.col(COUNT).cast("double") - F.col("forecast")
    bands = (labelled.filter(F.col("split") == calibrate_on)
             .withColumn("forecast", forecast)
             .groupBy(ZONE)
             .agg(F.count(F.lit(1)).alias("calibration_rows"),
                  F.percentile(resid, F.lit(lo_q)).alias("resid_lo"),
                  F.percentile(resid, F.lit(hi_q)).alias("resid_hi")))
    scored = (labelled.filter(F.col("split") == score)
              .select(ZONE, HOUR, COUNT, forecast.alias("forecast")))
    out = scored.join(bands, on=ZONE, how="left")
    lower = F.col("forecast") + F.col("resid_lo")
    upper = F.col("forecast") + F.col("resid_hi")
    return out.select(
        ZONE, HOUR, COUNT, "forecast",
        lower.alias("lower"), upper.alias("upper"),
        F.when(F.col("resid_lo").isNull(), F.lit(None).cast("boolean"))
        .otherwise((F.col(COUNT) >= lower) & (F.col(COUNT) <= upper)).alias("covered"),
        F.coalesce("calibration_rows", F.lit(0)).cast("long").alias("calibration_rows"))


def feature_drift_report(labelled: DataFrame,
                         features=PREDICTOR_COLUMNS + (COUNT,)) -> DataFrame:
    """Train vs test mean, train sample std and standardised mean shift per feature."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(F.when(is_train, x)).alias(f"{f}__tm"),
                 F.avg(F.when(is_test, x)).alias(f"{f}__sm"),
                 F.stddev_samp(F.when(is_train, x)).alias(f"{f}__ts")]
    wide = labelled.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__tm").alias("train_mean"),
                     F.col(f"{f}__sm").alias("test_mean"), F.col(f"{f}__ts").alias("train_std"))
            for f in features]
    long = wide.select(F.inline(F.array(*rows)))
    std_ok = F.col("train_std").isNotNull() & (F.col("train_std") != 0)
    return long.withColumn("std_diff", F.when(
        std_ok, (F.col("test_mean") - F.col("train_mean")) / F.col("train_std")))


def zone_weekly_profiles(hourly: DataFrame) -> DataFrame:
    """Per zone, its 168 weekday-hour mean demands scaled to sum to 1."""
    slot = (F.weekday(HOUR) * 24 + F.hour(HOUR)).alias("slot")
    means = hourly.groupBy(ZONE, slot).agg(F.avg(COUNT).alias("m"))
    share = means.withColumn("s", F.col("m") / F.sum("m").over(Window.partitionBy(ZONE)))
    wide = share.groupBy(ZONE).pivot("slot", list(range(168))).agg(F.first("s"))
    slots = [str(i) for i in range(168)]
    return wide.na.fill(0.0, subset=slots)


def zone_profile_clusters(hourly: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster zones by the shape of their weekly demand profile (k-means)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = zone_weekly_profiles(hourly)
    slots = [str(i) for i in range(168)]
    vec = VectorAssembler(inputCols=slots, outputCol="features").transform(profiles)
    n_zones = hourly.agg(F.count_distinct(ZONE)).first()[0]
    sizes = hourly.groupBy(ZONE).agg(F.count(F.lit(1)).alias("n_hours"),
                                     F.sum(COUNT).cast("long").alias("n_trips"))
    if n_zones < 2:
        return sizes.select(ZONE, F.lit(0).alias("cluster"), "n_hours", "n_trips")
    model = KMeans(k=min(k, n_zones), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    clustered = model.transform(vec).select(ZONE, F.col("cluster").cast("int"))
    return clustered.join(sizes, on=ZONE).select(ZONE, "cluster", "n_hours", "n_trips")
