"""Physical-plan checks: pushdown, pruning, shuffle count, no Python in the hot path."""

import re

import pytest

from zonecast.operators.cleaning import clean_trips
from zonecast.operators.demand import hourly_demand
from zonecast.operators.features import build_features
from zonecast.sources.trips import read_trips
from zonecast.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_bounds_reach_the_parquet_scan(spark, data_root, scratch):
    # The given tables compute nothing on read, so any Parquet copy will do.
    path = f"{scratch}/trips"
    spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet").write.parquet(path)
    plan = _formatted(hourly_demand(clean_trips(read_trips(spark, path))))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for bound in ["GreaterThanOrEqual(PULocationID,1)", "LessThanOrEqual(PULocationID,263)",
                  "GreaterThanOrEqual(fare_amount,0.0)", "LessThanOrEqual(trip_distance,100.0)",
                  "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)",
                  "LessThan(tpep_pickup_datetime,2024-02-01T00:00)"]:
        assert bound in pushed, bound
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["tpep_pickup_datetime", "trip_distance", "PULocationID", "fare_amount"])


def test_trips_to_features_takes_two_shuffles_and_no_python(spark, data_root):
    trips = read_trips(spark, f"{data_root}/sf0.001/trip_records.parquet")
    plan = _plan(build_features(hourly_demand(clean_trips(trips))))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = _plan(build_features(hourly_demand(clean_trips(trips))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert static.count("Exchange hashpartitioning") == 2
    assert static.count("Sort [") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan and node not in static


def test_partial_aggregation_before_the_shuffle(spark, data_root):
    trips = read_trips(spark, f"{data_root}/sf0.001/trip_records.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(hourly_demand(clean_trips(trips)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_count")


def test_landed_trips_are_compared_after_one_shuffle(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    jobs._dedup_writer(f"{scratch}/out", 168)(trips, 0)
    plans = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "_FEW_TRIPS", 0)
        patch.setattr(jobs, "_mark_passed", lambda seen, hours, mark=jobs._mark_passed: plans.append(mark(seen, hours)) or plans[0])
        jobs._dedup_writer(f"{scratch}/out", 168)(trips, 1)
    shuffles = re.findall(r"Exchange hashpartitioning|SortMergeJoin|HashAggregate|InMemoryTableScan", _plan(plans[0]))
    assert shuffles == ["Exchange hashpartitioning"]
    assert not spark.read.parquet(f"{scratch}/out").filter("batch_id = 1 AND passed").count()
