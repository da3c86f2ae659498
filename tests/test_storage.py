"""Committed tables, the storing jobs, resumable refresh and the quarantine split."""

import json

import pytest
from pyspark.sql import functions as F

import zonecast.queries as Q
from zonecast.config import FEATURE_COLUMNS
from zonecast.plans import jobs
from zonecast.sources.tables import commit_table, committed_version, read_marker, read_table, versions
from zonecast.sources.trips import SchemaError, read_trips


def test_commit_replaces_atomically(spark, scratch):
    root = f"{scratch}/t"
    commit_table(spark.range(5), root)
    first = committed_version(spark, root)
    # A writer stopped midway leaves an uncommitted folder behind.
    spark.range(100).write.parquet(f"{root}/v-99999999T000000000000-deadbeef")
    assert read_table(spark, root).count() == 5
    commit_table(spark.range(7), root)
    assert read_table(spark, root).count() == 7
    assert committed_version(spark, root) != first
    assert len(versions(spark, root)) == 3


def test_round_trip_keeps_values_and_types(spark, data_root, scratch):
    hourly = jobs.preprocess_job(spark, f"{data_root}/sf0.001/trip_records.parquet", f"{scratch}/h")
    again = jobs.preprocess_job(spark, f"{data_root}/sf0.001/trip_records.parquet", f"{scratch}/h")
    direct = Q.hourly_demand(spark, f"{data_root}/sf0.001")
    def types(df):
        return [(f.name, f.dataType) for f in df.schema.fields]
    assert types(hourly) == types(direct) == types(again)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.collect()))


def test_split_job_writes_empty_splits(spark, scratch):
    from tests.trips import hourly_series
    from zonecast.operators.features import build_features
    feats = build_features(hourly_series(spark, 4, [1] * 25))  # one feature hour
    commit_table(feats, f"{scratch}/features")
    stored, summary = jobs.split_job(spark, f"{scratch}/features", scratch)
    for s, n in {"train": 0, "val": 0, "test": 1}.items():
        t = read_table(spark, f"{scratch}/{s}")
        assert t.count() == n and t.columns == list(FEATURE_COLUMNS)
    rows = {r.split: r for r in summary.collect()}
    assert rows["train"].n_rows == 0 and rows["test"].n_rows == 1


def test_split_job_rejects_bad_ratios(spark, scratch):
    with pytest.raises(ValueError):
        jobs.split_job(spark, f"{scratch}/nowhere", scratch, 0.8, 0.2)


def test_refresh_resumes_after_a_stop(spark, data_root, scratch):
    trips = f"{data_root}/sf0.001/trip_records.parquet"
    full = {r.stage: r.n_rows for r in jobs.refresh_job(spark, trips, f"{scratch}/a").collect()}
    # Stop after the first stage: only its table and marker exist.
    root = f"{scratch}/b"
    jobs.preprocess_job(spark, trips, f"{root}/hourly_demand")
    hourly = read_table(spark, f"{root}/hourly_demand")
    from zonecast.config import DEFAULT_CONFIG
    from zonecast.sources.tables import input_version, write_marker
    write_marker(spark, f"{root}/_progress/preprocess", json.dumps({
        "source": f"{input_version(spark, trips)} {DEFAULT_CONFIG}", "counts": {
            "raw": spark.read.parquet(trips).count(),
            "cleaned": hourly.agg(F.sum("pickup_count")).first()[0], "hourly": hourly.count()}}))
    resumed = {r.stage: r.n_rows for r in jobs.refresh_job(spark, trips, root).collect()}
    assert resumed == full
    assert read_marker(spark, f"{root}/_progress/splits") is not None
    assert full["train"] + full["val"] + full["test"] == full["features"]
    assert full["cleaned"] <= full["raw"]
    # A finished run doesn't stand in the way of a larger feed.
    larger = f"{scratch}/larger"
    spark.read.parquet(trips).union(spark.read.parquet(trips)).write.parquet(larger)
    again = {r.stage: r.n_rows for r in jobs.refresh_job(spark, larger, root).collect()}
    assert again["raw"] == 2 * full["raw"] and again["cleaned"] == 2 * full["cleaned"]
    assert read_table(spark, f"{root}/hourly_demand").agg(F.sum("pickup_count")).first()[0] == again["cleaned"]


def test_quarantine_of_an_empty_feed(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    trips.limit(0).write.parquet(f"{scratch}/none")
    jobs.quarantine_job(spark, f"{scratch}/none", f"{scratch}/q")
    assert jobs.read_cleaned(spark, f"{scratch}/q").columns == trips.columns
    assert jobs.read_quarantine(spark, f"{scratch}/q").count() == 0


def test_quarantine_and_cleaned_partition_the_input(spark, data_root, scratch):
    trips_path = f"{data_root}/sf0.01/trip_records.parquet"
    jobs.quarantine_job(spark, trips_path, f"{scratch}/q")
    kept = jobs.read_cleaned(spark, f"{scratch}/q")
    rejected = jobs.read_quarantine(spark, f"{scratch}/q")
    trips = spark.read.parquet(trips_path)
    assert kept.columns == trips.columns
    assert rejected.filter(F.size("reasons") == 0).count() == 0
    union = kept.unionByName(rejected.drop("reasons"))
    assert union.exceptAll(trips).count() == 0 and trips.exceptAll(union).count() == 0
    assert kept.exceptAll(Q.clean_trips(spark, f"{data_root}/sf0.01")).count() == 0


def test_schema_check_names_the_problem(spark, scratch):
    spark.createDataFrame([(1, "x")], "PULocationID string, other string").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaError) as err:
        read_trips(spark, f"{scratch}/bad")
    msg = str(err.value)
    assert "PULocationID has type string" in msg and "tpep_pickup_datetime is missing" in msg
    from zonecast.sources.trips import trip_schema_report
    report = {r.column_name: r for r in trip_schema_report(spark.read.parquet(f"{scratch}/bad")).collect()}
    assert report["PULocationID"].present and not report["PULocationID"].type_ok
    assert not report["fare_amount"].present and report["fare_amount"].n_null is None


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_pickup_instants_are_read_in_a_stated_zone(spark, scratch, session_zone):
    spark.sql("SELECT 1 AS PULocationID, timestamp'2024-01-01 03:30:00+00:00' AS tpep_pickup_datetime, "
              "5D AS fare_amount, 1D AS trip_distance").write.parquet(f"{scratch}/zoned")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = read_trips(spark, f"{scratch}/zoned", time_zone="America/New_York").first().tpep_pickup_datetime
        assert str(got) == "2023-12-31 22:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_zone_names_lose_any_white_space(spark):
    from zonecast.functions.text import nfc_trimmed, trimmed_lower
    names = spark.createDataFrame([("\t\u00a0East  Side \n",), (None,)], "name string")
    assert [tuple(r) for r in names.select(trimmed_lower("name"), nfc_trimmed("name")).collect()] == [
        ("east  side", "East  Side"), (None, None)]
