"""Trip files whose layouts differ, written here with Arrow."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from zonecast.plans.jobs import harmonize_job
from zonecast.sources.trips import TRIP_COLUMNS, SchemaError, read_mixed_trips

PICKUP = dt.datetime(2024, 3, 10, 2, 30)  # no such time in New York, but a wall clock may show it


def write(path, **columns):
    rest = {"PULocationID": pa.array([7], pa.int32()), "fare_amount": [float("nan")], "trip_distance": [1.5]}
    pq.write_table(pa.table({**rest, **columns}), path)


def test_layouts_give_one_table(spark, scratch):
    nanoseconds = int(PICKUP.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9
    write(f"{scratch}/a.parquet", tpep_pickup_datetime=pa.array([nanoseconds], pa.timestamp("ns")))
    write(f"{scratch}/b.parquet", tpep_pickup_datetime=pa.array([PICKUP], pa.timestamp("us")), AIRPORT_FEE=[1.25])
    write(f"{scratch}/c.parquet", PULocationID=pa.array([7], pa.int64()), unknown=["x"],
          tpep_pickup_datetime=pa.array([PICKUP + dt.timedelta(hours=5)], pa.timestamp("us", "UTC")))
    write(f"{scratch}/d.parquet", tpep_pickup_datetime=pa.array([-1], pa.timestamp("ns")))
    instant = nanoseconds + 5 * 3600 * 10**9
    write(f"{scratch}/e.parquet", tpep_pickup_datetime=pa.array([instant], pa.timestamp("ns", "UTC")),
          ingested_at=pa.array([instant], pa.timestamp("ns", "UTC")))
    write(f"{scratch}/f.parquet", tpep_pickup_datetime=pa.array([nanoseconds], pa.timestamp("ns")),
          ingested_at=pa.array([nanoseconds], pa.timestamp("ns")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = harmonize_job(spark, [scratch], f"{scratch}/out")
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert dict(got.dtypes) == TRIP_COLUMNS and got.columns == list(TRIP_COLUMNS)
    assert sorted(r.tpep_pickup_datetime for r in rows) == [dt.datetime(1969, 12, 31, 23, 59, 59, 999999)] + [PICKUP] * 5
    landed = {r[0] for r in got.where("ingested_at is not null").selectExpr("unix_seconds(ingested_at)").collect()}
    assert landed == {instant // 10**9}
    assert sorted(r.Airport_fee or 0 for r in rows) == [0, 0, 0, 0, 0, 1.25]
    assert {r.PULocationID for r in rows} == {7} and all(r.fare_amount != r.fare_amount for r in rows)


def test_file_without_a_needed_column_is_named(spark, scratch):
    write(f"{scratch}/good.parquet", tpep_pickup_datetime=pa.array([PICKUP], pa.timestamp("us")))
    write(f"{scratch}/short.parquet")
    with pytest.raises(SchemaError, match="short.parquet lacks tpep_pickup_datetime"):
        read_mixed_trips(spark, [scratch])
