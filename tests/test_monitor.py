"""Forecast errors watched as hours close, over small landing feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_CONFIG
from zonecast.operators.cleaning import clean_trips
from zonecast.streaming import monitor
from zonecast.streaming.hours import count_open_hours, hour_input

START = dt.datetime(2024, 1, 12)


@pytest.fixture
def trip(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    return clean_trips(trips).filter("tpep_pickup_datetime >= '2024-01-10'").limit(1).withColumn("PULocationID", F.lit(7)).cache()


def landing(hour):
    """Ten minutes after an hour begins, at UTC-5."""
    return (START + dt.timedelta(hours=hour + 5, minutes=10)).replace(tzinfo=dt.timezone.utc)


def deliver(trip, path, hours, counts):
    """One file with ``counts[h]`` trips in each of ``hours``."""
    rows = [(START + dt.timedelta(hours=h), landing(h)) for h in hours for _ in range(counts[h])]
    times = trip.sparkSession.createDataFrame(rows, "__pickup timestamp_ntz, __landed timestamp")
    trip.join(times, F.lit(True)).withColumns({"tpep_pickup_datetime": F.col("__pickup"), "ingested_at": F.col("__landed")}).select(
        *trip.columns).coalesce(1).write.parquet(path)


def test_a_growing_error_is_reported_once_however_the_feed_is_cut(spark, trip, scratch):
    counts = [3 if h % 2 else 1 for h in range(60)]
    counts[40:] = [9] * 20  # the forecast of 2 gets much worse from here on
    counts[20] = 0
    hours = [START + dt.timedelta(hours=h) for h in range(60)]
    rows = [(7, h, 2.0, START) for h in hours] + [(7, hours[5], 99.0, START - dt.timedelta(days=1)), (7, hours[6], None, hours[9]),
                                                 (7, hours[7], float("nan"), hours[9]), (8, hours[3], 0.5, START)]
    forecasts = spark.createDataFrame(rows, "PULocationID long, pickup_hour timestamp_ntz, forecast double, issued_at timestamp")
    found = []
    for name, cuts in (("one", [0, 60]), ("more", [0, 13, 37, 44, 60])):
        feed, root = f"{scratch}/{name}", f"{scratch}/{name}-out"
        watch = lambda: monitor.monitor_forecasts(spark, feed, forecasts, root, learn=24, limit=10.0)
        for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            deliver(trip, f"{feed}/delivery={k}", range(lo, hi), counts)
            if k == 1:  # stops here and goes on later
                watch()
        trip.withColumn("ingested_at", F.lit(landing(90))).coalesce(1).write.parquet(f"{feed}/delivery={len(cuts)}")
        watch()
        got = [tuple(r) for r in monitor.read_comparison(spark, root).orderBy("PULocationID", "pickup_hour").collect()]
        found.append(got)
        assert [tuple(r) for r in monitor.read_alerts(spark, root).collect()] == [r for r in got if r[-1]]
    # The usual error is 1 + 1/24; beyond 1.25 times that, errors of 7 pass ten times it at the second hour.
    assert found[0] == found[1]
    assert [r[:5] for r in found[0]] == [(7, h, 2.0, n, abs(2.0 - n)) for h, n in zip(hours, counts)] + [(8, hours[3], 0.5, 0, 0.5)]
    assert [r[1] for r in found[0] if r[-1]] == [hours[41]]


def test_trips_after_their_hour_was_closed_end_the_stream(spark, trip, scratch):
    forecasts = spark.createDataFrame([], "PULocationID long, pickup_hour timestamp_ntz, forecast double, issued_at timestamp")
    deliver(trip, f"{scratch}/feed/delivery=0", [40], [1] * 41)
    deliver(trip, f"{scratch}/feed/delivery=1", [2], [1] * 41)
    with pytest.raises(Exception, match="out of order"):
        monitor.monitor_forecasts(spark, f"{scratch}/feed", forecasts, f"{scratch}/out")


def test_errors_are_watched_without_python_workers(spark):
    hours = [START + dt.timedelta(hours=h) for h in range(4)]
    rows = [(7, h, 2.0, 2, e, None, None, None) for h, e in zip(hours, (1.0, 9.0, 1.0, 5.0))] + [
        (7, None, None, None, None, 1, 3.0, 0.0), (8, hours[0], 2.0, 1, 1.0, None, None, None)]
    due = spark.createDataFrame(rows, """PULocationID long, pickup_hour timestamp_ntz, forecast double, actual_count long, error double,
                                         n long, total double, excess double""")
    watched = monitor.watch_errors(due, learn=2, slack=1.0, limit=2.0)
    assert "Python" not in (plan := watched._jdf.queryExecution().executedPlan().toString()) and "Pandas" not in plan
    got = {(r.PULocationID, r.pickup_hour): (r.grown, r.n, r.total, r.excess) for r in watched.collect()}
    # Zone 7 goes on from one hour with an error of 3: its usual error is 2, and 9 is 7 above that.
    assert got == {(7, hours[0]): (False, None, None, None), (7, hours[1]): (True, None, None, None),
                   (7, hours[2]): (False, None, None, None), (7, hours[3]): (False, None, None, None),
                   (7, None): (None, 2, 6.0, 0.0), (8, hours[0]): (False, None, None, None), (8, None): (None, 1, 1.0, 0.0)}


def test_a_batch_of_trips_is_read_once(spark, trip, scratch):
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    trips = hour_input(trip.withColumn("ingested_at", F.lit(landing(1))), DEFAULT_CONFIG)
    count_open_hours(trips.mapInArrow(note, trips.schema), 0, scratch, 1.0)
    assert read.value == 1
