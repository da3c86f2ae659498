"""Streaming jobs over small landing feeds built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonecast.operators.cleaning import clean_trips
from zonecast.streaming import hours, jobs, monitor
from zonecast.streaming.hours import count_open_hours


@pytest.fixture
def trip(spark, data_root):
    """One clean trip of the feed; tests set its landing time."""
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    return clean_trips(trips).filter("tpep_pickup_datetime >= '2024-01-10'").limit(1).drop("ingested_at").cache()


def deliver(trip, folder, landings):
    """One file per list of landing times."""
    for k, times in enumerate(landings):
        stamps = F.array(*[F.lit(t) for t in times])
        trip.withColumn("ingested_at", F.explode(stamps)).coalesce(1).write.parquet(f"{folder}/delivery={k}")
    return folder


def test_copies_are_compared_with_landed_ones(spark, trip, scratch):
    day = lambda n: dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    feed = deliver(trip, f"{scratch}/feed", [[day(0)], [day(5)], [day(10)], [day(20), day(30), day(31)]])
    jobs.dedup_feed(spark, feed, f"{scratch}/out", f"{scratch}/progress")
    landed = [r[0].day for r in jobs.read_dedup_output(spark, f"{scratch}/out").select(
        "ingested_at").orderBy("ingested_at").collect()]
    assert landed == [11, 31, 10]  # days 0, 20 and 30


def test_trips_that_miss_different_values_are_no_copies(spark, trip, scratch):
    at = dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)
    amounts = [(None, 2.5), (2.5, None), (None, None), (0.0, float("nan")), (-0.0, float("nan")), (None, 2.5)]
    for k in range(2):
        rows = [trip.withColumn("extra", F.lit(a).cast("double")).withColumn("mta_tax", F.lit(b).cast("double")) for a, b in amounts]
        union = rows[0]
        for r in rows[1:]:
            union = union.union(r)
        union.withColumn("ingested_at", F.lit(at + dt.timedelta(days=k))).coalesce(1).write.parquet(f"{scratch}/feed/delivery={k}")
    jobs.dedup_feed(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/progress")
    passed = jobs.read_dedup_output(spark, f"{scratch}/out")
    assert sorted(str((abs(r.extra) if r.extra is not None else None, r.mta_tax)) for r in passed.collect()) == [
        "(0.0, nan)", "(2.5, None)", "(None, 2.5)", "(None, None)"]
    assert {r.ingested_at.day for r in passed.collect()} == {11}


def test_hours_count_rows_that_land_at_one_instant(spark, trip, scratch):
    pickup = trip.first().tpep_pickup_datetime
    landing = pickup.replace(minute=0, second=0, microsecond=0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=8)
    end = landing + dt.timedelta(days=3)
    feed = deliver(trip, f"{scratch}/feed", [[landing] * 3, [landing] * 2, [landing - dt.timedelta(minutes=9)] * 4,
                                             [end], [end + dt.timedelta(hours=2)]])
    jobs.streaming_hourly_demand(spark, feed, f"{scratch}/hours", f"{scratch}/late", f"{scratch}/progress")
    assert [r.pickup_count for r in jobs.read_closed_hours(spark, f"{scratch}/hours").collect()] == [9]
    assert spark.read.parquet(f"{scratch}/late").count() == 2


@pytest.mark.parametrize("processing_time", [None, "1 second"])
def test_rows_read_after_their_hour_was_closed_end_the_stream(spark, trip, scratch, processing_time):
    pickup = trip.first().tpep_pickup_datetime
    landing = pickup.replace(minute=0, second=0, microsecond=0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=7)
    later = landing + dt.timedelta(days=3)
    feed = deliver(trip, f"{scratch}/feed", [[later], [later], [landing], *[[later]] * 3])
    with pytest.raises(Exception, match="out of order"):
        hours, late = jobs.streaming_hourly_demand(spark, feed, f"{scratch}/hours", f"{scratch}/late", f"{scratch}/progress",
                                                   processing_time=processing_time)
        try:
            hours.awaitTermination(120)
        finally:
            late.stop()
            hours.stop()


def test_stopped_runs_count_each_trip_once(spark, trip, scratch):
    pickup = trip.first().tpep_pickup_datetime
    landing = pickup.replace(minute=0, second=0, microsecond=0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=7)
    feed = f"{scratch}/feed"
    for k, times in enumerate([[landing] * 3, [landing] * 2, [landing + dt.timedelta(days=3)], [landing + dt.timedelta(days=4)]]):
        trip.withColumn("ingested_at", F.explode(F.array(*map(F.lit, times)))).coalesce(1).write.parquet(f"{feed}/delivery={k}")
        jobs.streaming_hourly_demand(spark, feed, f"{scratch}/hours", f"{scratch}/late", f"{scratch}/progress")
        closed = [r.pickup_count for r in jobs.read_closed_hours(spark, f"{scratch}/hours").collect()]
        assert closed == ([] if k < 2 else [5])


def test_closing_hours_reads_only_the_columns_it_counts(spark, trip, scratch, monkeypatch):
    feed = deliver(trip, f"{scratch}/feed", [[dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)]])
    read = []

    def count(batch, *settings):
        read.append(set(batch.columns))
        return count_open_hours(batch, *settings)

    for module in (hours, monitor):
        monkeypatch.setattr(module, "count_open_hours", count)
    jobs.streaming_hourly_demand(spark, feed, f"{scratch}/hours", f"{scratch}/late", f"{scratch}/progress")
    jobs.streaming_features(spark, feed, f"{scratch}/features", f"{scratch}/features-progress")
    forecasts = spark.createDataFrame([], "PULocationID int, pickup_hour timestamp_ntz, issued_at timestamp, forecast double")
    monitor.monitor_forecasts(spark, feed, forecasts, f"{scratch}/monitor")
    assert read == [{"PULocationID", "fare_amount", "trip_distance", "ingested_at", "pickup_hour", "__close_us"}] * 3


def test_updates_leave_other_rows_alone(spark, scratch):
    write = jobs.updates_writer(f"{scratch}/table")
    rows = lambda *r: spark.createDataFrame(r, "zone int, n long")
    write(rows((1, 5), (2, 6)), 0)
    write(rows((2, 9)), 1)
    write(rows((2, 9)), 1)  # replayed after a stop
    assert sorted(map(tuple, jobs.read_latest(spark, f"{scratch}/table", ["zone"]).collect())) == [(1, 5), (2, 9)]
    assert spark.read.parquet(f"{scratch}/table").filter("zone = 1").count() == 1


def test_compact_updates_leave_less_to_read(spark, scratch):
    path = f"{scratch}/table"
    write = jobs.updates_writer(path)
    rows = lambda *r: spark.createDataFrame(r, "zone int, n long")
    current = lambda: sorted(map(tuple, jobs.read_latest(spark, path, ["zone"]).collect()))
    for k in range(4):
        write(rows((1, k), (k + 2, 7)), k)
    before = current()
    for _ in range(2):  # a second time changes nothing
        jobs.compact_updates(spark, path, ["zone"])
        assert current() == before == [(1, 3), (2, 7), (3, 7), (4, 7), (5, 7)]
    assert jobs._current_updates(spark, path).count() == 6  # four keys and the last batch
    write(rows((1, 3), (5, 7)), 3)  # the last batch is replayed after a stop
    write(rows((2, 8)), 4)
    assert current() == [(1, 3), (2, 8), (3, 7), (4, 7), (5, 7)]


def test_features_follow_closing_hours_however_the_feed_is_cut(spark, trip, scratch):
    start = dt.datetime(2024, 1, 12)
    hours = [h for h in range(30) if h != 4]  # a gap stays a gap
    landed = lambda h: (start + dt.timedelta(hours=h + 5, minutes=50)).replace(tzinfo=dt.timezone.utc)
    rows = trip.withColumn("__h", F.explode(F.array(*map(F.lit, hours)))).withColumn(
        "__n", F.explode(F.sequence(F.lit(1), F.col("__h") % 3 + 1))).select(
        *[c for c in trip.columns if c != "tpep_pickup_datetime"], "__h",
        F.timestamp_add("HOUR", F.col("__h"), F.lit(str(start)).cast("timestamp_ntz")).alias("tpep_pickup_datetime"),
        F.timestamp_add("HOUR", F.col("__h"), F.lit(landed(0))).alias("ingested_at")).select(*trip.columns, "ingested_at", "__h").cache()
    found = []
    for name, cuts in (("one", [0, 30]), ("more", [0, 11, 26, 30])):
        feed, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            rows.filter(F.col("__h").between(lo, hi - 1)).drop("__h").coalesce(1).write.parquet(f"{feed}/delivery={k}")
            if k == 1:  # stops here and goes on later
                jobs.streaming_features(spark, feed, out, f"{scratch}/{name}-progress")
        for k, h in enumerate((40, 70, 71), start=len(cuts)):  # later landings close the hours
            trip.withColumn("ingested_at", F.lit(landed(h))).coalesce(1).write.parquet(f"{feed}/delivery={k}")
        jobs.streaming_features(spark, feed, out, f"{scratch}/{name}-progress")
        found.append([(r.hour, r.pickup_count, r.lag_1h, r.lag_24h, r.rolling_3h_mean, round(r.zone_avg_demand, 9))
                      for r in jobs.read_streamed_features(spark, out).orderBy("pickup_hour").collect()])
    n = [h % 3 + 1 for h in hours]
    assert found[0] == found[1] == [
        (hours[k] % 24, n[k], n[k - 1], n[k - 24], sum(n[k - 3:k]) / 3, round(sum(n[:k + 1]) / (k + 1), 9))
        for k in range(24, len(n))]
