"""Streaming jobs of the demand workload.

All jobs read the feed with ``read_feed`` and run with an ``availableNow``
trigger by default: process everything delivered so far, then stop.  Run
them again (same checkpoint) when more files have landed, or pass
``processing_time`` to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.config import (
    COUNT, DEFAULT_CONFIG, DISTANCE, DROPOFF_ZONE, FARE, FEATURE_COLUMNS, HOUR, HOURLY_COLUMNS, INGESTED, PICKUP,
    TRIP_IDENTITY_COLUMNS, ZONE, DemandConfig,
)
from zonecast.functions.time import floor_to_hour, instant_floor_hour, wall_date
from zonecast.operators.cleaning import clean_trips
from zonecast.operators.features import calendar_columns, series_window_columns
from zonecast.operators.quality import landing_delay_minutes
from zonecast.sources.tables import commit_table, is_written, read_table, table_exists
from zonecast.streaming.hours import close_hours, hour_input, landed_hours


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing feed as a stream, with the schema stored in its Parquet files.

    ``files_per_batch`` bounds each micro-batch; with one landing file per
    delivery, a micro-batch is one delivery.
    """
    schema = spark.read.parquet(feed_dir).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_dir))


def _run(writer, query_name: str, processing_time: str | None):
    writer = writer.queryName(query_name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def ingest_clean_trips(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                       cfg: DemandConfig = DEFAULT_CONFIG, files_per_batch: int = 1,
                       processing_time: str | None = None):
    """Append every landed row that passes the cleaning rules to a Parquet table.

    The file sink records committed files in its own log, so readers of
    ``out_dir`` see each input row exactly once across stops and restarts;
    repeated input rows stay repeated.
    """
    cleaned = clean_trips(read_feed(spark, feed_dir, files_per_batch), cfg)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _run(writer, "ingest_clean_trips", processing_time)


def updates_writer(table_path: str):
    """A ``foreachBatch`` function that appends the new values of updated keys to a table.

    Each micro-batch (update mode) writes only the keys it touched, whatever the
    table holds.  ``read_latest`` returns the last value of every key.  A replayed
    batch appends the same values again, which changes nothing for readers.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_path)
    return write


def _latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__last"), F.max("batch_id").alias("batch_id"))
    return last.select(*keys, "__last.*", "batch_id")


def _current_updates(spark: SparkSession, table_path: str) -> DataFrame:
    """The compact rows, if there are any, and the updates since."""
    updates = spark.read.parquet(table_path)
    if not table_exists(spark, f"{table_path}_compact"):
        return updates
    compact = read_table(spark, f"{table_path}_compact")
    upto = compact.agg(F.max("batch_id")).first()[0]
    return compact.unionByName(updates if upto is None else updates.filter(F.col("batch_id") > upto))


def compact_updates(spark: SparkSession, table_path: str, keys: list[str]) -> None:
    """Store the current row of each key beside a table kept by ``updates_writer``.

    ``read_latest`` then reads these and only later updates.  Run it now and then,
    also while the stream runs: the last batch, which may still be written, is left out.
    """
    updates = _current_updates(spark, table_path)
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is not None:
        commit_table(_latest_updates(updates.filter(F.col("batch_id") < last), keys), f"{table_path}_compact")


def read_latest(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The current row of each key in a table kept by ``updates_writer``."""
    return _latest_updates(_current_updates(spark, table_path), keys).drop("batch_id")


def incremental_hourly_demand(spark: SparkSession, feed_dir: str, table_path: str,
                              checkpoint: str, cfg: DemandConfig = DEFAULT_CONFIG,
                              files_per_batch: int = 1, processing_time: str | None = None):
    """Keep hourly demand current as trip files land, late rows included.

    A streaming aggregate holds per (zone, hour) the count and the sums of
    fare and distance over every cleaned row landed so far; each micro-batch
    writes the new values of the keys it touched.  Means are therefore over
    all rows, not means of batch means.  Read the table with ``read_latest``.
    """
    cleaned = clean_trips(read_feed(spark, feed_dir, files_per_batch), cfg)
    totals = (cleaned.groupBy(F.col(ZONE), floor_to_hour(PICKUP).alias(HOUR))
              .agg(F.count(F.lit(1)).alias(COUNT),
                   F.sum(FARE).alias("__fare"), F.sum(DISTANCE).alias("__dist")))
    rows = totals.select(ZONE, HOUR, COUNT,
                         (F.col("__fare") / F.col(COUNT)).alias("avg_fare"),
                         (F.col("__dist") / F.col(COUNT)).alias("avg_distance"))
    writer = (rows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(updates_writer(table_path)))
    return _run(writer, "incremental_hourly_demand", processing_time)


def streaming_hourly_demand(spark: SparkSession, feed_dir: str, out_dir: str, late_dir: str,
                            checkpoint_root: str, cfg: DemandConfig = DEFAULT_CONFIG,
                            files_per_batch: int = 1, processing_time: str | None = None,
                            disorder_hours: float = 1.0):
    """Hourly demand that closes each hour after a fixed allowed lateness.

    A cleaned row counts for its (zone, hour) only if it landed no later than
    the end of that hour, read at the configured UTC offset, plus
    ``allowed_lateness_hours``.  The latest ``ingested_at`` of the landed records,
    valid or not, is the feed's clock (including any heartbeat records a feed
    sends while idle).  Once it passes an hour's closing instant, the hour's row
    is appended, final; read the rows with ``read_closed_hours``.  Rows landing
    too late go to a side table at ``late_dir``.  Returns the two streaming
    queries (closed hours, late rows).

    ``disorder_hours`` is how far landing times may run behind those of files read
    before.  It postpones closing by as much and changes no count.  A row that was
    in time for its hour but is read after that hour was closed ends the stream
    with an error, also in a stream that is kept running.
    """
    rows, on_time = landed_hours(read_feed(spark, feed_dir, files_per_batch), cfg)
    late_q = _run(rows.filter(~on_time).drop("__close_us").writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root}/late")
                  .option("path", late_dir), "late_trips", processing_time)

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = close_hours(batch, batch_id, f"{checkpoint_root}/hours", disorder_hours)
        if not is_written(spark, f"{out_dir}/batch_id={batch_id}"):
            closed.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    main_q = _run(hour_input(read_feed(spark, feed_dir, files_per_batch), cfg).writeStream
                  .option("checkpointLocation", f"{checkpoint_root}/closed").foreachBatch(write),
                  "closed_hours", processing_time)
    return main_q, late_q


def read_closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly demand that ``streaming_hourly_demand`` has closed so far."""
    return spark.read.parquet(out_dir).dropDuplicates([ZONE, HOUR]).select(*HOURLY_COLUMNS)


def _feature_writer(out_dir: str, cfg: DemandConfig):
    """Store the feature rows of newly closed hours.

    A batch's folder also holds the latest rows of each zone with running totals,
    so the next batch reads that one folder and not the whole history.
    """
    reach = max(*cfg.lags, *cfg.rolling_windows)
    upto = Window.partitionBy(ZONE).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {"total_rows": F.lit(1), "total_fare": F.col("avg_fare"), "total_distance": F.col("avg_distance"),
              "total_demand": F.col(COUNT)}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out_dir}/batch_id={batch_id}"
        if is_written(spark, folder):  # a replay after a stop: written rows stay as they are
            return
        series = batch.select(*HOURLY_COLUMNS, F.lit(True).alias("closed_now"),
                              *[F.lit(None).cast("double").alias(t) for t in totals])
        if batch_id:
            latest = F.row_number().over(Window.partitionBy(ZONE).orderBy(F.desc(HOUR)))
            series = series.union(
                spark.read.parquet(f"{out_dir}/batch_id={batch_id - 1}").dropDuplicates([ZONE, HOUR])
                .withColumn("__latest", latest).filter(F.col("__latest") <= reach)
                .select(*HOURLY_COLUMNS, F.lit(False), *totals))
        so_far = {t: F.coalesce(F.last(t, ignorenulls=True).over(upto), F.lit(0.0))
                  + F.coalesce(F.sum(F.when(F.col("closed_now"), own.cast("double"))).over(upto), F.lit(0.0))
                  for t, own in totals.items()}
        mean = lambda t: F.col(t) / F.col("total_rows")
        (series.withColumns({**calendar_columns(), **series_window_columns(cfg), **so_far})
         .withColumns({"zone_avg_fare": mean("total_fare"), "zone_avg_distance": mean("total_distance"),
                       "zone_avg_demand": mean("total_demand")})
         .select(*FEATURE_COLUMNS, "closed_now", *totals).write.mode("append").parquet(folder))
    return write


def streaming_features(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                       cfg: DemandConfig = DEFAULT_CONFIG, files_per_batch: int = 1,
                       processing_time: str | None = None, disorder_hours: float = 1.0):
    """Append a feature row for each zone-hour as it closes; read them with ``read_streamed_features``.

    Hours close as in ``streaming_hourly_demand``.  Features look at the zone's
    hours up to the row's own, so a written row never changes; the zone means
    include the row itself.  A zone's hours close in their order, however the feed
    is cut into batches.
    """
    store = _feature_writer(out_dir, cfg)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(close_hours(batch, batch_id, f"{checkpoint}/hours", disorder_hours), batch_id)

    writer = (hour_input(read_feed(spark, feed_dir, files_per_batch), cfg).writeStream
              .option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write))
    return _run(writer, "streaming_features", processing_time)


def read_streamed_features(spark: SparkSession, out_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature rows written so far; a zone's first ``max(lags)`` hours have none."""
    return (spark.read.parquet(out_dir).filter(F.col("closed_now") & (F.col("total_rows") > max(cfg.lags)))
            .dropDuplicates([ZONE, HOUR]).select(*FEATURE_COLUMNS))


def late_trip_monitor(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str,
                      cfg: DemandConfig = DEFAULT_CONFIG, files_per_batch: int = 1,
                      processing_time: str | None = None):
    """Per landing hour (UTC): rows landed, rows over the allowed lateness, rows without pickup."""
    late_min = cfg.allowed_lateness_hours * 60.0
    feed = read_feed(spark, feed_dir, files_per_batch)
    delay = landing_delay_minutes(cfg)
    counts = (feed.groupBy(instant_floor_hour(INGESTED).alias("landing_hour"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col(PICKUP).isNotNull() & (delay > late_min)).alias("n_late"),
                   F.count_if(F.col(PICKUP).isNull()).alias("n_no_pickup")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(updates_writer(table_path)))
    return _run(writer, "late_trip_monitor", processing_time)


def od_flow_counts(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str,
                   cfg: DemandConfig = DEFAULT_CONFIG, files_per_batch: int = 1,
                   processing_time: str | None = None):
    """Running cleaned-trip counts and fare totals per (pickup zone, drop-off zone, date)."""
    cleaned = clean_trips(read_feed(spark, feed_dir, files_per_batch), cfg)
    counts = (cleaned.groupBy(ZONE, DROPOFF_ZONE, wall_date(PICKUP).alias("pickup_date"))
              .agg(F.count(F.lit(1)).alias("n_trips"), F.sum(FARE).alias("total_fare")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(updates_writer(table_path)))
    return _run(writer, "od_flow_counts", processing_time)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(s.getPath().getName().startswith("landing_date=")
                                for s in fs.listStatus(p))


# Up to so many trips a micro-batch sends their hashes to all tasks, to leave out other trips before the shuffle.
_FEW_TRIPS = 500_000


def _trip_hashes() -> dict:
    """Two 64-bit hashes that are equal for copies of a trip only.

    A hash skips missing values, so which ones are missing is hashed as well.
    """
    columns = [F.col(c) for c in TRIP_IDENTITY_COLUMNS]
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return {"trip_hash": F.xxhash64(missing, *columns), "trip_hash_2": F.xxhash64(F.lit("second"), *columns, missing)}


def _mark_passed(seen: DataFrame, horizon_hours: int) -> DataFrame:
    """Flag landed trips without a copy that landed up to ``horizon_hours`` before them."""
    before = F.lag(INGESTED).over(Window.partitionBy(*_trip_hashes()).orderBy(INGESTED, "batch_id"))
    repeated = before >= F.col(INGESTED) - F.expr(f"INTERVAL {horizon_hours} HOURS")
    return seen.withColumn("passed", ~F.coalesce(repeated, F.lit(False)))


def _dedup_writer(out_dir: str, horizon_hours: int):
    columns, trip = list(TRIP_IDENTITY_COLUMNS), list(_trip_hashes())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = landed = batch.select(*columns, INGESTED).withColumns(
            {**_trip_hashes(), "batch_id": F.lit(batch_id).cast("long")})
        first_date, n_landed = batch.agg(
            F.to_date(F.min(INGESTED) - F.expr(f"INTERVAL {horizon_hours} HOURS")), F.count(F.lit(1))).first()
        if first_date is not None and _has_data(spark, out_dir):
            earlier = spark.read.parquet(out_dir).filter(
                (F.col("landing_date") >= F.lit(first_date)) & (F.col("batch_id") < batch_id)).select(
                *trip, INGESTED, "batch_id")
            if n_landed <= _FEW_TRIPS:
                earlier = earlier.join(F.broadcast(landed.select(*trip)), trip, "left_semi")
            seen = landed.unionByName(earlier, allowMissingColumns=True)
        (_mark_passed(seen, horizon_hours).filter(F.col("batch_id") == batch_id)
         .withColumns({c: F.when(F.col("passed"), F.col(c)) for c in columns})
         .withColumn("landing_date", F.to_date(INGESTED))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landing_date", "batch_id").parquet(out_dir))
    return write


def dedup_feed(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
               horizon_hours: int = 7 * 24, files_per_batch: int = 1,
               processing_time: str | None = None):
    """Pass each distinct trip once, at its first landing, dropping later copies.

    A row passes when no copy of the same trip (all columns but
    ``ingested_at`` equal, NULL equal to NULL) landed within the last
    ``horizon_hours``, whether that copy passed or not.  Landed trips are stored
    by landing date with a ``passed`` flag and two hashes; a copy keeps nothing
    else.  A micro-batch reads the hashes and landing times of the dates within
    the horizon and is shuffled once, together with them; a small one only with
    those of its own trips.  It overwrites only its own partitions, so a replayed
    batch neither repeats nor loses a trip.
    """
    feed = read_feed(spark, feed_dir, files_per_batch)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_dedup_writer(out_dir, horizon_hours)))
    return _run(writer, "dedup_feed", processing_time)


def read_dedup_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trips passed by ``dedup_feed``, without its own columns."""
    return spark.read.parquet(out_dir).filter("passed").select(*TRIP_IDENTITY_COLUMNS, INGESTED)


def surge_alerts(closed_hours: DataFrame, history: int = 24, min_history: int = 8,
                 min_count: int = 10, factor: float = 2.0) -> DataFrame:
    """Closed zone-hours with demand at least ``factor`` times the zone's recent mean.

    baseline is the mean count of up to ``history`` earlier rows of the zone;
    an alert needs ``min_history`` earlier rows and at least ``min_count`` trips.
    """
    w = Window.partitionBy(ZONE).orderBy(HOUR).rowsBetween(-history, -1)
    scored = closed_hours.select(ZONE, HOUR, COUNT,
                                 F.count(F.col(COUNT)).over(w).alias("__k"),
                                 F.avg(F.col(COUNT)).over(w).alias("baseline"))
    return (scored.filter((F.col("__k") >= min_history) & (F.col(COUNT) >= min_count)
                          & (F.col(COUNT) >= factor * F.col("baseline")))
            .select(ZONE, HOUR, COUNT, "baseline", (F.col(COUNT) / F.col("baseline")).alias("ratio")))
