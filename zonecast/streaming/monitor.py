"""Compare stored forecasts with demand as its hours close, and tell when a zone's error has grown.

What a batch leaves behind, open hours and each zone's running error, lies in a
folder of its own, so that the next batch reads one folder and a batch that is run
again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import COUNT, DEFAULT_CONFIG, HOUR, ZONE, DemandConfig
from zonecast.sources.tables import is_written
from zonecast.streaming.hours import closing_instant, count_open_hours, hour_input
from zonecast.streaming.jobs import _run, read_feed

COMPARED = f"{ZONE} long, {HOUR} timestamp_ntz, forecast double, actual_count long, error double, grown boolean"


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest usable forecast of each zone-hour; NULL and NaN are not usable."""
    return forecasts.filter(F.col("forecast").isNotNull() & ~F.isnan("forecast")).groupBy(
        F.col(ZONE).cast("long").alias(ZONE), HOUR).agg(F.max_by("forecast", "issued_at").alias("forecast"))


def watch_errors(due: DataFrame, learn: int, slack: float, limit: float) -> DataFrame:
    """Each zone's compared hours and, in a row without an hour, its running error after them.

    ``due`` holds such rows too: what is new, and the running error so far, if any.
    The mean error of the first ``learn`` hours is the usual one.  From then on, what
    errors exceed ``slack`` times the usual one by adds up, never below zero.  Beyond
    ``limit`` times the usual error the zone's error has grown, and it starts anew.
    """
    def watch(held: Column, row: Column) -> Column:
        state = lambda n, total, excess, grown: F.struct(
            n.alias("n"), total.alias("total"), excess.alias("excess"), grown.alias("grown"))
        usual = F.greatest(held["total"] / F.lit(learn), F.lit(0.5))
        over = held["excess"] + row["error"] - F.lit(slack) * usual
        excess = F.when((over > 0) & ~F.isnan(over), over).otherwise(F.lit(0.0))
        return (F.when(held["n"] < learn, state(held["n"] + 1, held["total"] + row["error"], held["excess"], held["grown"]))
                .when(excess > F.lit(limit) * usual,
                      state(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0), F.array_append(held["grown"], row[HOUR])))
                .otherwise(state(held["n"], held["total"], excess, held["grown"])))

    running = {"n": "long", "total": "double", "excess": "double"}
    start = F.struct(*[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in running.items()],
                     F.array().cast("array<timestamp_ntz>").alias("grown"))
    hour = F.when(F.col(HOUR).isNotNull(), F.struct(HOUR, "forecast", "actual_count", "error"))
    zones = due.groupBy(ZONE).agg(F.sort_array(F.collect_list(hour)).alias("hours"), *[F.max(c).alias(c) for c in running])
    return zones.select(ZONE, "hours", F.aggregate("hours", start, watch).alias("held")).select(
        ZONE, "held", F.explode(F.concat("hours", F.array(F.lit(None)))).alias("row")).select(
        ZONE, "row.*", F.array_contains("held.grown", F.col(f"row.{HOUR}")).alias("grown"),
        *[F.when(F.col("row").isNull(), F.col(f"held.{c}")).alias(c) for c in running])


def monitor_forecasts(spark: SparkSession, feed_dir: str, forecasts: DataFrame, root: str, cfg: DemandConfig = DEFAULT_CONFIG,
                      learn: int = 168, slack: float = 1.25, limit: float = 24.0, files_per_batch: int = 1,
                      processing_time: str | None = None, disorder_hours: float = 1.0):
    """Store each forecast zone-hour beside its demand once the hour closes; see ``watch_errors`` for ``grown``.

    Demand is what had landed when the hour closed, ``allowed_lateness_hours`` after
    its end; a zone-hour without trips has none.  Results are read with
    ``read_comparison`` and ``read_alerts``.  A stopped run goes on where it was, and
    how the feed is cut into batches changes nothing.  A trip that lands more than
    ``disorder_hours`` out of order, after its hour was closed, ends the stream with an error.
    """
    expected = current_forecasts(forecasts)
    closes = closing_instant(F.col(HOUR), cfg)
    state = f"{COMPARED}, n long, total double, excess double"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, now = count_open_hours(batch, batch_id, root, disorder_hours)
        compared, alerts = (f"{root}/{name}/batch_id={batch_id}" for name in ("compared", "alerts"))
        if not is_written(spark, compared):
            closed = spark.read.parquet(f"{root}/open/batch_id={batch_id}").dropDuplicates([ZONE, HOUR]).select(
                F.col(ZONE).cast("long").alias(ZONE), HOUR, F.col(COUNT).alias("actual_count"))
            due = expected.filter((closes >= before) & (closes < now)).join(closed, [ZONE, HOUR], "left").na.fill(
                0, ["actual_count"]).withColumn("error", F.abs(F.col("forecast") - F.col("actual_count")))
            if batch_id:
                due = due.unionByName(spark.read.parquet(f"{root}/compared/batch_id={batch_id - 1}").filter(
                    F.col(HOUR).isNull()).dropDuplicates([ZONE]).drop("grown"), allowMissingColumns=True)
            else:
                due = due.withColumns({c: F.lit(None).cast("double") for c in ("n", "total", "excess")})
            watch_errors(due, learn, slack, limit).write.mode("append").parquet(compared)
        if not is_written(spark, alerts):
            spark.read.schema(state).parquet(compared).filter("grown").dropDuplicates([ZONE, HOUR]).drop(
                "n", "total", "excess").write.mode("append").parquet(alerts)

    writer = hour_input(read_feed(spark, feed_dir, files_per_batch), cfg).writeStream.option(
        "checkpointLocation", f"{root}/progress").foreachBatch(write)
    return _run(writer, "monitor_forecasts", processing_time)


def read_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every closed zone-hour with a forecast: forecast, actual count, error and whether the zone's error has grown."""
    return spark.read.schema(COMPARED).parquet(f"{root}/compared").drop("batch_id").filter(
        F.col(HOUR).isNotNull()).dropDuplicates([ZONE, HOUR])


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The zone-hours at which a zone's error was found to have grown."""
    return spark.read.schema(COMPARED).parquet(f"{root}/alerts").drop("batch_id").dropDuplicates([ZONE, HOUR])
