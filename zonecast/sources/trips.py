"""Reading the trip feed, with a check of the columns the demand job needs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import DISTANCE, FARE, PICKUP, ZONE
from zonecast.functions.time import wall_from_micros, wall_to_instant
from zonecast.sources.tables import parquet_files

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_TIMESTAMP = (T.TimestampNTZType, T.TimestampType)
_FLOATING = (T.FloatType, T.DoubleType)

# The four columns the demand job reads, with the kind of type each needs.
REQUIRED_TRIP_COLUMNS = (
    (ZONE, "integral", _INTEGRAL),
    (PICKUP, "timestamp", _TIMESTAMP),
    (FARE, "numeric", _NUMERIC),
    (DISTANCE, "numeric", _NUMERIC),
)

# Names and types of the trip table's columns, in order.
TRIP_COLUMNS = {
    "VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double", "trip_distance": "double", "RatecodeID": "double", "store_and_fwd_flag": "string",
    "PULocationID": "int", "DOLocationID": "int", "payment_type": "bigint", "fare_amount": "double", "extra": "double",
    "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double",
    "total_amount": "double", "congestion_surcharge": "double", "Airport_fee": "double", "ingested_at": "timestamp",
}


class SchemaError(ValueError):
    """The trip feed lacks a required column or carries it with an unusable type."""


def check_trip_schema(df: DataFrame) -> None:
    """Raise ``SchemaError`` naming every missing or mistyped required column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, kind, types in REQUIRED_TRIP_COLUMNS:
        if name not in fields:
            problems.append(f"{name} is missing (needs a {kind} type)")
        elif not isinstance(fields[name], types):
            problems.append(
                f"{name} has type {fields[name].simpleString()}, needs a {kind} type"
            )
    if problems:
        raise SchemaError("trip feed is not usable: " + "; ".join(problems))


def read_trips(spark: SparkSession, path: str, check: bool = True, time_zone: str = "UTC") -> DataFrame:
    """Read raw trips from Parquet; by default fail fast on an unusable schema.

    The read is lazy: Catalyst later prunes it to the columns a query uses and
    pushes the cleaning bounds into the Parquet scan.  Pickup times are wall
    clock; a feed that stores them as instants has them read in ``time_zone``,
    whatever the session's time zone is.
    """
    df = spark.read.parquet(path)
    if check:
        check_trip_schema(df)
    if dict(df.dtypes).get(PICKUP) == "timestamp":
        df = df.withColumn(PICKUP, wall_from_micros(F.unix_micros(F.from_utc_timestamp(PICKUP, time_zone))))
    return df


def _layouts(spark: SparkSession, files: list[str]) -> list[tuple[list[str], list[str], list[str]]]:
    """Files with equal schemas, their columns, and those columns that hold instants in nanoseconds.

    Tasks read the files' footers; one row for each file comes back.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    schema = pq.read_schema(f).remove_metadata()
                found.append({"path": path, "layout": schema.to_string(), "columns": schema.names, "instants": [
                    c.name for c in schema if pa.types.is_timestamp(c.type) and c.type.unit == "ns" and c.type.tz]})
            yield pa.RecordBatch.from_pylist(found, pa.schema({
                "path": pa.string(), "layout": pa.string(), "columns": pa.list_(pa.string()), "instants": pa.list_(pa.string())}))

    rows = spark.createDataFrame([(f,) for f in files], "path string").mapInArrow(
        read, "path string, layout string, columns array<string>, instants array<string>").collect()
    by_layout: dict[str, tuple[list[str], list[str], list[str]]] = {}
    for r in sorted(rows):
        by_layout.setdefault(r.layout, ([], r["columns"], r.instants))[0].append(r.path)
    return list(by_layout.values())


def _conformed(column: Column, held: T.DataType, wanted: str, utc_offset_hours: int, instant: bool = False) -> Column:
    """A file's column in the type of the trip table.

    Whole numbers stand for nanoseconds in times, of the wall clock or since 1970 in
    UTC if they are an ``instant``.
    """
    if not wanted.startswith("timestamp") or held.typeName() == wanted:
        return column.cast(wanted)
    if isinstance(held, T.TimestampNTZType):
        return wall_to_instant(column, utc_offset_hours)
    if isinstance(held, T.LongType):
        micros = F.call_function("div", column, F.lit(1000)) - (column % 1000 < 0).cast("long")
        to_wall = wanted == "timestamp_ntz"
        if instant == to_wall:
            micros += F.lit((utc_offset_hours if to_wall else -utc_offset_hours) * 3_600_000_000)
    elif isinstance(held, T.TimestampType):
        micros = F.unix_micros(column) + F.lit(utc_offset_hours * 3_600_000_000)
    else:
        return column.cast(wanted)
    return wall_from_micros(micros) if wanted == "timestamp_ntz" else F.timestamp_micros(micros)


def read_mixed_trips(spark: SparkSession, paths: Iterable[str], utc_offset_hours: int = -5) -> DataFrame:
    """Trip files of differing layouts as one table with the columns and types of ``TRIP_COLUMNS``.

    ``paths`` are files or folders of Parquet files.  Columns are matched by name
    whatever their order and case; one that a file lacks is NULL, and further ones
    are left out.  Times may be wall clock, in microseconds or nanoseconds, or
    instants, which are read at ``utc_offset_hours``.  Every row is kept.  Raises
    ``SchemaError`` naming the file if one lacks a column the demand job needs.

    Files of one layout are scanned together.
    """
    files = [f for p in paths for f in parquet_files(spark, p)]
    if not files:
        raise FileNotFoundError("no trip files found")
    # In a session of its own, so that the setting changes no other read.
    reader = spark.newSession()
    reader.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    tables = []
    for files, columns, instants in _layouts(spark, files):
        missing = [name for name, *_ in REQUIRED_TRIP_COLUMNS if name.lower() not in {c.lower() for c in columns}]
        if missing:
            raise SchemaError(f"trip file {files[0]} lacks {', '.join(missing)}")
        df = reader.read.parquet(*files)
        held = {f.name.lower(): f for f in df.schema.fields}
        tables.append(df.select(*[
            (_conformed(F.col(f"`{held[name.lower()].name}`"), held[name.lower()].dataType, kind, utc_offset_hours,
                        held[name.lower()].name in instants)
             if name.lower() in held else F.lit(None).cast(kind)).alias(name)
            for name, kind in TRIP_COLUMNS.items()]))
    return reduce(DataFrame.union, tables)


def trip_schema_report(df: DataFrame) -> DataFrame:
    """One row per required column: present, type_ok, n_null, n_nan.

    All counts come from a single aggregation pass over the feed.  ``n_nan``
    is 0 for non-floating types; both counts are NULL for an absent column.
    """
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for name, _kind, _types in REQUIRED_TRIP_COLUMNS:
        if name not in fields:
            continue
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        if isinstance(fields[name], _FLOATING):
            aggs.append(F.count_if(F.isnan(F.col(name))).alias(f"{name}__nan"))
    counts = df.agg(*aggs) if aggs else spark.range(1).select()
    rows = []
    for name, _kind, types in REQUIRED_TRIP_COLUMNS:
        present = name in fields
        type_ok = present and isinstance(fields[name], types)
        if present:
            n_null = F.col(f"{name}__null")
            n_nan = (F.col(f"{name}__nan") if isinstance(fields[name], _FLOATING)
                     else F.lit(0).cast("long"))
        else:
            n_null = F.lit(None).cast("long")
            n_nan = F.lit(None).cast("long")
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(present).alias("present"),
            F.lit(type_ok).alias("type_ok"),
            n_null.cast("long").alias("n_null"),
            n_nan.cast("long").alias("n_nan"),
        ))
    return counts.select(F.inline(F.array(*rows)))
