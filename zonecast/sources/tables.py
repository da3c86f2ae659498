"""Tables that are replaced atomically.

A stored table is a folder holding one sub-folder per written version and a
small ``_committed`` pointer naming the current one::

    hourly_demand/
        _committed                 -> "v-20240104T101500-3f2a9c1e"
        v-20240104T101500-3f2a9c1e/part-*.parquet
        v-20240105T090000-77b0d2aa/part-*.parquet

A writer first writes a complete new version with Spark, then swaps the
pointer with a single rename.  A reader follows the pointer.  A job that is
stopped midway therefore leaves the previous version in place, never a mix of
old and new rows, and a rerun simply writes another version.  It also allows a
job to read a table and replace it in the same run (a merge into a store).

Old versions are not removed here: they belong to earlier runs, and how long
to keep them is a retention decision for whoever operates the store
(``versions`` lists them).  A folder without ``_committed`` is read as a plain
Parquet table, so the given input tables and outside files can be read the
same way.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_committed"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm, _conf, p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else line.strip()


def _write_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Write the pointer next to its final place, then rename it over the old one."""
    write_marker(spark, f"{root}/{POINTER}", version)


def committed_version(spark: SparkSession, root: str) -> str | None:
    """Name of the current version of a committed table, or None."""
    return _read_text(spark, f"{root}/{POINTER}")


def table_exists(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds a committed table."""
    return committed_version(spark, root) is not None


def versions(spark: SparkSession, root: str) -> list[str]:
    """All version folders under a committed table, oldest first."""
    jvm, _conf, p, fs = _jvm_fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("v-"))


def is_written(spark: SparkSession, path: str) -> bool:
    """True if a Spark write of the folder ``path`` was completed."""
    _jvm, _conf, p, fs = _jvm_fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files at or below ``path``, without hidden ones, in order of their names."""
    _jvm, _conf, p, fs = _jvm_fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next().getPath()
        if f.getName().endswith(".parquet") and not f.getName().startswith(("_", ".")):
            found.append(f.toString())
    return sorted(found)


def commit_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Returns the version name.  The write is a normal Spark Parquet write of
    a fresh folder; the commit is the pointer rename.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    _write_pointer(df.sparkSession, root, version)
    return version


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a committed table, or a plain Parquet path."""
    version = committed_version(spark, root)
    if version is None:
        return spark.read.parquet(root)
    return spark.read.parquet(f"{root}/{version}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a one-line text file (a progress or commit marker)."""
    parent, name = path.rsplit("/", 1)
    jvm, conf, _p, fs = _jvm_fs(spark, parent)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(parent))
    tmp = jvm.org.apache.hadoop.fs.Path(f"{parent}/.{name}.{uuid.uuid4().hex}")
    final = jvm.org.apache.hadoop.fs.Path(path)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, final, options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker written by ``write_marker``, or None if absent."""
    return _read_text(spark, path)


def input_version(spark: SparkSession, path: str) -> str:
    """Names the present state of an input: its path, files, bytes and time of change."""
    _jvm, _conf, p, fs = _jvm_fs(spark, path)
    held = fs.getContentSummary(p)
    return f"{path} {held.getFileCount()} {held.getLength()} {fs.getFileStatus(p).getModificationTime()}"
