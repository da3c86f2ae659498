"""Write pages to WARC archives with an index, and read chosen records back by byte range.

Every record is a gzip member of its own, so that it can be read alone.  The
index lists the archive, offset and length of each record with its URL and
digest.  Of equal payloads one is stored, and the others refer to it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30  # a task begins another archive beyond this size
READ_BYTES = 8 << 20  # most that is read at once, longer records aside
READ_GAP = 64 << 10  # unwanted bytes that are read over rather than skipped by a new request
SPLIT_BYTES = 16 << 20  # archives are read in parallel in stretches of this size
INDEX = ("archive string, offset long, length long, id long, url string, digest string, record_type string, "
         "refers_to long")


def _urn(id_: int | None) -> str:
    return f"<urn:page:{'' if id_ is None else id_}>"


def _head(kind: str, id_: int | None, url: str | None, digest: str, date: str, length: int, more: str = "") -> bytes:
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {_urn(id_)}\r\nWARC-Target-URI: {uri}\r\n"
            f"WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {length}\r\n\r\n").encode()


def _member(*parts: bytes) -> bytes:
    gz = zlib.compressobj(1, wbits=31)
    return b"".join([*map(gz.compress, parts), gz.flush()])


def _response(id_: int | None, url: str | None, digest: str, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _member(_head("response", id_, url, digest, date, len(http) + len(payload)), http, payload, b"\r\n\r\n")


def _revisit(id_: int | None, url: str | None, digest: str, first: int, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    more = (f"WARC-Refers-To: {_urn(first)}\r\n"
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    return _member(_head("revisit", id_, url, digest, date, len(http), more), http, b"\r\n\r\n")


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write a record per row under ``root`` and return the stored index.

    Among rows whose payloads are equal and have at least ``least_bytes`` bytes,
    that with the largest id is written whole and the others as revisits of it.
    A null payload is an empty one; a null id or URL stays null in the index.
    Rows that repeat both id and payload are all written whole.  ``root`` must be
    a folder that every executor can write, given as a path or URI.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids = [None if pd.isna(x) else int(x) for x in b["id"]]
            yield pd.DataFrame({"id": b["id"], "url": b["url"], "digest": b["digest"], "record": [
                _response(*x, date) for x in zip(ids, b["url"], b["digest"], b["payload"])]})

    # Compressed before they are dealt out by digest, so that the shuffle carries what is stored.
    records = rows.mapInPandas(compress, "id long, url string, digest string, record binary").join(
        first, "digest", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        out, name = None, ""
        try:
            for b in batches:
                found = []
                for id_, url, digest, record, first_id in zip(b["id"], b["url"], b["digest"], b["record"], b["first"]):
                    id_ = None if pd.isna(id_) else int(id_)
                    again = not pd.isna(first_id) and id_ != int(first_id)
                    if again:
                        record = _revisit(id_, url, digest, int(first_id), date)
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated task leaves the first one's archive unlisted
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    found.append((name, out.tell(), len(record), id_, url, digest,
                                  "revisit" if again else "response", int(first_id) if again else None))
                    out.write(record)
                yield pd.DataFrame(found, columns=["archive", "offset", "length", "id", "url", "digest",
                                                   "record_type", "refers_to"]).astype(
                    {"id": "Int64", "refers_to": "Int64"})
        finally:
            if out is not None:
                out.close()

    store, base = fs.FileSystem.from_uri(root)
    store.create_dir(base, recursive=True)
    records.mapInPandas(write, INDEX).write.parquet(f"{root}/index")
    return spark.read.schema(INDEX).parquet(f"{root}/index")


def _field(head: str, name: str) -> str | None:
    found = re.search(rf"^{name}: (.*?)\r?$", head, re.M)
    return found and found[1]


def _page(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def parse_record(member: bytes) -> tuple:
    """``id, url, record_type, refers_to, digest, payload`` of one gzip member; a revisit has no payload."""
    raw = zlib.decompress(member, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    head = head.decode()
    kind = _field(head, "WARC-Type")
    block = rest[: int(_field(head, "Content-Length"))]
    return (_page(_field(head, "WARC-Record-ID")), _field(head, "WARC-Target-URI"), kind,
            _page(_field(head, "WARC-Refers-To")), _field(head, "WARC-Payload-Digest").removeprefix("sha1:"), None if kind == "revisit" else block.partition(b"\r\n\r\n")[2])


def read_records(index: DataFrame, root: str) -> DataFrame:
    """``id, url, record_type, refers_to, digest, payload`` of the records listed in ``index``.

    Any subset of the index will do.  Entries are sorted by place, and those that
    lie close together are fetched in one read.  The number of tasks follows the
    records' bytes.  A revisit has the digest of the payload it stands for.
    """
    stretch = F.floor(F.col("offset") / SPLIT_BYTES)
    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES))
    places = index.select("archive", "offset", "length").repartition(tasks, "archive", stretch).sortWithinPartitions(
        "archive", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for archive, group in batch.groupby("archive"):
                at, length = group["offset"].to_numpy(), group["length"].to_numpy()
                end = at + length
                with store.open_input_file(f"{base}/{archive}") as f:
                    lo = 0
                    while lo < len(at):
                        hi = lo + 1
                        while hi < len(at) and at[hi] - end[hi - 1] <= READ_GAP and end[hi] - at[lo] <= READ_BYTES:
                            hi += 1
                        data = f.read_at(int(end[hi - 1] - at[lo]), int(at[lo]))
                        found = [parse_record(data[a - at[lo]: e - at[lo]]) for a, e in zip(at[lo:hi], end[lo:hi])]
                        yield pd.DataFrame(found, columns=["id", "url", "record_type", "refers_to", "digest", "payload"]).astype(
                            {"id": "Int64", "refers_to": "Int64"})
                        lo = hi

    return places.mapInPandas(read, "id long, url string, record_type string, refers_to long, digest string, payload binary")
