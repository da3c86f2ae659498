"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint holds, for each of 64 bits, the majority among the
hashes of its word shingles, so similar texts get fingerprints that differ in
few bits.  A 64-bit fingerprint is cut into ``max_bits + 2`` blocks: two
fingerprints at most ``max_bits`` apart agree on at least two whole blocks.
Fingerprints are therefore joined on every pair of blocks, and the candidates'
Hamming distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.session import checkpoint_dir

HASH_SEED = 42
# A block shared by more fingerprints than this is searched by one-bit neighbours instead of pairs.
CROWDED_BLOCK = 64
_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), dtype=np.int64)
    # 255 hashes at a time, so that eight byte-wide counters fit in one 64-bit sum.
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts)
        counts[:, bit] = packed.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned SimHash of one text; 0 if it has no word.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    text with fewer than ``words`` words is one shingle.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[k:] for k in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         dtype=np.uint64, count=len(found) - width + 1)
    majority = _bit_counts(hashes) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 3) -> DataFrame:
    """``id, fingerprint`` (signed 64-bit) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        run, "id long, fingerprint long")


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints with the ``root`` of their component."""
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").withColumn(
        "root", F.coalesce("root", "fingerprint")).drop("node")


def _blocks(max_bits: int) -> list[int]:
    """Signed masks of the block pairs that close fingerprints are joined on."""
    n = max_bits + 2
    edges = [round(64 * k / n) for k in range(n + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect every two ``fingerprint`` values at most ``max_bits`` apart.

    ``prints`` holds distinct values.  Blocks shared by few values are joined and
    verified pair by pair.  In a crowded block that would grow with the square of
    its size, so its values are grouped by every value at most ``max_bits / 2``
    bits away (an exact cover for an even ``max_bits``); each such group is small
    and all of it is linked to its least member.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    keys = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for k, mask in enumerate(_blocks(max_bits))])).alias("key")).select("fingerprint", "key.*")
    crowded = keys.groupBy("block", "bits").count().where(F.col("count") > CROWDED_BLOCK).drop("count")
    calm = keys.join(crowded, ["block", "bits"], "left_anti")
    left = calm.withColumnRenamed("fingerprint", "a")
    right = calm.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["block", "bits"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).select("a", "b")

    single = [1 << k for k in range(64)]
    flips = [0, *(x for n in range(1, max_bits // 2 + 1) for x in map(sum, combinations(single, n)))]
    masks = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x) for x in flips])
    near = (keys.join(crowded, ["block", "bits"], "left_semi").select("fingerprint").distinct()
            .select("fingerprint", F.explode(masks).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")))
    least = near.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "centre").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the smallest
    id reachable through links between fingerprints at most ``max_bits`` apart,
    the row's own included.  Null and empty texts have fingerprint zero and are
    linked like any other.  Rows with equal texts always share a component, also
    if they repeat an id.  A row with a null id is kept with the component of its
    text, which is null if no row of it has an id.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    rooted = _rooted(distinct, max_bits)
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Columns stay as they are.  Unlike texts all stay, also if their ids are null or
    repeated.  A row without an id stays only if no row of its group has one; among
    equal ids the text with the smallest hash stays.
    """
    checkpoint_dir(docs.sparkSession)
    # The hash of the text tells rows apart where ids don't.
    marked = docs.withColumn("__hash", F.xxhash64(text_col))
    prints = fingerprints(marked, "__hash", text_col, words).distinct().checkpoint()
    rooted = _rooted(prints.select("fingerprint").distinct().checkpoint(), max_bits)
    first = marked.groupBy("__hash").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))).alias("first"))
    kept = first.join(prints.withColumnRenamed("id", "__hash"), "__hash").join(rooted, "fingerprint").groupBy(
        "root").agg(F.min(F.struct("first", "__hash")).alias("kept")).select(
        F.col("kept.first.id").alias("__kept_id"), F.col("kept.__hash").alias("__kept_hash"))
    same = (F.col("__hash") == F.col("__kept_hash")) & F.col(id_col).eqNullSafe(F.col("__kept_id"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__hash"]).drop("__hash")
