"""Groups of texts that share most of their five-word runs, by banded MinHash.

For each of many hash functions a text keeps the least hash of its word runs; two
texts agree on one with a probability equal to the Jaccard similarity of their
runs.  Texts that agree on a whole band of hashes are linked.  At a similarity of
0.8 that happens to 99.9% of pairs, at 0.3 to 2%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.session import checkpoint_dir

WORDS, BANDS, ROWS = 5, 24, 6
_RANDOM = np.random.default_rng(42)
_FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_keys(text: str | None) -> np.ndarray:
    """A signed 64-bit key for each band of the text; none if it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.int64)
    words = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(WORDS, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + words[k: k + len(runs)]
    runs = ((runs ^ (runs >> np.uint64(32))) * _MIX >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, (1 << 32) - 1, dtype=np.uint32)
    for lo in range(0, len(runs), 1024):
        np.minimum(least, (runs[lo: lo + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + column
    return keys.view(np.int64)


def near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``node, root`` for the ``xxhash64`` of every text that has a near copy; near copies share a root."""
    checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])),
                 pa.array(np.concatenate([np.empty(0, dtype=np.int64), *keys]))], ["node", "band"])

    bands = docs.select(F.xxhash64(text_col).alias("node"), F.col(text_col).cast("string")).mapInArrow(
        run, "node long, band long").distinct().checkpoint()
    # Linked to the least text of the band, so that a large group costs no more than its size.
    least = bands.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = bands.join(least, "band").where("node <> least").select("node", "least").distinct()
    return connected_components(links, "node", "least")
