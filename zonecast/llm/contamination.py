"""Find benchmark passages in documents by multi-pattern search over words.

Every run of ten words of a test item is a pattern.  The search looks at the last
three words of the place where a pattern could lie: a table says how many words it
may skip, as no pattern has these words there.  Where it may skip none, the first
and last words select a few patterns, and these are compared word by word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import work_root

WINDOW = 10
BLOCK = 3  # words that the table of skips is asked for
PIECE_WORDS = 4096  # long test items are cut, with an overlap, into pieces of this many words
TABLE_WORDS = 500_000  # test words in one set of tables; a task holds one set at a time
TEXT_WORDS = 500_000  # document words searched at a time, longer documents aside
STRETCH = 512  # each stretch of this many words is searched side by side with the others
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z as small letters."""
    return (text or b"").translate(_LETTERS).split()


class _Patterns:
    """Word runs of one length, as rows of word numbers."""

    def __init__(self, runs: np.ndarray) -> None:
        self.width = runs.shape[1]
        self.block = min(BLOCK, self.width)
        self.bits = max(8, int(runs.size).bit_length())
        self.skip = np.full(1 << self.bits, self.width - self.block + 1, dtype=np.int64)
        for last in range(self.block - 1, self.width):  # the smallest skip is written last
            self.skip[self._code(runs.ravel(), np.arange(last, runs.size, self.width))] = self.width - 1 - last
        keys = self._key(runs.ravel(), np.arange(self.width - 1, runs.size, self.width))
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.runs = keys[self.order], runs[self.order]

    def _mixed(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        code = np.zeros(len(last), dtype=np.uint64)
        for k in range(self.block):
            code = (code ^ words[last - k].astype(np.uint64)) * _MIX
            code ^= code >> np.uint64(32)
        return code

    def _code(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self._mixed(words, last) * _MIX >> np.uint64(64 - self.bits)).astype(np.int64)

    def _key(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._mixed(words, last) * _MIX + self._mixed(words, last - self.width + self.block)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last word of each occurrence, and the number of the pattern."""
        at = np.arange(self.width - 1, len(words), STRETCH)
        stop, places = np.minimum(at + STRETCH, len(words)), [at[:0]]
        while len(at):
            skip = self.skip[self._code(words, at)]
            places.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            at, stop = at[at < stop], stop[at < stop]
        at = np.concatenate(places)
        keys = self._key(words, at)
        row, end = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found, numbers = [at[:0]], [at[:0]]
        while (more := row < end).any():
            at, row, end = at[more], row[more], end[more]
            same = (self.runs[row] == words[at[:, None] + np.arange(1 - self.width, 1)]).all(axis=1)
            found.append(at[same])
            numbers.append(self.order[row[same]])
            row = row + 1
        return np.concatenate(found), np.concatenate(numbers)


class Passages:
    """Tables to search for the passages of some test items, given as names and words."""

    def __init__(self, items: list[str | None], texts: list[list[bytes]]) -> None:
        self.number = {w: k + 1 for k, w in enumerate({w: None for text in texts for w in text})}  # 0: no test word
        self.patterns, self.items = [], []
        runs: dict[int, list] = {}
        for item, text in zip(items, texts):
            width = min(WINDOW, len(text))
            if width:
                rows = np.lib.stride_tricks.sliding_window_view(self.numbers(text), width)
                runs.setdefault(width, []).append((item, rows))
        for parts in runs.values():
            distinct, which = np.unique(np.concatenate([rows for _, rows in parts]), axis=0, return_inverse=True)
            alone = {item: frozenset([item]) for item, _ in parts}
            owners: list[frozenset] = [frozenset()] * len(distinct)
            for k, item in zip(which.ravel().tolist(), (item for item, rows in parts for _ in rows)):
                owners[k] = owners[k] | alone[item] if owners[k] else alone[item]
            self.patterns.append(_Patterns(distinct))
            self.items.append(owners)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.int32, count=len(words))

    def search(self, texts: list[list[bytes]], first: np.ndarray, inside: np.ndarray, items: list[set]) -> None:
        """Mark what is ``inside`` a passage, text after text with a gap between, and add each text's ``items``."""
        words = np.zeros(len(inside), dtype=np.int32)
        for text, lo in zip(texts, first):
            words[lo: lo + len(text)] = self.numbers(text)
        for patterns, owners in zip(self.patterns, self.items):
            last, number = patterns.search(words)
            for k in range(patterns.width):
                inside[last - k] = True
            doc = np.searchsorted(first, last, "right") - 1
            for d, k in np.unique(np.stack([doc, number], axis=1), axis=0).tolist():
                items[d] |= owners[k]


def find_passages(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, spans, items`` for every row of ``docs``.

    A span ``first, last`` is a longest stretch of words, counted from 0, that lie in
    any passage of ten consecutive words of a test item; an item of fewer words is
    one passage.  ``items`` lists the items whose passages occur, as sorted strings.
    Case and punctuation do not matter.  Null and empty texts have no words.  Rows
    that repeat an item id are one item; an item without an id gives spans but is
    not listed.  Repeated documents are reported each.
    """
    spark = docs.sparkSession
    root = work_root(spark, "passages")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                for lo in range(0, max(len(words) - WINDOW + 1, min(1, len(words))), PIECE_WORDS):
                    piece = words[lo: lo + PIECE_WORDS + WINDOW - 1]
                    pieces.append((item, b" ".join(piece), len(piece)))
            yield pd.DataFrame(pieces, columns=["item", "piece", "n"])

    tests.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).mapInPandas(
        cut, "item string, piece binary, n long").write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    sets = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // TABLE_WORDS)

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        items = [None if pd.isna(x) else x for x in part["item"]]
        return pd.DataFrame({"part": [key[0]], "tables": [pickle.dumps(Passages(items, [p.split() for p in part["piece"]]))]})

    if sets:
        pieces.withColumn("part", F.pmod(F.xxhash64("item", "piece"), F.lit(sets))).groupBy("part").applyInPandas(
            build, "part long, tables binary").write.partitionBy("part").parquet(f"{root}/tables")

    def stored() -> Iterator[Passages]:
        store, base = fs.FileSystem.from_uri(root)
        there = store.get_file_info(fs.FileSelector(f"{base}/tables", recursive=True)) if sets else []
        for path in sorted(x.path for x in there if x.path.endswith(".parquet")):
            with store.open_input_file(path) as f:
                for tables in pq.ParquetFile(f).read(["tables"])["tables"]:
                    yield pickle.loads(tables.as_py())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = list(stored()) if sets == 1 else None

        def report(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
            n = np.array([len(t) for t in texts])
            first = np.cumsum([0, *(n[:-1] + 1)])
            inside, items = np.zeros(first[-1] + n[-1] + 1, dtype=bool), [set() for _ in texts]
            for passages in only or stored():
                passages.search(texts, first, inside, items)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], inside]).view(np.int8))).reshape(-1, 2)
            doc = np.searchsorted(first, edge[:, 0], "right") - 1
            spans: list[list] = [[] for _ in texts]
            for d, (lo, hi) in zip(doc, (edge - first[doc][:, None]).tolist()):
                spans[d].append({"first": lo, "last": hi - 1})
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(n, pa.int64()),
                pa.array(spans, pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))),
                pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))], ["id", "n_words", "spans", "items"])

        ids, texts, held = [], [], 0
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1)):
                ids.append(id_.as_py())
                texts.append(words_of(text.as_py()))
                held += len(texts[-1])
                if held >= TEXT_WORDS or len(texts) >= 10_000:
                    yield report(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield report(ids, texts)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        search, "id long, n_words long, spans array<struct<first: long, last: long>>, items array<string>").withColumnRenamed(
        "id", id_col)
