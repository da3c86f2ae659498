"""Pack documents into fixed-length training sequences, best fit first.

A text longer than a sequence is cut into full sequences and a remainder.  The
remainders are packed from the longest down, each into the fullest sequence that
still has room for it and holds no other text of its source or of its group of
duplicates.  A large table is dealt out to shards at random, and the search for the
fullest sequence stays within a shard; every text is packed all the same.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.minhash import near_copies
from zonecast.llm.tokens import token_count, tokens
from zonecast.session import checkpoint_dir

# Texts packed together in one task.  Twice as many save about one sequence in a hundred.
SHARD_TEXTS = 16_000
# A source or group with more than this share of a shard gets an index of the bins without it.
COMMON_SHARE = 0.02
PLACEMENT = "sequence_id long, position int, id long, start long, tokens long"


class _Bins:
    """Open bins ordered by the room left; a bit per size says which sizes exist."""

    def __init__(self) -> None:
        self.sizes = 0
        self.by_size: dict[int, dict[int, None]] = {}

    def add(self, bin_: int, room: int) -> None:
        self.by_size.setdefault(room, {})[bin_] = None
        self.sizes |= 1 << room

    def remove(self, bin_: int, room: int) -> None:
        del self.by_size[room][bin_]
        if not self.by_size[room]:
            self.sizes ^= 1 << room

    def tightest(self, size: int, marks: int, held: list[int]) -> int | None:
        """The bin with the least room of at least ``size`` that holds none of ``marks``."""
        larger = self.sizes >> size
        while larger:
            step = (larger & -larger).bit_length() - 1
            for bin_ in self.by_size[size + step]:
                if not held[bin_] & marks:
                    return bin_
            larger ^= 1 << step
        return None


def best_fit(sizes: np.ndarray, sources: list, groups: list, capacity: int) -> np.ndarray:
    """The bin of each text of 1 to ``capacity`` tokens; a null source or group conflicts with none."""
    found = Counter(("source", s) for s in sources if s is not None)
    found.update(("group", g) for g in groups if g is not None)
    bit = {x: 1 << k for k, (x, n) in enumerate(found.most_common()) if n > 1}
    marks = [bit.get(("source", s), 0) | bit.get(("group", g), 0) for s, g in zip(sources, groups)]
    common = {bit[x]: _Bins() for x, n in found.items() if n > max(1, COMMON_SHARE * len(sizes))}

    every, held, room = _Bins(), [], []
    placed = np.empty(len(sizes), dtype=np.int64)
    for k in np.argsort(-sizes, kind="stable"):
        size, own = int(sizes[k]), marks[k]
        where = next((bins for mark, bins in common.items() if own & mark), every)
        bin_ = where.tightest(size, own, held)
        if bin_ is None:
            bin_ = len(held)
            held.append(0)
            room.append(capacity)
        else:
            every.remove(bin_, room[bin_])
            for mark, bins in common.items():
                if not held[bin_] & mark:
                    bins.remove(bin_, room[bin_])
        held[bin_] |= own
        room[bin_] -= size
        every.add(bin_, room[bin_])
        for mark, bins in common.items():
            if not held[bin_] & mark:
                bins.add(bin_, room[bin_])
        placed[k] = bin_
    return placed


def pack(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", group_col: str | None = None) -> DataFrame:
    """``sequence_id, position, <id_col>, start, tokens``: a row for each piece of text.

    ``start`` is the piece's first token within its document.  Pieces of one
    sequence add up to at most ``capacity`` tokens and come from different sources
    and groups of duplicates; without ``group_col`` equal texts and near copies form
    a group.
    Every token of every row is placed once, in ``piece_texts`` form recoverable
    as text.  Null and empty texts have no token and get no row.  A null source
    conflicts with nothing.  Rows that repeat an id are packed as they are.
    """
    checkpoint_dir(docs.sparkSession)
    group = F.xxhash64(text_col) if group_col is None else F.xxhash64(group_col)
    known = F.col(text_col if group_col is None else group_col).isNotNull()
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), token_count(F.col(text_col)).alias("tokens"),
        F.when(F.col(source_col).isNotNull(), F.xxhash64(source_col)).alias("source"),
        F.when(known, group).alias("duplicates")).where("tokens > 0").checkpoint()
    shards = max(1, -(-rows.count() // SHARD_TEXTS))
    # Numbered rows of a stored table: as many in each shard, whatever the ids and copies are.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    if group_col is None:
        dealt = dealt.join(near_copies(docs, text_col), F.col("duplicates") == F.col("node"), "left").withColumn(
            "duplicates", F.coalesce("root", "duplicates")).drop("node", "root")

    def place(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["tokens", "id", "duplicates"], ignore_index=True)
        total = texts["tokens"].to_numpy()
        full, rest = total // capacity, total % capacity
        short = np.flatnonzero(rest)
        plain = lambda c: [None if pd.isna(x) else x for x in texts[c].iloc[short]]
        bins = best_fit(rest[short], plain("source"), plain("duplicates"), capacity)
        by = np.argsort(bins, kind="stable")
        position = np.arange(len(by)) - np.searchsorted(bins[by], bins[by])
        cut = np.repeat(np.arange(len(texts)), full)
        start = (np.arange(len(cut)) - np.repeat(np.cumsum(full) - full, full)) * capacity
        first_cut = bins.max() + 1 if len(bins) else 0
        own = short[by]
        return pd.DataFrame({
            "sequence_id": np.concatenate([bins[by], first_cut + np.arange(len(cut))]) * shards + key[0],
            "position": np.concatenate([position, np.zeros(len(cut), dtype=np.int64)]),
            "id": pd.concat([texts["id"].iloc[own], texts["id"].iloc[cut]], ignore_index=True),
            "start": np.concatenate([full[own] * capacity, start]),
            "tokens": np.concatenate([rest[own], np.full(len(cut), capacity)])})

    return dealt.groupBy("shard").applyInPandas(place, PLACEMENT).withColumnRenamed("id", id_col)


def piece_texts(docs: DataFrame, placed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``placed`` with the ``piece`` of text each row stands for; ids in ``docs`` must be unique."""
    texts = docs.select(id_col, tokens(F.col(text_col)).alias("__tokens"))
    piece = F.array_join(F.slice("__tokens", F.col("start").cast("int") + 1, F.col("tokens").cast("int")), "")
    return placed.join(texts, id_col).withColumn("piece", piece).drop("__tokens")
