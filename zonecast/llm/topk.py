"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

Vectors are cut into segments.  From a segment's mean and deviation follows the
largest inner product, and so the least distance, that it can have with another
one.  The bounds are refined from one segment to many, and exact scores are only
computed for candidates that may still beat a query's k-th best score.

Candidates stay where they are stored.  Every task reads the queries from the
shared folder, block after block, and reports what its own candidates add.  A
first search in a small share of the candidates gives each query a score to
beat; every further search covers a share 16 times as large, up to all of them.
The rows reported by each search then follow the number of queries alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.vectors import matrix, usable
from zonecast.session import work_root

QUERY_BLOCK = 4096  # queries in memory at once
CANDIDATE_NUMBERS = 2**21  # components of candidates in memory at once
FIRST_SEARCH = 8192  # candidates in the first search, at most about
GROWTH = 16
SEGMENTS = (1, 4, 16)


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Each segment's mean and deviation, times the root of its length.

    The inner product of two such rows is an upper bound of that of the vectors:
    the means' part is exact, and the rest is at most the product of deviations.
    """
    cuts = np.array_split(np.arange(x.shape[1]), min(segments, x.shape[1]))
    root = np.sqrt([len(c) for c in cuts])
    mean = np.stack([x[:, c].mean(axis=1) for c in cuts], axis=1)
    spread = np.stack([x[:, c].std(axis=1) for c in cuts], axis=1)
    return np.concatenate([mean * root, spread * root], axis=1)


def best_in_block(q_ids: np.ndarray, q: np.ndarray, floors: np.ndarray, ids: np.ndarray, x: np.ndarray,
                  k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, equal scores by smaller id, itself left out.

    Candidates below a query's floor are left out too; a floor of minus infinity admits all.
    """
    levels = [(_statistics(q, s), _statistics(x, s)) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.abs(q).max() * np.abs(x).max() * x.shape[1])
    found = []
    for i in range(len(q)):
        left = np.flatnonzero(ids != q_ids[i])
        if not len(left):
            continue
        coarse = (levels[0][1] @ levels[0][0][i])[left]
        floor = floors[i]
        if floor == -np.inf:
            # The most promising candidates give a k-th best score that the others have to reach.
            first = left[np.argpartition(-coarse, min(4 * k, len(left) - 1))[: 4 * k]]
            scores = x[first] @ q[i]
            floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        left = left[coarse >= floor - slack]
        for own, others in levels[1:]:
            left = left[_products(others, left, own[i]) >= floor - slack]
        scores = _products(x, left, q[i])
        left, scores = left[scores >= floor - slack], scores[scores >= floor - slack]
        best = np.lexsort((ids[left], -scores))[:k]
        found.append(pd.DataFrame({"query_id": q_ids[i], "id": ids[left[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def _products(x: np.ndarray, rows: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x[rows] @ y``, without a copy of ``x`` where most rows are asked for."""
    return (x @ y)[rows] if 4 * len(rows) > len(x) else x[rows] @ y


def _stored_queries(folder: str) -> Iterator[pd.DataFrame]:
    store, base = fs.FileSystem.from_uri(folder)
    for path in sorted(f.path for f in store.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet")):
        with store.open_input_file(path) as f:
            for batch in pq.ParquetFile(f).iter_batches(QUERY_BLOCK):
                yield batch.to_pandas()


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` largest inner products of each query.

    Ties go to the smaller id.  A candidate with the query's own id is left out.
    Vectors that are null, empty or hold a null or non-finite component take no
    part, and only vectors of equal length are compared.  A query with fewer
    than ``k`` candidates gets them all; an empty table gives no rows.  Scores are exact as long as they are
    whole numbers below 2**53.  Rows that repeat an id are candidates of their
    own, and a repeated query id is asked once, with its least vector.
    """
    spark = candidates.sparkSession
    root = work_root(spark, "top_k")
    plain = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(
        "array<double>").alias("x")).where(F.col("id").isNotNull() & usable(F.col("x")))
    asked = plain(queries).groupBy("id").agg(F.min("x").alias("x"))
    given = plain(candidates)

    def searcher(folder: str, single: bool):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            kept = list(_stored_queries(folder)) if single else None

            def report(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                rows = pd.concat(held)
                blocks = [(dim, part["id"].to_numpy(), matrix(part["x"])) for dim, part in rows.groupby(rows["x"].map(len))]
                for block in kept or _stored_queries(folder):
                    size = block["x"].map(len)
                    for dim, ids, x in blocks:
                        own = block[size == dim]
                        if len(own):
                            yield best_in_block(own["id"].to_numpy(), matrix(own["x"]), own["floor"].to_numpy(), ids, x, k)

            held, numbers = [], 0
            for batch in batches:
                held.append(batch)
                numbers += int(batch["x"].map(len).sum())
                if numbers >= CANDIDATE_NUMBERS:
                    yield from report(held)
                    held, numbers = [], 0
            if numbers:
                yield from report(held)
        return search

    share = 1
    total = given.count()
    while total > share * FIRST_SEARCH:
        share *= GROWTH
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    floors = asked.select("id", F.lit(float("-inf")).alias("floor")).limit(0)
    asked.write.parquet(f"{root}/asked")
    asked = spark.read.parquet(f"{root}/asked")
    single = asked.count() <= QUERY_BLOCK
    while True:
        folder = f"{root}/share-{share}"
        asked.join(floors, "id", "left").select("id", "x", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")).write.parquet(
            folder)
        part = given if share == 1 else given.where(F.pmod(F.xxhash64("id", "x"), F.lit(share)) == 0)
        best = part.mapInPandas(searcher(folder, single), "query_id long, id long, score double").withColumn(
            "rank", rank).where(F.col("rank") <= k)
        if share == 1:
            return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
        share //= GROWTH
