"""Near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Unit vectors are projected on many random directions.  In each direction only the
far ends are kept, where few unrelated vectors meet but similar ones stay
together.  Every kept projection is the centre of a window, and each pair of
vectors counts the windows it shares.  Pairs with a count that similar vectors
almost always reach are compared exactly.

A projection of a pair with cosine ``c`` on a Gaussian direction is a pair of
standard normal numbers with correlation ``c``, whatever the data are.  The
chance of a shared window follows from that, and so does the number of
directions in which similar vectors almost always share enough windows.

With more vectors the ends are cut off further out and more directions are used,
so that an end holds about as many unrelated vectors whatever the table's size.
The collisions to count then grow with the rows, and not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.vectors import matrix, usable
from zonecast.session import checkpoint_dir

WINDOW = 1.0  # largest difference of two projections that share a window
SEED = 11
COLLISIONS = 2  # windows that a pair has to share before it is compared exactly
WIDEST_END = 0.02  # share of the vectors at an end of a direction in small tables
DIRECTION_BLOCK = 4096  # directions held in memory at once
TASK_PROJECTIONS = 2**28  # projections computed by one task


def shared_window(cosine: float, tail: float, window: float = WINDOW) -> float:
    """Chance that two unit vectors share a window at one given end of a direction."""
    normal = lambda z: (1 + erf(z / sqrt(2))) / 2
    spread = sqrt(1 - cosine**2)
    grid = np.linspace(tail, tail + 8, 4001)
    inner = [exp(-p * p / 2) / sqrt(2 * pi) * max(0.0, (
        normal((p + window - cosine * p) / spread) - normal((max(tail, p - window) - cosine * p) / spread)))
        for p in grid]
    return float(np.sum(inner) * (grid[1] - grid[0]))


def plan_directions(vectors: int, end_length: float, cosine: float, recall: float) -> tuple[float, int]:
    """Where to cut off the ends, and how many directions to use.

    An end holds about ``end_length`` of so many unrelated vectors.  A pair with
    this cosine shares ``COLLISIONS`` windows or more with probability ``recall``.
    """
    tail = -NormalDist().inv_cdf(min(WIDEST_END, end_length / max(1, vectors)))
    low, high = 0.0, 100.0  # the mean of a Poisson number that is large enough that often
    while high - low > 1e-6:
        mean = (low + high) / 2
        term, fewer = exp(-mean), 0.0
        for count in range(COLLISIONS):
            fewer += term
            term *= mean / (count + 1)
        low, high = (mean, high) if fewer > 1 - recall else (low, mean)
    return tail, ceil(high / (2 * shared_window(cosine, tail)))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = 0.9, end_length: float = 8.0, recall: float = 0.97) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``.  No other pair is linked, and a pair exactly at the limit is
    found with probability ``recall``, a closer one more surely.  Equal vectors are
    compared once and always linked.  ``component_id`` is the smallest id
    reachable by links, and the row with that id is ``kept``.  A vector that is
    null, empty, zero or holds a null or non-finite component has no link.  Only
    vectors of equal length are compared.  A row without an id has a null
    ``component_id``, is not kept and links with nothing.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    x = F.col("x")
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    good = rows.where(F.col("id").isNotNull() & usable(x)).withColumn("norm", norm).where(
        (F.col("norm") > 0) & (F.col("norm") < float("inf")))
    # -0.0 and 0.0 are one value; copies of a vector share one row from here on.
    distinct = good.withColumn("x", F.transform(x, lambda v: v + F.lit(0.0))).groupBy("x", "norm").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    count = distinct.count()
    tail, directions = plan_directions(count, end_length, min_cosine, recall)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, group in batch.groupby(batch["x"].map(len)):
                unit = (matrix(group["x"]) / group["norm"].to_numpy()[:, None]).astype(np.float32)
                node = group["node"].to_numpy()
                for first in range(0, directions, DIRECTION_BLOCK):
                    width = min(DIRECTION_BLOCK, directions - first)
                    block = np.random.default_rng([SEED, dim, first]).standard_normal((dim, width), dtype=np.float32)
                    for lo in range(0, len(unit), 1024):
                        p = unit[lo: lo + 1024] @ block
                        row, col = np.nonzero((p > tail) | (p < -tail))
                        value = p[row, col]
                        yield pd.DataFrame({
                            "list": (dim * directions + first + col) * 2 + (value > 0), "at": np.abs(value),
                            "node": node[lo + row]})

    ends = distinct.select("node", "x", "norm").repartition(
        ceil((count + 1) * directions / TASK_PROJECTIONS), "node").mapInPandas(
        project, "list long, at float, node long").checkpoint()
    a, b = ends.toDF("list", "at_a", "a"), ends.toDF("list", "at_b", "b")
    pairs = a.join(b, "list").where((F.col("a") < F.col("b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= WINDOW)).groupBy(
        "a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= COLLISIONS).select("a", "b")
    side = lambda name: distinct.select(F.col("node").alias(name), F.col("x").alias(f"x_{name}"),
                                        F.col("norm").alias(f"norm_{name}"), F.col("copies").alias(f"copies_{name}"))
    dot = F.aggregate(F.zip_with("x_a", "x_b", lambda u, v: u * v), F.lit(0.0), lambda s, v: s + v)
    links = pairs.join(side("a"), "a").join(side("b"), "b").where(
        dot / (F.col("norm_a") * F.col("norm_b")) >= min_cosine).select("a", "b", "copies_a", "copies_b").checkpoint()

    degree = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).union(
        links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("others"))
    classes = distinct.select("node", "x", "copies").join(degree, "node", "left").join(
        connected_components(links, "a", "b"), "node", "left").select(
        "x", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    found = good.withColumn("x", F.transform(x, lambda v: v + F.lit(0.0))).select("id", "x").join(classes, "x").select(
        "id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("id").isNotNull() & usable(x) & (norm > 0) & (norm < float("inf")),
                                   F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return found.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
