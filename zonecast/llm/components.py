"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _star_to_smaller(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node it knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _star_among_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").where("v <> m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node of ``links``; ``root`` is its component's smallest node.

    Two star operations alternate until the links no longer change, which takes
    a number of rounds that grows with the logarithm of the component size.
    A node with very many neighbours is only ever aggregated or joined, never
    gathered.  Each round is checkpointed, so a lost executor costs one round.
    Links with a null end, and links of a node to itself, are ignored; an empty
    table gives an empty result.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before = _fingerprint(edges)
    while before[0]:
        edges = _star_among_smaller(_star_to_smaller(edges)).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
