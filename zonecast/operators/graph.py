"""Weighted PageRank and communities of zones in the network of cleaned trips.

Edges are trip counts between zones, aggregated once from the trips with a
partial aggregate.  The graph is then bounded by the zone ids (at most
265 x 265 edges), and the iterations run as DataFrame joins.  PageRank's lineage
is cut with a reliable checkpoint every second iteration, which is also when
convergence is checked.  The rank table is zone-sized, so each write is
small, and keeping the plan between checkpoints short saves far more
planning time than the extra writes cost.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_CONFIG, DROPOFF_ZONE, ZONE, DemandConfig
from zonecast.session import checkpoint_dir, work_root


def trip_edges(cleaned: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """src -> dst trip counts for drop-off zones inside the valid range."""
    do = F.col(DROPOFF_ZONE)
    return (cleaned.filter((do >= cfg.zone_min) & (do <= cfg.zone_max))
            .groupBy(F.col(ZONE).alias("src"), do.alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 2) -> DataFrame:
    """Stationary rank per zone; ranks sum to 1.

    Each node passes ``damping`` of its rank to its successors in proportion
    to edge weight; the rank of nodes without out-edges is spread evenly over
    all nodes, and ``1 - damping`` is spread evenly too.

    Every iteration reads the previous ranks once: a left join of ranks to
    the transition table yields one contribution per edge, and one row with a
    NULL target for each node without out-edges.  A grouped sum per target
    then carries the dangling mass in its NULL row, which a window over the
    node-sized result (at most one row per zone) spreads to every node.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = (edges.select(F.col("src").alias("zone"))
             .union(edges.select(F.col("dst").alias("zone"))).distinct()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("zone").cast("int"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (edges.join(out_w, on="src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))).checkpoint()
    zero = nodes.select("zone", F.lit(0.0).alias("c"))
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        contrib = (ranks.join(trans, ranks["zone"] == trans["src"], "left")
                   .select(F.col("dst").alias("zone"),
                           F.when(F.col("src").isNull(), F.col("rank"))
                           .otherwise(F.col("rank") * F.col("p")).alias("c")))
        summed = zero.unionByName(contrib).groupBy("zone").agg(F.sum("c").alias("inflow"))
        dangling = F.sum(F.when(F.col("zone").isNull(), F.col("inflow"))).over(Window.partitionBy())
        spread = summed.withColumn("dangling", F.coalesce(dangling, F.lit(0.0)))
        return spread.filter(F.col("zone").isNotNull()).select(
            "zone",
            (F.lit(teleport) + F.lit(damping) * (F.col("inflow") + F.col("dangling") / F.lit(float(n))))
            .alias("rank"))

    previous = nodes.select("zone", F.lit(1.0 / n).alias("rank")).checkpoint()
    ranks = previous
    for it in range(1, max_iter + 1):
        ranks = step(ranks)
        if it % check_every == 0 or it == max_iter:
            ranks = ranks.checkpoint()
            delta = (ranks.alias("a").join(previous.alias("b"), on="zone")
                     .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
            previous = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still changed by {delta} after {max_iter} iterations")
    return ranks.select(F.col("zone").cast("int").alias("zone"), "rank")


def communities(edges: DataFrame) -> DataFrame:
    """Zones grouped so that more trips stay within groups than chance would keep there.

    Groups start as single zones and merge while that raises modularity, the share of
    trips inside groups less the share expected if trips only kept each zone's total.
    In a round each group chooses the partner with the most trips between them for
    those expected, the smaller id if several have, and pairs that choose each other
    merge.  Choosing by this ratio, and not by the gain, keeps large groups from
    being everyone's choice, which would allow one merge a round.  Direction is ignored.

    Returns ``zone``, ``community`` (its smallest zone), ``n_zones`` and
    ``inside_share``, the share of the community's trip ends whose other end is inside.
    """
    spark, root = edges.sparkSession, work_root(edges.sparkSession, "communities")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # A table read back has its true size; estimates carried through the joins of all rounds explode.
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    links = stored(edges.select("src", "dst", "w").union(edges.select("dst", "src", "w")).groupBy("src", "dst").agg(
        F.sum("w").alias("w")), "links")
    members = links.select(F.col("src").alias("zone"), F.col("src").alias("community")).distinct()
    total = F.lit(links.agg(F.sum("w")).first()[0])
    for turn in itertools.count():
        degree = links.groupBy("src").agg(F.sum("w").alias("k"))
        ratio = F.col("w") * total / (F.col("k") * F.col("k_dst"))
        best = (links.filter("src <> dst").join(degree, "src").join(degree.toDF("dst", "k_dst"), "dst")
                .withColumn("ratio", ratio).filter("ratio > 1")
                .groupBy("src").agg(F.max_by("dst", F.struct("ratio", -F.col("dst"))).alias("dst")))
        pairs = best.join(best.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"]).filter("src > dst")
        merged = stored(degree.select("src").join(pairs, "src", "left").select(
            F.col("src").alias("old"), F.coalesce("dst", "src").alias("new")), f"merged-{turn}")
        if merged.filter("old <> new").isEmpty():
            break
        links = stored(links.join(merged.toDF("src", "a"), "src").join(merged.toDF("dst", "b"), "dst")
                       .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), f"links-{turn}")
        members = stored(members.join(merged.toDF("community", "new"), "community").select(
            "zone", F.col("new").alias("community")), f"members-{turn}")
    inside = links.groupBy(F.col("src").alias("community")).agg(
        (F.sum(F.when(F.col("src") == F.col("dst"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("inside_share"))
    size = members.groupBy("community").agg(F.count(F.lit(1)).alias("n_zones"))
    return members.join(size, "community").join(inside, "community").select("zone", "community", "n_zones", "inside_share")
