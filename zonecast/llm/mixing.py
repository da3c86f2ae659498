"""Mix sources to target weights by hierarchical token budgets.

The columns in ``levels`` form a tree, such as domain, language, source.  A token
budget flows from the root to the leaves in proportion to weights.  A node can't
use more than its documents give in ``max_epochs`` passes; what it leaves goes to
its siblings first, and to its parent's siblings only when all of them are full.
Each leaf then takes its documents in a seeded order that differs from epoch to
epoch: whole epochs first, then a prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.tokens import token_count
from zonecast.session import checkpoint_dir

# The order within a leaf is cut into this many ranges, so that no leaf is ordered in one task.
ORDER_RANGES = 4096
# A leaf table of at most this many rows is sent to every task; a larger one is joined by shuffling.
BROADCAST_LEAVES = 100_000


def _row_key(id_col: str, text_col: str) -> Column:
    """The same for rows with equal ids and texts only."""
    return F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col))


def _order_key(row_key: Column, seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), row_key)


def _weight(path: list[Column], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight given for a path of names, 1 where none is given."""
    given = {k: w for k, w in weights.items() if len(k) == len(path)}
    if any(w < 0 for w in given.values()):
        raise ValueError("weights must not be negative")
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[x for k, w in given.items() for x in (F.array(*map(F.lit, k)), F.lit(float(w)))])
    known = F.array(*[F.coalesce(p, F.lit("")) for p in path])
    return F.coalesce(F.try_element_at(table, known), F.lit(1.0))


def _share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``room``.

    Nodes fill up in the order of room per weight.  Once the full ones are known,
    the others share the rest in proportion to their weights.
    """
    family = Window.partitionBy(*parent, "budget")
    upto = family.orderBy("ratio", F.col(name)).rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.when(F.col("weight") > 0, F.col("room") / F.nullif("weight", F.lit(0.0))).otherwise(float("inf"))
    full = (F.col("weight") > 0) & (
        F.sum("room").over(upto) + F.col("ratio") * (F.sum("weight").over(family) - F.sum("weight").over(upto))
        <= F.col("budget") * (1 + 1e-12))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    given = F.when(F.col("full"), F.col("room")).otherwise(
        F.coalesce(rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0)), F.lit(0.0)))
    return (nodes.withColumn("ratio", ratio).withColumn("full", full)
            .withColumn("given", F.least("room", F.greatest(F.lit(0.0), given)))
            .drop("ratio", "full", "budget", "weight").withColumnRenamed("given", "budget"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 target_tokens: int | None = None, max_epochs: int = 2) -> DataFrame:
    """``leaves`` (levels, ``tokens``) with a token ``budget`` each.

    ``target_tokens`` is the size of the mix, by default that of all leaves.
    """
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0 if target_tokens is None else target_tokens
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room")).withColumn(
            "weight", _weight([F.col(p) for p in path], weights))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        else:
            above = budgets.select(*[F.col(p).alias(f"up_{k}") for k, p in enumerate(parent)], "budget")
            same = [F.col(p).eqNullSafe(F.col(f"up_{k}")) for k, p in enumerate(parent)]
            nodes = nodes.join(above, same).select(*path, "room", "weight", "budget")
        budgets = _share_out(nodes, parent, path[-1])
    return budgets.select(*levels, (F.col("room") / max_epochs).cast("long").alias("tokens"), "budget")


def mix_plan(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
             target_tokens: int | None = None, max_epochs: int = 2, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per leaf: levels, ``tokens``, ``budget``, ``epochs``, ``last_key``, ``part_key`` and ``part_rows``.

    Every document of the leaf is taken ``epochs`` times, and once more if its
    order key in the next epoch is at most ``last_key`` (null: none is).  Of the
    repeated rows with ``part_key``, ``part_rows`` are taken once more.
    """
    checkpoint_dir(docs.sparkSession)
    names = [f"level_{k}" for k in range(len(levels))]
    rows = docs.select(*[F.col(c).cast("string").alias(n) for c, n in zip(levels, names)],
                       _row_key(id_col, text_col).alias("row"), token_count(F.col(text_col)).alias("tokens")).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    budgets = leaf_budgets(leaves, names, weights, target_tokens, max_epochs).withColumn(
        "epochs", F.coalesce(F.floor((F.col("budget") + 1e-6) / F.nullif("tokens", F.lit(0))), F.lit(0))).withColumn(
        "rest", F.col("budget") + 1e-6 - F.col("epochs") * F.col("tokens")).checkpoint()

    ordered = join_leaves(rows.withColumnRenamed("tokens", "own"), budgets, names, names).select(
        *names, "own", "rest", _order_key(F.col("row"), seed, F.col("epochs")).alias("key")).withColumn(
        "range", F.shiftright("key", 64 - (ORDER_RANGES.bit_length() - 1)))
    before = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy(*names, "range", "rest").agg(F.sum("own").alias("sum"), F.max("key").alias("top")).withColumn(
        "before", F.coalesce(F.sum("sum").over(before), F.lit(0))).checkpoint()
    whole = ranges.where(F.col("before") + F.col("sum") <= F.col("rest")).select(*names, F.col("top").alias("key"))
    cut = ranges.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest")))
    # Repeated rows share a key and are added up first.
    keys = join_leaves(ordered.drop("rest"), cut.select(*names, "range", "before", "rest"), [*names, "range"], [*names, "range"]).groupBy(
        *names, "range", "key", "before", "rest").agg(F.sum("own").alias("sum"), F.max("own").alias("own"))
    within = Window.partitionBy(*names, "range").orderBy("key")
    inside = keys.withColumn("upto", F.col("before") + F.sum("sum").over(within)).checkpoint()
    last = whole.union(inside.where("upto <= rest").select(*names, "key")).groupBy(*names).agg(F.max("key").alias("last_key"))
    left = F.floor((F.col("rest") - F.col("upto") + F.col("sum")) / F.nullif("own", F.lit(0))).cast("long")
    part = inside.where("upto > rest").groupBy(*names).agg(F.min(F.struct("key", left.alias("rows"))).alias("part")).where(
        "part.rows > 0").select(*names, F.col("part.key").alias("part_key"), F.col("part.rows").alias("part_rows"))
    plan = join_leaves(join_leaves(budgets, last, names, names, how="left"), part, names, names, how="left")
    return plan.select(*[F.col(n).alias(c) for n, c in zip(names, levels)], "tokens", "budget",
                       F.col("epochs").cast("long").alias("epochs"), "last_key", "part_key", "part_rows").checkpoint()


def join_leaves(rows: DataFrame, leaves: DataFrame, keys: Sequence[str], leaf_keys: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join on keys that may be null; the leaf side is broadcast only if it is counted to be small."""
    other = leaves.withColumnsRenamed({k: f"__leaf_{i}" for i, k in enumerate(leaf_keys)})
    if leaves.count() <= BROADCAST_LEAVES:
        other = F.broadcast(other)
    same = [F.col(k).cast(leaves.schema[j].dataType).eqNullSafe(F.col(f"__leaf_{i}"))
            for i, (k, j) in enumerate(zip(keys, leaf_keys))]
    return rows.join(other, same, how).drop(*[f"__leaf_{i}" for i in range(len(keys))])


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
        target_tokens: int | None = None, max_epochs: int = 2, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that make up the mix, a row as often as it is taken.

    The result has the columns of ``docs``.  ``weights`` maps a path of level
    values, such as ``("web",)`` or ``("web", "en")``, to its weight among its
    siblings; a path that isn't listed has weight 1, and weight 0 leaves a node
    out.  A null level value is a node of its own, listed as ``""``.  No leaf
    exceeds its budget, and it stays below it by less than the next document.
    Texts without a token cost nothing.  Ids may be null or repeated.  Rows that
    repeat both id and text are told apart by number only; for them the columns must
    be of types that can be grouped by.  An empty table gives an empty mix.
    """
    plan = mix_plan(docs, levels, weights, target_tokens, max_epochs, seed, id_col, text_col)
    mixed = plan.select(*levels, F.struct("epochs", "last_key", "part_key", "part_rows").alias("__mix"))
    own = [F.col(f"`{c}`") for c in docs.columns]
    placed = join_leaves(docs, mixed, levels, levels).withColumn(
        "__key", _order_key(_row_key(id_col, text_col), seed, F.col("__mix.epochs")))
    times = F.col("__mix.epochs") + F.coalesce((F.col("__key") <= F.col("__mix.last_key")).cast("long"), F.lit(0))
    taken = placed.withColumn("__times", times).where("__times > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*own)
    if plan.where("part_rows > 0").isEmpty():
        return taken
    # Equal rows collapse to one with their number, and each gives some of the rows still wanted.
    leaf = F.struct(*[F.col(f"`{c}`") for c in levels])
    alike = placed.where("__key = __mix.part_key").groupBy(
        F.struct(*own).alias("__row"), leaf.alias("__leaf"), "__key", F.col("__mix.part_rows").alias("__wanted")).agg(
        F.count("*").alias("__rows"))
    before = F.coalesce(F.sum("__rows").over(Window.partitionBy("__leaf", "__key").orderBy("__row").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    some = alike.withColumn("__take", F.least(F.col("__rows"), F.col("__wanted") - before)).where("__take > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__take")))).select("__row.*")
    return taken.union(some)
