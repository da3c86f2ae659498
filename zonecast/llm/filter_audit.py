"""How quality filters interact: what each removes in every order they could be applied in.

A document fails a set of filters, its mask.  In an order of filters it is removed
by the first one in its mask.  With all orders numbered alphabetically, the orders
in which a mask is removed at a given step form a few unbroken ranges.  So a count
is added where a range begins and taken off where it ends, and one running sum over
the orders gives what every step of every order removes.
"""

from __future__ import annotations

from itertools import groupby, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")
COPY = "E"


def text_rules(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),  # repetitive
        "C": 100 * capitals > 5 * F.length(text),  # shouting
        "D": text.rlike("[#$%&*|]"),  # markup or code
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """``part, mask, n, good, toxic``: documents by the filters they fail, of them those labelled good or toxic.

    The lowest bits of ``mask`` stand for ``text_rules`` in their order, the next one
    for ``E``: the text is that of a document with a smaller id, in any part.  A row
    without an id counts as the largest; of rows that repeat both id and text, one
    is no copy.  A null part is the part ``""``.  If labels repeat an id, one
    row with ``quality = 1`` or ``toxic = 1`` is enough.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rules = text_rules(text)
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(rules.values())]
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"))
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    kind = ["part", "is_good", "is_toxic"]
    # Copies collapse before they meet, so a text repeated very often is no large group.
    alike = rows.join(known, "id", "left").select("id", "digest", "mask", "part", flag("is_good"), flag("is_toxic")).groupBy(
        "digest", "mask", *kind).agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id")).alias("least"))
    own = F.struct("least", *kind)
    first = (own == F.min(own).over(Window.partitionBy("digest"))).cast("long")
    split = alike.withColumn("first", first).select(*kind, F.inline(F.array(
        F.struct(F.col("mask"), F.col("first").alias("n")),
        F.struct((F.col("mask") + (1 << len(rules))).alias("mask"), (F.col("n") - F.col("first")).alias("n")))))
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def removal_ranges(filters: int) -> np.ndarray:
    """Rows ``mask, step, begin, end``: the orders, numbered alphabetically, in which a mask goes at a step."""
    orders = list(permutations(range(filters)))
    ranges = []
    for mask in range(1, 1 << filters):
        begin = 0
        for step, run in groupby(next(k for k, f in enumerate(order) if mask >> f & 1) for order in orders):
            end = begin + len(list(run))
            ranges.append((mask, step, begin, end))
            begin = end
    return np.array(ranges).T


def audit_orders(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """A row per part, order of the filters and step, with the columns of ``AUDIT``.

    ``counts`` has the columns of ``failure_counts``; bit k of a mask stands for the
    k-th letter of ``names``, which is in alphabetical order and has at most seven.
    ``removed`` counts documents removed at the step, ``good_lost`` and ``toxic_lost``
    those of them with that label; ``kept`` is what is left after it.  ``redundant``
    failed the step's filter but were gone before, ``unique_fails`` fail no other
    filter.  ``shapley`` adds up what the filter removes in all orders.
    An empty table gives an empty result.
    """
    if len(names) > 7 or list(names) != sorted(set(names)):
        raise ValueError("names must be at most seven letters in alphabetical order")
    orders = np.array(list(permutations(range(len(names)))))
    spelled = ["".join(names[f] for f in order) for order in orders]
    mask, step, begin, end = removal_ranges(len(names))
    holds = np.arange(1 << len(names))[:, None] >> np.arange(len(names)) & 1

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        by_mask = np.zeros((1 << len(names), 3), dtype=np.int64)
        by_mask[part["mask"]] = part[["n", "good", "toxic"]]
        change = np.zeros((len(names), len(orders) + 1, 3), dtype=np.int64)
        np.add.at(change, (step, begin), by_mask[mask])
        np.subtract.at(change, (step, end), by_mask[mask])
        removed, good, toxic = change.cumsum(axis=1)[:, :-1].transpose(2, 1, 0)  # by order and step
        fails, alone = by_mask[:, 0] @ holds, by_mask[1 << np.arange(len(names)), 0]
        total = np.zeros(len(names), dtype=np.int64)
        np.add.at(total, orders, removed)
        return pd.DataFrame({
            "part": part["part"].iloc[0], "filter_order": np.repeat(spelled, len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (by_mask[:, 0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": total[orders].ravel()})

    return counts.groupBy("part").applyInPandas(audit, AUDIT)
