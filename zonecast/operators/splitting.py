"""Chronological train / validation / test split of the feature table.

Ratios apply to the distinct hours, not to rows, so all zones of one hour land
in the same split.  The cut positions are taken as binary double products, as
``floor(n * ratio)``: with n = 720 and ratio 0.70 that is 503, not the 504 a
decimal product would give.

The distinct hours of the table are bounded by the covered time span (8,784
a year), not by the data volume, so gathering them into one sorted array is
cheap; the cutoffs then reach the rows as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_CONFIG, HOUR, ZONE, DemandConfig


def check_ratios(train_ratio: float, val_ratio: float) -> None:
    """Raise ValueError unless both ratios are >= 0 and their sum is < 1."""
    if not (train_ratio >= 0 and val_ratio >= 0 and train_ratio + val_ratio < 1):
        raise ValueError(
            f"split ratios must be >= 0 and sum to less than 1, got "
            f"train_ratio={train_ratio}, val_ratio={val_ratio}"
        )


def split_cutoffs(features: DataFrame, train_ratio: float | None = None,
                  val_ratio: float | None = None,
                  cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: n_hours, train_end, val_end.

    train_end = H[floor(n * train_ratio)], val_end = H[floor(n * (train_ratio +
    val_ratio))] over the ascending distinct hours H.  Both are NULL when the
    table is empty.
    """
    train_ratio = cfg.train_ratio if train_ratio is None else train_ratio
    val_ratio = cfg.val_ratio if val_ratio is None else val_ratio
    check_ratios(train_ratio, val_ratio)
    both = train_ratio + val_ratio  # binary double sum, as in plain Python
    hours = features.agg(F.sort_array(F.collect_set(HOUR)).alias("hours"))
    n = F.size("hours")

    def at(ratio: float) -> Column:
        pos = F.floor(n.cast("double") * F.lit(float(ratio))).cast("int")
        return F.get(F.col("hours"), pos)

    return hours.select(
        n.cast("long").alias("n_hours"),
        at(train_ratio).alias("train_end"),
        at(both).alias("val_end"),
    )


def split_label(train_end: Column, val_end: Column) -> Column:
    """'train' before train_end, 'val' up to val_end, 'test' from val_end on."""
    h = F.col(HOUR)
    return (F.when(h < train_end, F.lit("train"))
            .when(h < val_end, F.lit("val"))
            .otherwise(F.lit("test")))


def label_splits(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """All feature columns plus ``split``; the cutoffs enter as scalar subqueries."""
    train_end = cutoffs.select("train_end").scalar()
    val_end = cutoffs.select("val_end").scalar()
    return features.withColumn("split", split_label(train_end, val_end))


def temporal_split(features: DataFrame, train_ratio: float | None = None,
                   val_ratio: float | None = None,
                   cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label every feature row with its split (see ``split_cutoffs``)."""
    return label_splits(features, split_cutoffs(features, train_ratio, val_ratio, cfg))


def split_frames(labelled: DataFrame) -> dict[str, DataFrame]:
    """The three splits as separate DataFrames without the label column."""
    cols = [c for c in labelled.columns if c != "split"]
    return {s: labelled.filter(F.col("split") == s).select(*cols) for s in ("train", "val", "test")}


def split_summary(labelled: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Always three rows: split, n_rows, start_hour, end_hour.

    Inner bounds are the cutoffs themselves; the outer bounds are the first
    and last feature hour.  All bounds are NULL for an empty table.
    """
    train_end = cutoffs.select("train_end").scalar()
    val_end = cutoffs.select("val_end").scalar()
    totals = labelled.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "val").alias("n_val"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.min(HOUR).alias("first_hour"),
        F.max(HOUR).alias("last_hour"),
    )
    nonempty = F.col("first_hour").isNotNull()
    te = F.when(nonempty, train_end)
    ve = F.when(nonempty, val_end)
    def row(name: str, n: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(name).alias("split"), F.col(n).alias("n_rows"),
                        start.alias("start_hour"), end.alias("end_hour"))

    return totals.select(F.inline(F.array(
        row("train", "n_train", F.col("first_hour"), te),
        row("val", "n_val", te, ve),
        row("test", "n_test", ve, F.col("last_hour")),
    )))


def order_by_hour(features: DataFrame) -> DataFrame:
    """The feature table in time order, hour then zone."""
    return features.orderBy(HOUR, ZONE)
