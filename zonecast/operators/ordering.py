"""Explicit, distributed row positions for ordered reports.

Stored tables are unordered; a report that needs positions gets them here.
``with_row_numbers`` avoids a global window (which would pull every row into
one task): rows are numbered within each value of the first ordering column,
and the running total of rows under smaller values gives each its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import checkpoint_dir


def with_row_numbers(df: DataFrame, order: list[str], name: str = "row_num") -> DataFrame:
    """Append 1-based positions of ``df`` in ascending order of the named columns.

    The columns must give a total order, and the first one should have many
    values with few rows each.  ``df`` is computed once and stored, as it is read
    for the counts and for the rows.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    first, rest = order[0], order[1:] or order
    earlier = Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(first).count().select(
        F.col(first).alias("__first"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__offset"))
    within = F.row_number().over(Window.partitionBy(first).orderBy(*rest))
    return (rows.withColumn(name, within)
            .join(offsets, F.col(first).eqNullSafe(F.col("__first")))
            .withColumn(name, (F.col(name) + F.col("__offset")).cast("long"))
            .drop("__first", "__offset"))
