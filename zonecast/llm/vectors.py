"""What the vector operators share: which vectors take part, and how they look to NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with at least one component and none null or non-finite."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(x) > 0) & ~bad, F.lit(False))


def matrix(vectors: Sequence) -> np.ndarray:
    """Vectors of one length as the rows of a double-precision matrix."""
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)
