"""Vectors as whole numbers, for arithmetic that is exact in any order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest component taken, so that squares and sums of whole numbers fit 64 bits.
LARGEST = 2.0**14


def on_grid(vectors: DataFrame, scale: int = 64, offset: int = 0) -> DataFrame:
    """vec_id and ``x``, the vector's components as floor(scale * c) + offset.

    Rows whose ``embedding`` is null, or has a component that is null, not
    finite or beyond 16,384 in size, are left out."""
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))
    return vectors.where(whole).select("vec_id", x.alias("x"))


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
