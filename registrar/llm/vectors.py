"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for a vector that has components, all of them present and finite."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows of ``vectors(id, vector, ...)`` that can be compared, and the length of their vectors.

    Rows without an id or a usable vector go, and so do vectors of another length than
    that of the smallest id.  The length is 0 when no row is left.
    """
    good = vectors.where(F.col("id").isNotNull() & is_usable(F.col("vector")))
    size = good.agg(F.min_by(F.size("vector"), "id")).first()[0] or 0
    return good.where(F.size("vector") == size), size


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of vectors of one length as a matrix of doubles."""
    rows = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)
