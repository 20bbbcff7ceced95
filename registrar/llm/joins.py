"""Joins of long texts with short lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many rows of a few numbers each, some tens of MB, are sent to every executor.
BROADCAST_ROWS = 2_000_000


def small_side(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark narrow, stored ``keys`` for broadcast if they are few, which saves a shuffle of the texts.

    Beyond ``limit`` rows they are left to Spark's shuffled joins, with the same result.
    """
    return F.broadcast(keys) if keys.limit(limit + 1).count() <= limit else keys
