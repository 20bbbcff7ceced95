"""Interval self-join: pairs of overlapping intervals that share a key.

The join is an equi-join on the key columns with a residual overlap test, so
Spark plans a sort-merge (or broadcast) join on the keys and never a nested
loop.  Pairs grow quadratically inside one key value; the key should be
narrow, like one student's weekday, so that every group stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_id: str,
    start: str,
    end: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each pair of rows with equal non-NULL keys, ``order_id`` of the first
    below that of the second, and ``start_1 < end_2 and start_2 < end_1``.

    Output: the keys, then ``<order_id>_1``, ``<order_id>_2``, ``start_1``,
    ``end_1``, ``start_2``, ``end_2`` and each ``carry`` column with suffixes.
    Touching intervals do not overlap.
    """
    cols = [*keys, order_id, start, end, *carry]
    side = df.select(*cols).where(
        F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    )
    a = side.alias("a")
    b = side.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    cond += [
        F.col(f"a.{order_id}") < F.col(f"b.{order_id}"),
        F.col(f"a.{start}") < F.col(f"b.{end}"),
        F.col(f"b.{start}") < F.col(f"a.{end}"),
    ]
    out = [F.col(f"a.{k}").alias(k) for k in keys]
    out += [
        F.col(f"a.{order_id}").alias(f"{order_id}_1"),
        F.col(f"b.{order_id}").alias(f"{order_id}_2"),
        F.col(f"a.{start}").alias("start_1"),
        F.col(f"a.{end}").alias("end_1"),
        F.col(f"b.{start}").alias("start_2"),
        F.col(f"b.{end}").alias("end_2"),
    ]
    for c in carry:
        out += [F.col(f"a.{c}").alias(f"{c}_1"), F.col(f"b.{c}").alias(f"{c}_2")]
    return a.join(b, cond, "inner").select(*out)
