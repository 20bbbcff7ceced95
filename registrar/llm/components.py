"""Connected components of a large edge table, computed by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")), F.lit(0))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``(node, root)``; nodes without edges and roots themselves have no
    row.  Alternates the large-star and small-star steps, which need only
    per-node minima and equi-joins: no neighbour list is ever gathered, and the
    edge count never grows.  Each round is stored in the shared folder, so a
    lost executor costs at most one round.  An empty edge table gives an empty
    result.
    """
    current = materialize(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "components",
    )
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        pairs = large.join(low, "node")
        small = pairs.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        current = materialize(
            small.unionByName(low.select("node", F.col("low").alias("root"))).where("node <> root").distinct(), "components"
        )
        after = _state(current)
        if after == before:
            break
        before = after
    return current
