"""Reachability and longest paths over a directed edge table.

All are iterative: each round is one distributed join with the edges, and the
Spark driver only decides whether to go on.  Every round writes just its new rows as
Parquet beside the session's checkpoints and reads them back, which cuts the lineage
(a lost executor recomputes one round, not all of them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    named = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where("s IS NOT NULL AND d IS NOT NULL")
    return materialize(named.distinct(), "graph-edges")


def reachability(
    edges: DataFrame, src: str = "course_id", dst: str = "prereq_course_id", starts: DataFrame | None = None
) -> DataFrame:
    """Every pair (src, dst) joined by one or more edges, with ``hops`` the
    shortest such path length.  A node on a cycle reaches itself.

    ``starts``, a table with the column ``src``, limits the nodes that paths start from.

    Breadth-first: round k adds the pairs first reached by k edges, so the
    round a pair appears in is its shortest distance.
    """
    e = _edges(edges, src, dst)
    if starts is None:
        rounds = [e]
    else:
        own = starts.select(F.col(src).alias("s"))
        rounds = [materialize(e.join(own, "s", "left_semi"), "reach-round")]
    onward = e.select(F.col("s").alias("d"), F.col("d").alias("next"))
    while True:
        step = rounds[-1].join(onward, "d").select("s", F.col("next").alias("d")).distinct()
        seen = reduce(DataFrame.unionByName, rounds)
        fresh = materialize(step.join(seen, ["s", "d"], "left_anti"), "reach-round")
        if fresh.isEmpty():
            break
        rounds.append(fresh)
    found = [pairs.withColumn("hops", F.lit(k)) for k, pairs in enumerate(rounds, 1)]
    return reduce(DataFrame.unionByName, found).select(F.col("s").alias(src), F.col("d").alias(dst), "hops")


def _peeled(e: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Drop edges into nodes without outgoing ones, round by round.

    Returns the edges left before each round that dropped some, and those that no round
    drops: the edges into nodes from which a cycle is reached.
    """
    rounds, size = [], e.count()
    while size:
        left = materialize(e.join(e.select(F.col("s").alias("d")).distinct(), "d", "left_semi").select("s", "d"), "peel-round")
        before, size = size, left.count()
        if size == before:
            break
        rounds.append(e)
        e = left
    return rounds, e


def cycle_members(edges: DataFrame, src: str = "course_id", dst: str = "prereq_course_id") -> DataFrame:
    """Nodes that reach themselves, as ``node``, with the shortest ``cycle_length``.

    Paths are followed only among the edges that lead from a cycle to a cycle.
    """
    _, to_cycle = _peeled(_edges(edges, src, dst))
    _, between = _peeled(to_cycle.select(F.col("d").alias("s"), F.col("s").alias("d")))
    return reachability(between, "d", "s").where("s = d").select(F.col("s").alias("node"), F.col("hops").alias("cycle_length"))


def longest_path_depth(edges: DataFrame, src: str = "course_id", dst: str = "prereq_course_id") -> DataFrame:
    """Per node with outgoing edges: ``depth``, the edge count of the longest
    path starting there, or NULL when a cycle is reachable from it.

    A node keeps outgoing edges for as many rounds of peeling as its longest path
    has edges, and for ever if it reaches a cycle.
    """
    rounds, to_cycle = _peeled(_edges(edges, src, dst))
    endless = to_cycle.select(F.col("s").alias("node"), F.lit(None).cast("int").alias("depth"))
    lasting = [left.select(F.col("s").alias("node"), F.lit(k).alias("depth")) for k, left in enumerate(rounds, 1)]
    found = reduce(DataFrame.unionByName, [endless, *lasting]).groupBy("node")
    return found.agg(F.when(F.count("depth") == F.count("*"), F.max("depth")).alias("depth"))
