"""Near duplicates among embeddings: which vectors are linked by their cosine, and the groups they form.

Two unit vectors at a small angle have close projections on every direction.  So a pair
is counted once for each of many sorted one-dimensional projections in which the second
vector lies in a window around the first.  Close pairs collide in almost all of them;
the count that a pair must reach is worked out from the recall asked for, and the pairs
that reach it are checked by their exact cosine.

The work stays far below all pairs:

- Equal vectors are one, with a number of copies.
- Vectors within a few degrees of a leader form a ball with it.  Balls that are close
  enough, or far enough, are linked, or not, as a whole.
- Balls meet only in cells, those on the same sides of a few planes, over as many tables
  as the recall asks for.  Cells keep their size when the corpus grows; fuller ones are
  dealt to several tasks.

Pairs never leave their task, only numbers of links and a root for each vector do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.joins import small_side
from registrar.llm.vectors import matrix, usable_vectors
from registrar.session import materialize

#: Vectors of a ball are within this angle of its leader, or half of the linking angle.
BALL_ANGLE = math.radians(3)
#: So many balls share a cell, on average, and meet in one task, at most.
CELL_ROWS = 4096
#: Planes that vectors of one ball must not be parted by, beyond those that number all vectors.
BALL_PLANES = 8
LEADER_SHARES = 32
WINDOWS = 32
ROWS_AT_ONCE = 256


class Search(NamedTuple):
    """How pairs are found: planes for each table, and windows on sorted projections."""

    planes: np.ndarray  # table, component, plane
    lines: np.ndarray  # component, projection
    window: float  # half its width
    least_hits: int


def _sides(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The cell of each vector: one bit for each plane."""
    return ((vectors @ planes) > 0) @ (1 << np.arange(planes.shape[1], dtype=np.int64))


def plan_search(rows: int, size: int, angle: float, recall: float) -> Search:
    """Tables and windows that find a pair at ``angle`` with probability ``recall``.

    Half of the misses are left to the cells and half to the collision count, whose
    exact binomial distribution gives the least count.
    """
    draw = np.random.default_rng(size)
    missed = (1 - recall) / 2
    planes = max(0, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    together = (1 - angle / math.pi) ** planes
    tables = 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))
    distance = 2 * math.sin(angle / 2)
    window = 1.5 * distance
    hit = math.erf(window / distance / math.sqrt(2))
    below, least = 0.0, 0
    while (below := below + math.comb(WINDOWS, least) * hit**least * (1 - hit) ** (WINDOWS - least)) <= missed:
        least += 1
    return Search(draw.normal(size=(tables, size, planes)), draw.normal(size=(size, WINDOWS)), window, least)


def _cosine(a: Column, b: Column) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _units(column: pa.ListArray) -> np.ndarray:
    vectors = matrix(column)
    vectors /= np.abs(vectors).max(1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def gather_balls(distinct: DataFrame, size: int, within: float) -> DataFrame:
    """Add ``ball``, the smallest id in it, and ``angle`` to its vector, to ``distinct(node, vector, copies)``.

    Vectors may join a ball if they are in the same cell and ``within`` this angle of the leader.
    """
    planes = math.ceil(math.log2(distinct.count() + 1)) + BALL_PLANES
    directions = np.random.default_rng(size + 1).normal(size=(size, min(planes, 62)))

    @F.arrow_udf("long")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_sides(matrix(vectors), directions))

    placed = distinct.withColumn("cell", cell("vector"))
    leader = F.min(F.struct("node", "vector")).alias("leader")
    leaders = placed.groupBy("cell").agg(leader, F.count("*").alias("n")).where("n > 1").select("cell", "leader")
    # A cell may hold most vectors, so each leader goes to several tasks.
    share = F.pmod(F.xxhash64("node"), F.lit(LEADER_SHARES)).alias("share")
    leaders = leaders.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEADER_SHARES - 1))).alias("share"))
    angle = F.acos(F.least(_cosine(F.col("vector"), F.col("leader.vector")), F.lit(1.0)))
    near = (F.col("leader.node") != F.col("node")) & (angle <= within)
    return materialize(
        placed.select("*", share).join(leaders, ["cell", "share"], "left").select(
            "node", "vector", "copies", F.when(near, F.col("leader.node")).otherwise(F.col("node")).alias("ball"),
            F.when(near, angle).otherwise(0.0).alias("angle"),
        ),
        "vector-balls",
    )


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all rows after rows ``a`` and ``b`` are linked; a root is the first row of its group."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        target = np.arange(len(root))
        np.minimum.at(target, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (further := target[target]).tolist() != target.tolist():
            target = further
        root = target[root]


def _colliding_pairs(units: np.ndarray, second: int, search: Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that reach the collision count, each once: of all rows, or if ``second``
    is not 0, of a row before it and one from it on."""
    places, starts, widths = [], [], []
    for values in (units @ search.lines).T:
        order = np.argsort(values)
        place = np.empty(len(values), np.uint16)
        place[order] = np.arange(len(values))
        start = np.searchsorted(values[order], values - search.window)
        places.append(place)
        starts.append(start.astype(np.uint16))
        widths.append((np.searchsorted(values[order], values + search.window, "right") - start).astype(np.uint16))
    for top in range(0, second or len(units), ROWS_AT_ONCE):
        asked = slice(top, min(top + ROWS_AT_ONCE, second or len(units)))
        met = second or top
        hits = np.zeros((asked.stop - top, len(units) - met), np.uint8)
        for place, start, width in zip(places, starts, widths):
            # Places before the window wrap around to large numbers.
            hits += place[met:] - start[asked, None] < width[asked, None]
        a, b = np.nonzero(hits >= search.least_hits)
        a, b = a + top, b + met
        yield a[a < b], b[a < b]


def compare_cell(rows: pa.Table, search: Search, angle: float) -> pa.Table:
    """Links among the balls of a cell: ``(ball, other, links)``.

    A ball with links has their number and another ball of its group.  Pairs of balls of which
    only some vectors may be linked come without a number.  A pair that shares the cell
    of an earlier table was found there.
    """
    rows = rows.combine_chunks().sort_by([("share", "ascending"), ("ball", "ascending")])
    ball, weight, radius, share = (rows[c].to_numpy() for c in ("ball", "weight", "radius", "share"))
    units = _units(rows["vector"].combine_chunks())
    earlier = np.array([_sides(units, planes) for planes in search.planes[: rows["table"][0].as_py()]])
    second = int(np.searchsorted(share, share[0], "right")) % len(share)
    if rows["low"][0].as_py() != rows["high"][0].as_py() and not second:
        second = len(share)  # one of the two shares is empty
    root, links, partly = np.arange(len(ball)), np.zeros(len(ball), np.int64), []
    for one, other in _colliding_pairs(units, second, search):
        for at in range(0, len(one), 1 << 15):
            a, b = one[at : at + (1 << 15)], other[at : at + (1 << 15)]
            if len(earlier):
                new = ~(earlier[:, a] == earlier[:, b]).any(0)
                a, b = a[new], b[new]
            cosine = np.einsum("ij,ij->i", units[a], units[b])
            reach = radius[a] + radius[b]
            between = np.arccos(np.clip(cosine, -1, 1))
            linked = np.where(reach > 0, between + reach < angle - 1e-7, cosine >= math.cos(angle))
            unsure = (reach > 0) & ~linked & (between - reach < angle + 1e-7)
            partly.append(np.stack([ball[a[unsure]], ball[b[unsure]]]))
            a, b = a[linked], b[linked]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            root = _merge(root, a, b)
    some = links > 0
    pairs = np.concatenate(partly, axis=1) if partly else np.empty((2, 0), np.int64)
    number = np.concatenate([links[some], np.zeros(pairs.shape[1], np.int64)])
    columns = np.concatenate([ball[some], pairs[0]]), np.concatenate([ball[root[some]], pairs[1]])
    return pa.table([*map(pa.array, columns), pa.array(number, mask=number == 0)], names=["ball", "other", "links"])


def _cells(balls: DataFrame, search: Search) -> DataFrame:
    """Every ball once for each table, and for each pair of shares if its cell is too full for one task."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column("vector"))
            for table, planes in enumerate(search.planes):
                keys = pa.array(np.full(len(units), table, np.int32)), pa.array(_sides(units, planes))
                yield pa.RecordBatch.from_arrays([*keys, *batch.columns], ["table", "cell", *batch.schema.names])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in balls.schema)
    dealt = balls.mapInArrow(deal, f"table int, cell long, {kept}")
    shares = F.ceil(F.count("*") / CELL_ROWS / 2).cast("int")
    full = materialize(dealt.groupBy("table", "cell").agg(shares.alias("shares")).where("shares > 1"), "full-cells")
    spread = dealt.join(small_side(full), ["table", "cell"], "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    spread = spread.withColumn("share", F.pmod(F.xxhash64("ball"), F.col("shares")).cast("int"))
    met = spread.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    return met.withColumn("low", F.least("share", "met")).withColumn("high", F.greatest("share", "met")).drop("met", "shares")


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors(id, vector)``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    ``least_cosine``.  A pair just there is found with probability ``recall``, and closer ones more
    surely; no pair below it is ever linked.  ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest id that can be reached over links, or the row's own.

    A vector that is null, empty or all 0, has a null or non-finite component or another
    length than the smallest id's is linked with nothing, and neither is a row without an id.
    Repeated rows are linked with each other.
    """
    angle = math.acos(least_cosine)
    within = min(BALL_ANGLE, angle / 2)
    good, size = usable_vectors(vectors.select("id", "vector"))
    if not size:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    known = lambda key: F.when(F.col("id").isNotNull(), key)
    same = known(F.xxhash64("vector")).alias("h1"), known(F.xxhash64(F.lit(1), "vector")).alias("h2")
    first = good.where(F.exists("vector", lambda x: x != 0)).groupBy(*same).agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies")
    )
    distinct = materialize(first.select("h1", "h2", F.col("first.id").alias("node"), "first.vector", "copies"), "distinct-vectors")
    placed = gather_balls(distinct.select("node", "vector", "copies"), size, within)
    more = placed.where("node <> ball").groupBy("ball").agg(F.sum("copies").alias("more"), F.max("angle").alias("radius"))
    balls = placed.where("node = ball").join(more, "ball", "left").select(
        "ball", "vector", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("weight"), F.coalesce("radius", F.lit(0.0)).alias("radius")
    )
    balls = materialize(balls, "balls")
    # Linked vectors may have leaders that are further apart than they are themselves.
    search = plan_search(balls.count(), size, angle + 2 * within, recall)
    found = materialize(
        _cells(balls, search).groupBy("table", "cell", "low", "high").applyInArrow(
            lambda rows: compare_cell(rows, search, angle), "ball long, other long, links long"
        ),
        "ball-links",
    )

    member = placed.select("ball", "node", "vector", "copies")
    unsure = found.where("links is null").select("ball", "other")
    sides = unsure.join(member, "ball").join(member.select(*(F.col(c).alias(f"other_{c}") for c in member.columns)), F.col("other") == F.col("other_ball"))
    sides = sides.where(_cosine(F.col("vector"), F.col("other_vector")) >= least_cosine)
    ends = F.array(F.struct("node", F.col("other_copies").alias("n")), F.struct(F.col("other_node").alias("node"), F.col("copies").alias("n")))
    single = sides.select("ball", "other", F.inline(ends)).groupBy("ball", "other", "node").agg(F.sum("n").alias("n"))
    single = materialize(single, "single-links")

    edges = found.where("links > 0").select("ball", "other").unionByName(single.select("ball", "other"))
    roots = connected_components(edges.select(F.col("ball").alias("a"), F.col("other").alias("b")))
    whole = found.groupBy("ball").agg(F.sum("links").alias("whole"))
    by_ball = balls.select("ball", "weight").join(whole, "ball", "left").join(roots.withColumnRenamed("node", "ball"), "ball", "left")
    own = single.groupBy("node").agg(F.sum("n").alias("own"))
    count = F.col("weight") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("own", F.lit(0))
    answer = placed.select("node", "ball").join(by_ball, "ball").join(own, "node", "left").select(
        "node", count.alias("n_links"), F.coalesce("root", "ball").alias("component_id")
    )
    answer = distinct.select("h1", "h2", "node").join(answer, "node").drop("node")
    return vectors.select("id", *same).join(answer, ["h1", "h2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id")
    )
