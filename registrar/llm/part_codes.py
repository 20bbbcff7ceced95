"""Vector codes: each part of a vector becomes the number of its nearest codebook entry.

The vectors of a block are arranged once, for every part position, in a tree of balls
built from the middle: anchors, each the point farthest from those before it, share
out the points; the anchors are gathered into larger balls and their points dealt to
smaller ones.  A ball keeps the number and the sum of its points.

To assign the points, a list of candidate entries goes down the tree.  A ball strikes
the entries off its list that are nearest to none of its points.  When one is left, the
ball is wholly its own: its stored sum counts at once and the points are not looked at.
The trees are stored, so that every round of learning reads the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.vectors import matrix, usable_vectors
from registrar.session import materialize

#: Whole components are held within this size, so that sums of squares stay exact.
LARGEST = 1 << 24


class Balls(NamedTuple):
    """One level of a tree: balls in order, each a run of points."""

    start: np.ndarray  # the ball's first point
    sums: np.ndarray
    radius: np.ndarray


class Tree(NamedTuple):
    order: np.ndarray  # row of each point in its block
    points: np.ndarray
    levels: list[Balls]  # from the largest balls to the smallest


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


def share_out(points: np.ndarray, group: np.ndarray, anchors: int) -> np.ndarray:
    """Deal the points of each group to its anchors; ``group`` is ascending.

    The first point is an anchor, and the next is always the point farthest from all
    anchors so far, up to ``anchors`` of them.  All groups advance together.
    """
    start = _runs(group)
    member = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(points))))
    owner = np.zeros(len(points), np.int64)
    nearest = np.full(len(points), np.inf)
    chosen = start
    for anchor in range(anchors):
        distance = _squares(points - points[chosen][member])
        closer = distance < nearest
        owner[closer] = anchor
        nearest = np.minimum(nearest, distance)
        farthest = np.maximum.reduceat(nearest, start)
        if not farthest.any():
            break
        at = np.flatnonzero(nearest == farthest[member])
        chosen = at[_runs(member[at])]
    return member * anchors + owner


def grow_tree(points: np.ndarray) -> Tree:
    """Arrange whole-numbered points in three levels of balls, from the middle one out."""
    few, fewer = int(np.ceil(len(points) ** 0.5)), int(np.ceil(len(points) ** 0.25))
    middle = share_out(points, np.zeros(len(points), np.int64), few)
    order = np.argsort(middle, kind="stable")
    start = _runs(middle[order])
    size = np.diff(np.append(start, len(points)))
    centres = np.add.reduceat(points[order], start) / size[:, None]
    middle = np.repeat(np.arange(len(start)), size)
    small = share_out(points[order], middle, fewer)
    large = np.repeat(share_out(centres, np.zeros(len(start), np.int64), fewer), size)
    again = np.lexsort((small, middle, large))
    order = order[again]
    points = points[order]
    levels = []
    for ball in (large, middle, small):
        start = _runs(ball[again])
        size = np.diff(np.append(start, len(points)))
        sums = np.add.reduceat(points, start)
        off = _squares(points - np.repeat(sums / size[:, None], size, axis=0))
        levels.append(Balls(start, sums, np.sqrt(np.maximum.reduceat(off, start))))
    return Tree(order, points, levels)


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point in tree order, the lower one on a tie; points and sums by entry."""
    code = np.empty(len(tree.points), np.int64)
    count = np.zeros(len(entries), np.int64)
    total = np.zeros(entries.shape, np.int64)
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2))
    single = Balls(np.arange(len(tree.points)), tree.points, np.zeros(len(tree.points)))
    balls = np.arange(len(tree.levels[0].start))
    listed, length = np.tile(np.arange(len(entries)), len(balls)), np.full(len(balls), len(entries))
    for level, below in zip([*tree.levels, single], [*tree.levels[1:], single, None]):
        end = np.append(level.start[1:], len(tree.points))
        size = (end - level.start)[balls]
        centre = level.sums[balls] / size[:, None]
        ball = np.repeat(np.arange(len(balls)), length)
        distance = _squares(centre[ball] - entries[listed])
        run = np.cumsum(length) - length
        least = np.minimum.reduceat(distance, run)
        at = np.flatnonzero(distance == least[ball])
        best = listed[at[_runs(ball[at])]]
        # An entry can be nearest to a point of the ball only if the plane halfway to the best one cuts the ball.
        reach = 2 * level.radius[balls][ball] * apart[listed, best[ball]]
        kept = distance - least[ball] <= reach * (1 + 1e-9) + 1e-6 * (reach > 0)
        left = np.add.reduceat(kept, run, dtype=np.int64)
        owned = (left == 1) if below is not None else np.ones(len(balls), bool)
        np.add.at(count, best[owned], size[owned])
        np.add.at(total, best[owned], level.sums[balls[owned]])
        code[_spans(level.start[balls[owned]], size[owned])] = np.repeat(best[owned], size[owned])
        if owned.all():
            break
        open_, kept = ~owned, listed[kept]
        first = np.searchsorted(below.start, level.start[balls[open_]])
        children = np.searchsorted(below.start, end[balls[open_]]) - first
        offset = np.repeat((np.cumsum(left) - left)[open_], children)
        length = np.repeat(left[open_], children)
        balls, listed = _spans(first, children), kept[_spans(offset, length)]
    return code, count, total


TREE = "array<struct<order: array<int>, points: array<int>, levels: array<struct<start: array<int>, sums: array<long>, radius: array<double>>>>>"


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def _stored(tree: Tree) -> dict:
    levels = [{"start": level.start, "sums": level.sums.ravel(), "radius": level.radius} for level in tree.levels]
    return {"order": tree.order, "points": tree.points.ravel(), "levels": levels}


def _restored(row: pa.StructScalar) -> Tree:
    order = row["order"].values.to_numpy()
    shape = lambda values: values.values.to_numpy().astype(np.int64).reshape(-1, len(row["points"]) // len(order))
    levels = [Balls(x["start"].values.to_numpy(), shape(x["sums"]), x["radius"].values.to_numpy()) for x in row["levels"]]
    return Tree(order, shape(row["points"]), levels)


def plant_trees(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Store blocks of ``vectors(id, vector, ...)`` as one tree for each part, with the other columns as lists."""
    others = [f for f in vectors.schema if f.name != "vector"]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.split(_whole(matrix(batch.column("vector")), scale), parts, axis=1)
                kept = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(f.name)) for f in others]
                trees = pa.array([[_stored(grow_tree(part)) for part in whole]], pa.list_(pa.struct([
                    ("order", pa.list_(pa.int32())), ("points", pa.list_(pa.int32())),
                    ("levels", pa.list_(pa.struct([("start", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64())), ("radius", pa.list_(pa.float64()))]))),
                ])))
                yield pa.RecordBatch.from_arrays([*kept, trees], [*(f.name for f in others), "trees"])

    lists = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in others)
    return materialize(vectors.mapInArrow(plant, f"{lists}, trees {TREE}"), "part-trees")


def learn_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move each entry to the floored mean of its parts, ``rounds`` times; entries without parts stay.

    Only counts and sums for each entry leave the tasks.
    """
    for _ in range(rounds):

        def tally(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for trees in batch.column("trees"):
                    for part, tree in enumerate(trees):
                        _, n, sums = assign(_restored(tree), books[part])
                        count[part] += n
                        total[part] += sums
            columns = np.arange(total.size), np.repeat(count.ravel(), books.shape[2]), total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["place", "n", "total"])

        found = blocks.mapInArrow(tally, "place long, n long, total long").groupBy("place")
        found = found.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").toArrow()
        n, total = (found.column(c).to_numpy().reshape(codebooks.shape) for c in ("n", "total"))
        codebooks = np.where(n > 0, total // np.maximum(n, 1), codebooks)
    return codebooks


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(id, vector, ...)`` and the codebooks, an array of part, entry and component.

    Components become floor(scale * x).  A part's first codebook holds that part of the
    vectors with the ``entries`` smallest ids, and learning moves it ``rounds`` times.
    The result has the other columns, ``code`` (entry numbers in part order, a byte each)
    and ``error``, the squared distance between the vector and what its code stands for.

    Rows without an id, with a null or empty vector, or with a null or non-finite
    component are left out, and so are vectors of another length than the smallest id's.
    The length must be a multiple of ``parts``.  Repeated rows count as often as they
    occur.  Without rows the result and the codebooks are empty.
    """
    if entries > 256:
        raise ValueError("an entry number must fit a byte")
    good, size = usable_vectors(vectors)
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    first = good.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()
    codebooks = np.zeros((parts, 0, size // parts), np.int64)
    if first.num_rows:
        whole = _whole(matrix(first.column("vector").combine_chunks()), scale)
        codebooks = whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)
    blocks = plant_trees(good, parts, scale)
    codebooks = learn_codebooks(blocks, codebooks, rounds) if first.num_rows else codebooks
    others = [f for f in vectors.schema if f.name != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, trees in enumerate(batch.column("trees")):
                code = np.empty((len(batch.column("id")[at]), parts), np.uint8)
                error = np.zeros(len(code), np.int64)
                for part, tree in enumerate(map(_restored, trees)):
                    found = assign(tree, codebooks[part])[0]
                    code[tree.order, part] = found
                    error[tree.order] += _squares(tree.points - codebooks[part][found])
                kept = [batch.column(f.name)[at].values for f in others]
                codes = pa.array([row.tobytes() for row in code], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(error)], [*(f.name for f in others), "code", "error"])

    same = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return blocks.mapInArrow(encode, f"{same}, code binary, error long"), codebooks
