"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance matrix is never formed, since squaring would cost half of the digits.
Every task reduces its centred rows to a small triangle by QR, block after block, and
triangles are merged the same way until one is left.  Its singular values and right
singular vectors are those of all rows:

- Householder reflections turn the triangle into an upper bidiagonal matrix;
- the differential quotient-difference algorithm with shifts (dqds) finds each singular
  value to full relative accuracy;
- twisted factorisations, a factorisation from the top and one from the bottom that meet
  where the vector is largest, give the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.vectors import matrix, usable_vectors
from registrar.session import materialize

#: Whole components are held within this size, so that sums over all rows fit 64 bits.
LARGEST = 1 << 30
#: So many triangles are merged in one task.
MERGED_AT_ONCE = 16
PRECISION = np.finfo(float).eps


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, in the decomposition U B V' of a square matrix."""
    left, right = square.astype(float), np.eye(len(square))

    def mirror(column: np.ndarray) -> np.ndarray:
        column = column.copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        return column / (np.linalg.norm(column) or 1.0)

    for k in range(len(square)):
        u = mirror(left[k:, k])
        left[k:, k:] -= 2 * np.outer(u, u @ left[k:, k:])
        if k + 2 < len(square):
            u = mirror(left[k, k + 1 :])
            left[k:, k + 1 :] -= 2 * np.outer(left[k:, k + 1 :] @ u, u)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ u, u)
    return np.diag(left).copy(), np.diag(left, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], bool]:
    """One dqds transform; the last value says whether only the final entry fell below 0."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, beside in enumerate(e):
        if d < 0:
            return [], [], False
        new_q.append(d + beside)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(beside * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d < 0


def squared_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values of a bidiagonal matrix from the squares of its two diagonals, by dqds."""
    found, waiting = [], [(q, e, 0.0, 0)]
    while waiting:
        q, e, taken, tries = waiting.pop()
        # Few tries suffice but for values equal to the last digit, which a wider tolerance parts.
        tolerance = (PRECISION * 2 ** (tries / 8)) ** 2
        cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= tolerance * (taken + q[k + 1])), None)
        if len(q) == 1:
            found.append(taken + q[0])
        elif cut is not None:
            waiting += [(q[: cut + 1], e[:cut], taken, 0), (q[cut + 1 :], e[cut + 1 :], taken, 0)]
        else:
            # The smaller eigenvalue of the last two rows is close to the least one, and seldom below it.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            shift = max((a * c - b) / ((a + c) / 2 + np.hypot((a - c) / 2, b**0.5)), 0.0)
            for _ in range(6):
                new_q, new_e, late = _step(q, e, shift)
                if new_q and not late:
                    break
                shift = max(shift + new_q[-1], 0.0) if late else shift / 4
            else:
                shift = 0.0
                new_q, new_e, _ = _step(q, e, shift)
            waiting.append((new_q, new_e, taken + shift, tries + 1))
    return sorted(found, reverse=True)


def twisted_vector(q: np.ndarray, ratio: np.ndarray, value: float, before: np.ndarray) -> np.ndarray:
    """Eigenvector for ``value`` of L diag(q) L', where L has ones and below them ``ratio``.

    ``before`` holds the vectors of values too close to tell apart; the result is
    orthogonal to them, twisted at another place if need be.
    """
    n = len(q)
    tiny = np.finfo(float).tiny
    down, up, top, bottom = np.zeros(n - 1), np.zeros(n - 1), np.empty(n), np.empty(n)
    top[0], bottom[-1] = -value, q[-1] - value
    for k in range(n - 1):
        down[k] = q[k] * ratio[k] / ((top[k] + q[k]) or tiny)
        top[k + 1] = down[k] * ratio[k] * top[k] - value
    for k in range(n - 2, -1, -1):
        part = q[k] / ((q[k] * ratio[k] ** 2 + bottom[k + 1]) or tiny)
        up[k] = ratio[k] * part
        bottom[k] = bottom[k + 1] * part - value
    best, best_left = np.zeros(n), -1.0
    for twist in np.argsort(np.abs(top + bottom + value))[: 1 + len(before)]:
        z = np.zeros(n)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.abs(z).max()
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= before.T @ (before @ z)
        left = np.linalg.norm(z)
        if left > best_left:
            best, best_left = z / (left or 1.0), left
    return best


def principal_directions(triangle: np.ndarray, turned: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and right singular vectors (as columns) of a square matrix.

    A 0 amid the bidiagonal's diagonal, which only matrices without full rank have, can spoil
    vectors.  They are then found again in turned coordinates, where such a 0 comes last.
    """
    diagonal, beside, right = bidiagonalise(triangle)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0)) or 1.0
    diagonal = np.where(np.abs(diagonal) < PRECISION**2 * size, PRECISION**2 * size, diagonal)
    cuts = np.flatnonzero(np.abs(beside) <= PRECISION * (np.abs(diagonal[1:]) + np.abs(diagonal[:-1]))) + 1
    values, vectors = [], []
    for start, end in zip([0, *cuts], [*cuts, len(diagonal)]):
        q, b = diagonal[start:end] ** 2, beside[start : end - 1]
        ratio = b / diagonal[start : end - 1]
        close = []
        for value in squared_values(q.tolist(), (b**2).tolist()):
            if close and values[-1] - value > 1e-9 * values[-1]:
                close = []
            close.append(twisted_vector(q, ratio, value, np.array(close).reshape(len(close), end - start)))
            values.append(value)
            vectors.append(np.concatenate([np.zeros(start), close[-1], np.zeros(len(diagonal) - end)]))
    order = np.argsort(-np.array(values), kind="stable")
    values, vectors = np.array(values)[order], right @ np.array(vectors)[order].T
    if turned or np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9:
        return values, vectors
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=triangle.shape))[0]
    values, vectors = principal_directions(triangle @ turn, turned=True)
    return values, turn @ vectors


def _whole(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    return np.clip(np.floor(matrix(batch.column("vector")) * scale), -LARGEST, LARGEST).astype(np.int64)


def _merge_triangles(rows: pa.Table) -> pa.Table:
    stacked = np.vstack([np.frombuffer(t.as_py()).reshape(-1, size.as_py()) for t, size in zip(rows["triangle"], rows["size"])])
    merged = np.linalg.qr(stacked, mode="r")
    columns = rows["task"][:1].cast(pa.int64()), rows["size"][:1], pa.array([merged.tobytes()])
    return pa.table(list(columns), names=["task", "size", "triangle"])


def centred_triangle(vectors: DataFrame, scale: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle R of a QR decomposition of all centred rows, filled up to a square."""
    size = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.empty((0, size))
        for batch in batches:
            triangle = np.linalg.qr(np.vstack([triangle, (n * _whole(batch, scale) - sums) / n]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([triangle.tobytes()])], ["size", "triangle"])

    found = materialize(
        vectors.mapInArrow(reduce_rows, "size long, triangle binary").withColumn("task", F.monotonically_increasing_id()), "triangles"
    )
    left = found.count()
    while left > 1:
        left = -(-left // MERGED_AT_ONCE)
        group = F.pmod(F.xxhash64("task"), F.lit(left)).alias("task")
        found = found.select(group, "size", "triangle").groupBy("task").applyInArrow(
            _merge_triangles, "task long, size long, triangle binary"
        )
    triangle = np.frombuffer(found.first()["triangle"]).reshape(-1, size)
    return np.vstack([triangle, np.zeros((size - len(triangle), size))])


def _total(vectors: DataFrame, count) -> np.ndarray:
    """Sum over all rows of the vector of numbers that ``count`` gives for each batch."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(count(batch) for batch in batches)
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "total"])

    kind = "double" if count.__name__ == "products" else "long"
    found = vectors.mapInArrow(tally, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return found.orderBy("place").toArrow().column("total").to_numpy()


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """Whitened components of ``vectors(id, vector)``, fitted on all of them; a row for each component.

    Components of a vector become x = floor(scale * c).  The result has

    - ``id`` and ``component``, from 1 by falling variance, up to ``components``;
    - ``n``, the number of vectors, and ``deviation``, the sum of (n * x - S)^2 over the
      components, where S is the sum of x over all vectors;
    - ``whitened``, the centred vector along this direction in standard deviations;
    - ``explained``, the direction's share of all variance;
    - ``identity_error``, how far the covariance of the whitened vectors is from the
      identity matrix, at most.

    Rows without an id, with a null or empty vector, or with a null or non-finite
    component are left out, and so are vectors of another length than the smallest id's.
    Directions without variance have no rows, so a single vector or equal ones give none.
    Repeated rows count as often as they occur.
    """
    good, size = usable_vectors(vectors.select("id", "vector"))
    result = (
        f"id {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    if not size:
        return vectors.sparkSession.createDataFrame([], result)

    def sums_and_count(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(_whole(batch, scale).sum(0), batch.num_rows)

    *sums, n = _total(good, sums_and_count).tolist()
    sums = np.array(sums)
    squares, directions = principal_directions(centred_triangle(good, scale, n, sums))
    # Rows of whole numbers that differ at all have squares far above the second bound.
    used = squares[:components] > max((size * PRECISION) ** 2 * squares[0], PRECISION)
    squares_used = squares[:components][used]
    weights = directions[:, :components][:, used] / np.sqrt(squares_used / n)
    if not len(squares_used):
        return vectors.sparkSession.createDataFrame([], result)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return n * _whole(batch, scale) - sums

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = centred(batch) / n @ weights
        return (white.T @ white).ravel()

    covariance = _total(good, products).reshape(len(squares_used), -1) / n
    identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    explained = squares_used / squares.sum()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = centred(batch)
            fits = size * float(np.abs(off).max(initial=0)) ** 2 < 2**62
            deviation = pa.array(((off if fits else off.astype(object)) ** 2).sum(1).tolist(), pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(batch.num_rows), len(explained)))
            columns = {
                "id": batch.column("id").take(row),
                "component": pa.array(np.tile(np.arange(1, len(explained) + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(row), n)),
                "deviation": deviation.take(row),
                "whitened": pa.array((off / n @ weights).ravel()),
                "explained": pa.array(np.tile(explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(row), identity_error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return good.mapInArrow(whiten, result)
