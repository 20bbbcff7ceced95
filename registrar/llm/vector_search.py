"""Exact top-k inner products with a vector-approximation file.

Every component is quantised once to one of 256 cells, whose limits all vectors of a
length share.  The file of cell numbers, a byte for each component, bounds the score of
each candidate from below and above.  Exact vectors are read only for candidates that
can still be among the best k.

Candidates and queries are packed into blocks, and each task meets one block of
cell numbers with one of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import materialize

CELLS = 256
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, ids, vectors)`` of a batch for each length of vectors."""
    rows, ids, vectors = (batch.column(c) for c in ("row", "id", "vector"))
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = pa.array(np.flatnonzero(sizes == size))
        yield rows.take(at).to_numpy(), ids.take(at).to_numpy(), vectors.take(at).flatten().to_numpy().reshape(-1, size)


def _cell_limits(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length of the vectors: the least value and the width of a cell for each component."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for _, _, own in _by_size(batch):
                low, high = found.get(own.shape[1], (own[0], own[0]))
                found[own.shape[1]] = np.minimum(low, own.min(0)), np.maximum(high, own.max(0))
        for size, (low, high) in found.items():
            columns = np.full(size, size), np.arange(size), low, high
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["size", "place", "low", "high"])

    found = vectors.mapInArrow(extremes, "size long, place long, low long, high long").groupBy("size", "place")
    table = found.agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("size", "place").toArrow()
    sizes, low, high = (table.column(c).to_numpy() for c in ("size", "low", "high"))
    low, high = low.astype(float), high.astype(float)
    return {int(n): (low[sizes == n], (high - low + 1)[sizes == n] / CELLS) for n in np.unique(sizes)}


def approximation_file(vectors: DataFrame, limits: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """Blocks of the cell numbers of ``vectors(row, id, vector)``.

    Of equal vectors in a block only the k + 1 smallest ids stay, as no other can be a result.
    """

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES_PER_BLOCK):
                for rows, ids, own in _by_size(batch.slice(start, CANDIDATES_PER_BLOCK)):
                    _, same = np.unique(own, axis=0, return_inverse=True)
                    order = np.lexsort((ids, same.ravel()))
                    group = same.ravel()[order]
                    kept = order[np.arange(len(order)) - np.searchsorted(group, group) <= k]
                    low, width = limits[own.shape[1]]
                    cells = np.clip((own[kept] - low) // width, 0, CELLS - 1).astype(np.uint8)
                    lists = [pa.array([x[kept]], pa.list_(pa.int64())) for x in (rows, ids)]
                    columns = [pa.array([own.shape[1]], pa.int32()), pa.array([block]), *lists, pa.array([cells.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "block", "rows", "ids", "cells"])
                    block += 1

    return materialize(
        vectors.mapInArrow(quantise, "size int, block long, rows array<long>, ids array<long>, cells binary"), "vector-cells"
    )


def possible_results(file: DataFrame, asked: DataFrame, limits: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """``(query_id, query_row, row)`` of all candidates in ``file`` whose bounds allow a place among the best k."""
    parts = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    queries = (
        asked.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("row", "id", "vector")).alias("q"))
        .select("size", F.col("q.row").alias("query_rows"), F.col("q.id").alias("query_ids"), F.flatten("q.vector").alias("queries"))
    )
    pairs = queries.join(F.broadcast(file.select("size", "block")), "size").join(file, ["size", "block"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                get = lambda name: batch.column(name)[at].values.to_numpy()
                size = batch.column("size")[at].as_py()
                low, width = limits[size]
                query_rows, query_ids, rows, ids = map(get, ("query_rows", "query_ids", "rows", "ids"))
                query = get("queries").reshape(-1, size).astype(float)
                cells = np.frombuffer(batch.column("cells")[at].as_py(), np.uint8).reshape(-1, size).astype(float)
                middle = (query * width) @ cells.T + (query @ (low + width / 2))[:, None]
                # A score is at most so far from the middle of its cells; rounding must not narrow the bounds.
                reach = np.abs(query) @ (width / 2 + 1e-9 * (np.abs(low) + CELLS * width)) + 1e-6
                middle[query_ids[:, None] == ids] = -np.inf
                certain = np.partition(middle, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(query), -np.inf)
                q, c = np.nonzero((middle >= (certain - 2 * reach)[:, None]) & (middle > -np.inf))
                found = query_ids[q], query_rows[q], rows[c], middle[q, c] - reach[q], middle[q, c] + reach[q]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "query_row", "row", "least", "most"])

    found = pairs.mapInArrow(scan, "query_id long, query_row long, row long, least double, most double")
    own = Window.partitionBy("query_id")
    ranked = found.withColumn("place", F.row_number().over(own.orderBy(F.desc("least"))))
    certain = F.max(F.when(F.col("place") == k, F.col("least"))).over(own)
    return ranked.withColumn("certain", certain).where("certain is null or most >= certain").select("query_id", "query_row", "row")


def top_inner_products(vectors: DataFrame, is_query, k: int, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``vectors(id, vector)`` where ``is_query`` holds.

    Components are turned into floor(scale * x) first, and scores are whole.  Rows
    with a null id, a null or empty vector, or a null or non-finite component take
    no part; only vectors of the same length are compared.  A query never finds
    its own id.  Repeated candidate rows count once.
    """
    infinite = F.lit(float("inf"))
    good = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where("id is not null and size(vector) > 0").where(good)
    usable = usable.select(F.col("id").cast("long").alias("id"), whole.alias("vector")).distinct()
    usable = materialize(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    asked = usable.where(is_query)
    limits = _cell_limits(usable)
    possible = possible_results(approximation_file(usable, limits, k), asked, limits, k)
    exact = possible.join(usable.select("row", F.col("id").alias("vec_id"), "vector"), "row").join(
        asked.select(F.col("row").alias("query_row"), F.col("vector").alias("query")), "query_row"
    )
    products = F.zip_with("query", "vector", lambda a, b: a * b)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        exact.select("query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
