"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two documents link when their fingerprints differ in at most a few bits.  The
fingerprint is read as a ring of segments.  If all segments together differ in
at most ``d`` bits, then from some start segment every chain of consecutive
segments stays within its proportional share of ``d``.  In particular that first
segment is equal, so it is a join key; the same holds again for the bits
outside it.  Only pairs that pass the chain budgets reach the full bit count.

Where too many fingerprints share a key, some part of the bits outside it is equal
again and joins the key, until every bucket is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.joins import small_side
from registrar.session import materialize

HASH_SEED = 42
#: Documents without an id take part under a node number above every real id.
_NO_ID = 1 << 62
#: Buckets of more fingerprints get longer keys instead of comparing every pair in one task.
BUCKET_ROWS = 10_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text: a bit is set where more than half
    of the shingle hashes have it.  No words: 0.  Fewer words than a shingle: the
    whole sequence is the one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for low in range(0, count, 65536):
        part = hashes[low : low + 65536].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit value."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def _segments(value: np.ndarray, first: int, bits: int, count: int, ring: int) -> list[np.ndarray]:
    """Bit counts of ``count`` segments of ``bits`` bits, from segment ``first`` round the ring."""
    mask = np.uint64((1 << bits) - 1)
    return [np.bitwise_count(value >> np.uint64(bits * ((first + k) % ring)) & mask) for k in range(count)]


def within_chain_budgets(difference: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether each chain of segments from ``start`` stays within its share.

    ``difference`` holds the XOR of two fingerprints; the ring has ``max_bits + 1``
    segments, so a chain of k segments may differ in floor(k * max_bits / (max_bits + 1)).
    """
    ring = max_bits + 1
    bits = 64 // ring
    passed = np.ones(len(difference), bool)
    for first in range(ring):
        own = start == first
        if own.any():
            total = np.zeros(int(own.sum()), np.int64)
            good = np.ones(len(total), bool)
            for k, part in enumerate(_segments(difference[own], first, bits, ring, ring), 1):
                total += part
                good &= total <= (k * max_bits) // ring
            passed[own] = good
    return passed


def _bucket_keys(fingerprint, max_bits: int):
    """All keys of a fingerprint: an equal segment and, among the other bits,
    an equal part again.  The ring start and the part's place are in the top bits;
    together they are also the key's position."""
    ring = max_bits + 1
    bits = 64 // ring
    rest = 64 - bits
    part = rest // ring
    keys = []
    for start in range(ring):
        turned = fingerprint
        if start:
            turned = F.shiftrightunsigned(fingerprint, bits * start).bitwiseOR(F.shiftleft(fingerprint, 64 - bits * start))
        head = turned.bitwiseAND(F.lit((1 << bits) - 1))
        for place in range(ring):
            tail = F.shiftrightunsigned(turned, bits + part * place).bitwiseAND(F.lit((1 << part) - 1))
            label = F.lit((start * ring + place) << (bits + part))
            keys.append(label.bitwiseOR(F.shiftleft(head, part)).bitwiseOR(tail))
    return F.array(*keys)


def _open_bits(path: int, level: int, ring: int) -> np.ndarray:
    """The bits outside a key.  ``path`` has a digit to the base ``ring`` for the start
    and for the place of each part that joined the key; ``level`` is 0 for one part."""
    bits = 64 // ring
    start, place, *later = (path // ring**k % ring for k in range(level + 1, -1, -1))
    rest = (np.arange(bits, 64) + bits * start) % 64
    part = len(rest) // ring
    rest = np.delete(rest, np.s_[part * place : part * (place + 1)])
    for place in later:
        rest = np.concatenate([p for k, p in enumerate(np.array_split(rest, ring)) if k != place])
    return rest


def _longer_keys(prints: np.ndarray, paths: np.ndarray, level: int, ring: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(rows, keys, paths)`` with each part of the open bits added to the key: two
    fingerprints that differ in fewer bits than there are parts share one of the keys."""
    for path in np.unique(paths).tolist():
        rows = np.flatnonzero(paths == path)
        for place in range(ring):
            longer = path * ring + place
            still_open = np.bitwise_or.reduce(np.uint64(1) << _open_bits(longer, level + 1, ring).astype(np.uint64))
            mixed = (prints[rows] & ~still_open ^ np.uint64(longer)) * np.uint64(0x9E3779B97F4A7C15)
            yield rows, (mixed ^ mixed >> np.uint64(32)).view(np.int64), np.full(len(rows), longer)


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up


def bucket_links(keys: np.ndarray, prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the buckets of rows sorted by key, as (row, representative row).

    Compares every pair of a bucket until the bucket is one group, but returns at
    most one link per row, so a large group of copies never becomes all its pairs.
    """
    labels = np.arange(len(keys))
    active, step = labels.copy(), 1
    new_bucket = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[new_bucket, len(keys)])
    end = np.repeat(new_bucket + size, size)
    while True:
        active = active[active + step < end[active]]
        if not len(active):
            break
        other = active + step
        apart = labels[active] != labels[other]
        a, b = active[apart], other[apart]
        if len(a):
            difference = prints[a] ^ prints[b]
            near = within_chain_budgets(difference, starts[a], max_bits)
            a, b, difference = a[near], b[near], difference[near]
            near = np.bitwise_count(difference) <= max_bits
            if near.any():
                _merge(labels, a[near], b[near])
        if step % 64 == 0:  # a bucket that has become one group needs no further comparison
            one = np.maximum.reduceat(labels, new_bucket) == np.minimum.reduceat(labels, new_bucket)
            active = active[~np.repeat(one, size)[active]]
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def _search(level: int, max_bits: int, bucket_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows ``(key, fingerprint, node, path)`` sorted by key into links ``(null, a, b, null)``,
    and those of large buckets into rows with longer keys."""
    ring = max_bits + 1

    def split(rows):
        for own, keys, paths in _longer_keys(rows[1].view(np.uint64), rows[3], level, ring):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, rows[1][own], rows[2][own], paths)], ["key", "a", "b", "path"])

    def compare(rows):
        _, bucket, size = np.unique(rows[0], return_inverse=True, return_counts=True)
        large = size[bucket] > bucket_rows
        if large.any():
            yield from split([x[large] for x in rows])
            rows = [x[~large] for x in rows]
        if len(rows[0]):
            at, to = bucket_links(rows[0], rows[1].view(np.uint64), rows[3] // ring ** (level + 1), max_bits)
            none = pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(rows[2][at]), pa.array(rows[2][to]), none], ["key", "a", "b", "path"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = [np.empty(0, np.int64)] * 4, None
        for batch in batches:
            rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
            if large is not None:  # the bucket that is being split may go on
                cut = int(np.searchsorted(rows[0], large, "right"))
                yield from split([x[:cut] for x in rows])
                rows = [x[cut:] for x in rows]
            if not len(rows[0]):
                continue
            rows, large = [np.concatenate(x) for x in zip(held, rows)], None
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last bucket may go on in the next batch
            yield from compare([x[:cut] for x in rows])
            held = [x[cut:] for x in rows]
            if len(held[0]) > bucket_rows:
                yield from split(held)
                held, large = [x[:0] for x in held], held[0][0]
        yield from compare(held)

    return search


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``nodes(node, fingerprint)`` that connect
    all fingerprints at most ``max_bits`` apart; fingerprints must be distinct.

    No task compares the pairs of more than ``bucket_rows`` fingerprints with one key;
    ``bucket_rows`` must be at least ``2 ** max_bits``, as so many may all be near each other.
    """
    keys = F.posexplode(_bucket_keys(F.col("fingerprint"), max_bits)).alias("path", "key")
    rows = nodes.select(keys, "fingerprint", "node").select("key", "fingerprint", "node", F.col("path").cast("long"))
    links, level = [], 0
    while level == 0 or not rows.isEmpty():
        search = _search(level, max_bits, bucket_rows)
        sorted_rows = rows.repartition("key").sortWithinPartitions("key")
        found = materialize(sorted_rows.mapInArrow(search, "key long, a long, b long, path long"), "simhash")
        links.append(found.where("path is null").select("a", "b"))
        rows = found.where("path is not null").select("key", F.col("a").alias("fingerprint"), F.col("b").alias("node"), "path")
        level += 1
    return reduce(DataFrame.unionByName, links)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Texts that are null, empty or without words have
    fingerprint 0 and link like any other.  Repeated rows keep their rows and
    share a component.  A row without id belongs to its component; where no row
    of a component has an id, the component is null.  Copies with one fingerprint
    meet in a partial aggregation, so large groups of copies cost nothing more.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    no_id = F.lit(_NO_ID).bitwiseOR(F.col("fingerprint").bitwiseAND(F.lit(_NO_ID - 1)))
    nodes = materialize(
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .select("fingerprint", F.coalesce("node", no_id).alias("node")),
        "simhash",
    )
    roots = connected_components(fingerprint_links(nodes, max_bits))
    labelled = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))
    return prints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", F.when(F.col("root") < _NO_ID, F.col("root")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group: the row with the group's smallest id.

    Rows that repeat that id are reduced to one.  A row without id stays, as no
    decision can name it.  All columns of ``docs`` are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    named = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), F.count("*").alias("copies")
    )
    named = materialize(named.where("doc_id <> kept or copies > 1"), "simhash")
    dropped = small_side(named.where("doc_id <> kept").select("doc_id"))
    repeated = small_side(named.where("doc_id = kept").select("doc_id"))
    single = docs.join(dropped, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
