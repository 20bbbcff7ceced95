"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: the last words before a token.  A context is retained
if what follows it diverges from what follows its shorter suffix.  The next-token
distribution of a state lists its frequent successors; the rest of its probability goes
to the shorter state, down to smoothed single-token counts.  Every token is scored in
the longest retained context.

Documents are packed into blocks.  Words and sequences of words are known by 64-bit keys.
A block sends its distinct keys, sorted and cut into key ranges, one row for each range;
the task of a range adds up all blocks' counts and answers each row.  Only sequences that
are frequent in the whole corpus become rows of their own, and are tested and looked up in
tables, so the tree may grow with the corpus.

Among ten billion different sequences, about three pairs share a key and are counted together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize, passing_tables

#: Most words of a context.
DEPTH = 4
#: A sequence of words is counted as frequent from so many occurrences on, in a corpus of any size.
LEAST_COUNT = 5
#: Least log-likelihood gain of a context over its shorter suffix, in nats.
LEAST_GAIN = 10.0
DISCOUNT = 0.5
#: About what the texts of a block and the places of their words take, which bounds a task's memory.
BLOCK_BYTES = 40_000_000
#: Tokens of a block whose sequences are looked at together, in whole texts.
STRETCH_TOKENS = 250_000
#: Tokens of the corpus for each key range, which bounds the keys that meet in one group.
RANGE_TOKENS = 2_000_000
#: Texts are scored in so many shares, one after the other, as all their words and states are shuffled.
SHARES = 4
_TURN = 23
#: The end of a text, which also stands before its first word.
_END = b""
_END_KEY = np.uint64(xxhash.xxh64_intdigest(_END))

_BLOCK = "block long, tokens long, learned long, ids array<long>, keys binary, trained binary, learn binary, sizes binary, places binary"
_COUNTS = "range long, block long, keys binary, n binary"


def _squeezed(values: np.ndarray) -> bytes:
    """A compressed array: bytes of equal weight stand together, as they resemble each other most."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _opened(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _values(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The compressed arrays of a column, one after the other."""
    return np.concatenate([np.empty(0, kind), *(_opened(data, kind) for data in rows.column(name).to_pylist())])


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys by their distances, which are shorter than the keys."""
    return _squeezed(np.diff(keys, prepend=np.uint64(0)))


def _keys(rows: pa.Table) -> list[np.ndarray]:
    """The sorted keys in every row of a table."""
    return [np.cumsum(_opened(data, np.uint64)) for data in rows.column("keys").to_pylist()]


def _all_keys(rows: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *_keys(rows)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: a vocabulary with training counts, and the texts with their ends as places in it."""
    task, block = TaskContext.get().partitionId(), 0
    known: defaultdict = defaultdict()
    known.default_factory = known.__len__
    texts, ids, learn, size = [], [], [], 0

    def packed():
        places = np.concatenate(texts)
        sizes = np.array([len(t) for t in texts], np.int32)
        trained = np.bincount(places, np.repeat(learn, sizes), len(known)).astype(np.int64)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        arrays = keys, trained, np.array(learn, bool), sizes, places
        row = task << 32 | block, len(places), int(trained.sum()), ids, *map(_squeezed, arrays)
        kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _BLOCK.split(", "))])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

    for batch in batches:
        for doc_id, text, learns in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = (text.as_py() or "").encode()
            words = data.lower().split()
            words.append(_END)
            texts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            ids.append(doc_id)
            learn.append(bool(learns))
            size += len(data) + 8 * len(words)
            if size >= BLOCK_BYTES:
                yield packed()
                known.clear()
                texts, ids, learn, size, block = [], [], [], 0, block + 1
    if ids:
        yield packed()


def _by_range(docs: pa.Table, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """A row for each range, by the first ``bits`` bits, of a block's sorted distinct keys with its own counts."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    block, counts = docs.column("block")[0].as_py(), counts.astype(np.int32)
    rows = [
        (int(ranges[a]), block, _steps(keys[a:b]), _squeezed(counts[a:b])) for a, b in zip(starts, [*starts[1:], len(keys)])
    ]
    return _table(rows, range=pa.int64(), block=pa.int64(), keys=pa.binary(), n=pa.binary())


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The keys in order, each once; sorting takes less time and memory than a hash table of them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], pa.schema(list(columns.items())))


def _add(rows: pa.Table, least: int) -> pa.Table:
    """Add up one key range, a block at a time: see ``_added_up``."""
    parts = _keys(rows)
    known = _distinct(np.concatenate(parts))
    total, new = np.zeros(len(known), np.int64), np.ones(len(known), bool)
    for keys, n in zip(parts, rows.column("n").to_pylist()):
        total[np.searchsorted(known, keys)] += _opened(n, np.int32)
    answers = []
    for range_, block, keys in zip(rows.column("range").to_pylist(), rows.column("block").to_pylist(), parts):
        at = np.searchsorted(known, keys)
        at = at[total[at] >= least]
        if len(at):
            n, first = total[at], new[at]
            new[at] = False
            answers.append((range_, block, _steps(known[at]), _squeezed(n), _squeezed(first), int((first & (n > 0)).sum())))
    return _table(
        answers, range=pa.int64(), block=pa.int64(), keys=pa.binary(), n=pa.binary(), first=pa.binary(), kinds=pa.int64()
    )


def _added_up(counts: DataFrame, least: int) -> DataFrame:
    """Answer the rows of ``_by_range`` with counts over all blocks, for keys that have ``least`` or more.

    ``first`` marks a key in one of its blocks, and ``kinds`` is the number of marked keys with a count.
    """

    def add(rows: pa.Table) -> pa.Table:
        return _add(rows, least)

    schema = "range long, block long, keys binary, n binary, first binary, kinds long"
    return counts.groupBy("range").applyInArrow(add, schema)


def _stretches(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Cut a block between texts: the texts of each part, and its tokens."""
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // STRETCH_TOKENS, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)]):
        yield slice(a, b), slice(ends[a] - sizes[a], ends[b - 1])


def _sequences(line: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For two words and each greater length up to ``depth + 1``: the key of the context before
    every word, that of the sequence with the word, and whether both lie in one text."""
    key, whole = line, np.ones(len(line), bool)
    inside = np.roll(line, 1) != _END_KEY
    for length in range(2, depth + 2):
        context = np.roll(key, 1)  # the last word is an end, so one stands before the first
        key = (context << np.uint64(_TURN) | context >> np.uint64(64 - _TURN)) ^ line
        if length > 2:
            whole = np.roll(whole, 1) & inside
        yield context, key, whole


def _followed(context: Column, word: Column) -> Column:
    """The key of a sequence, as in ``_sequences``."""
    return F.shiftleft(context, _TURN).bitwiseOR(F.shiftrightunsigned(context, 64 - _TURN)).bitwiseXOR(word)


def _in_blocks(blocks: DataFrame, known: DataFrame, judge: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``judge`` with each block and the rows of ``known`` for it."""
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(judge, schema)


def _longer_sequences(blocks: DataFrame, frequent: DataFrame, known: int, bits: int) -> DataFrame:
    """Sequences of ``known + 1`` words that are frequent in training texts, as counted by ``_added_up``.

    ``frequent`` has the counts of ``known`` words: a longer frequent sequence consists of two frequent ones.
    """

    def count(docs: pa.Table, counts: pa.Table) -> pa.Table:
        vocabulary, places = _values(docs, "keys", np.uint64), _values(docs, "places", np.int32)
        learn, sizes = _values(docs, "learn", bool), _values(docs, "sizes", np.int32)
        here = pd.Index(_all_keys(counts)[_values(counts, "n", np.int64) >= LEAST_COUNT])
        found = []
        for texts, tokens in _stretches(sizes):
            for context, key, whole in _sequences(vocabulary[places[tokens]], known):
                pass
            before = here.get_indexer(context) >= 0
            run = before & np.roll(before, -1) & whole
            own, times = np.unique(key[run & np.repeat(learn[texts], sizes[texts])], return_counts=True)
            keys = _distinct(key[run])
            n = np.zeros(len(keys), np.int32)
            n[np.searchsorted(keys, own)] = times
            found.append((keys, n))
        del here
        keys = _distinct(np.concatenate([own for own, _ in found]))
        n = np.zeros(len(keys), np.int32)
        for own, times in found:
            n[np.searchsorted(keys, own)] += times
        return _by_range(docs, keys, n, bits)

    blocks = blocks.select("block", "keys", "learn", "sizes", "places")
    return _added_up(_in_blocks(blocks, frequent.select("block", "keys", "n"), count, _COUNTS), LEAST_COUNT)


def _spelled(blocks: DataFrame, frequent: DataFrame, depth: int) -> DataFrame:
    """One row for each frequent sequence: its length, context, last word, key and count."""

    def spell(docs: pa.Table, counts: pa.Table) -> pa.Table:
        vocabulary, places = _values(docs, "keys", np.uint64), _values(docs, "places", np.int32)
        first = _values(counts, "first", bool)
        keys, n = _all_keys(counts)[first], _values(counts, "n", np.int64)[first]
        here = pd.Index(keys)
        lengths, contexts, words = np.zeros(len(keys), np.int32), np.zeros_like(keys), np.zeros_like(keys)
        for _, tokens in _stretches(_values(docs, "sizes", np.int32)):
            line = vocabulary[places[tokens]]
            for length, (context, key, whole) in enumerate(_sequences(line, depth), 2):
                at = here.get_indexer(key)
                known = whole & (at >= 0)
                at = at[known]
                lengths[at], contexts[at], words[at] = length, context[known], line[known]
        columns = lengths, *(c.view(np.int64) for c in (contexts, words, keys)), n
        return pa.table(dict(zip(("length", "context", "word", "key", "n"), columns)))

    schema = "length int, context long, word long, key long, n long"
    return _in_blocks(blocks.select("block", "keys", "sizes", "places"), frequent.select("block", "keys", "n", "first"), spell, schema)


def _known_in_blocks(counts: DataFrame, tree: DataFrame, bits: int) -> DataFrame:
    """What the tree has on the keys of each block: ``counts`` has these, by key range."""

    def look_up(asked: pa.Table, states: pa.Table) -> pa.Table:
        here = pd.Index(states.column("key").to_numpy().view(np.uint64))
        gain, fall = (states.column(c).to_numpy() for c in ("gain", "fall"))
        answers = []
        for block, keys in zip(asked.column("block").to_pylist(), _keys(asked)):
            at = here.get_indexer(keys)
            at = at[at >= 0]
            if len(at):
                answers.append((block, _steps(here.to_numpy()[at]), _squeezed(gain[at]), _squeezed(fall[at])))
        return _table(answers, block=pa.int64(), keys=pa.binary(), gain=pa.binary(), fall=pa.binary())

    states = tree.withColumn("range", F.shiftrightunsigned("key", 64 - bits))
    return counts.select("range", "block", "keys").groupBy("range").cogroup(states.groupBy("range")).applyInArrow(
        look_up, "block long, keys binary, gain binary, fall binary"
    )


def _grown(shorter: DataFrame, sequences: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Test the contexts of one length.

    ``sequences(context, word, key, n)`` are frequent, and so are their contexts and suffixes, which
    ``shorter(key, suffix, n, single, chance)`` has with the chance of their last word.  Returns the
    same for ``sequences``, with ``listed`` where the context is retained, and the retained states
    with the log10 factor ``fall`` for words they do not list.
    """
    contexts = shorter.select(F.col("key").alias("context"), F.col("suffix").alias("end"), F.col("n").alias("total"))
    suffixes = shorter.select(F.col("key").alias("suffix"), "single", F.col("chance").alias("before"))
    with passing_tables(sequences.sparkSession, "suffix-tree") as keep:
        rows = sequences.join(contexts, "context").withColumn("suffix", _followed(F.col("end"), F.col("word")))
        rows = keep(rows.drop("end").join(suffixes, "suffix"))
        sums = rows.groupBy("context", "total").agg(
            F.count("*").alias("kinds"), F.sum("n").alias("seen"), F.sum("before").alias("before"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("before"))).alias("gain"),
        )
        rest, rest_before = F.greatest(F.col("total") - F.col("seen"), F.lit(0)), F.greatest(1 - F.col("before"), F.lit(1e-9))
        gain = F.col("gain") + rest * F.log(F.greatest(rest, F.lit(1e-9)) / F.col("total") / rest_before)
        fall = F.log10((rest + DISCOUNT * F.col("kinds")) / F.col("total") / rest_before)
        states = store(sums.where(gain >= LEAST_GAIN).select("context", fall.alias("fall")))
        own = F.when(F.col("fall").isNotNull(), (F.col("n") - DISCOUNT) / F.col("total"))
        tested = rows.join(states, "context", "left").select(
            "key", "suffix", "n", "single", F.coalesce(own, "before").alias("chance"),
            F.col("fall").isNotNull().alias("listed"),
        )
        return store(tested), states.withColumnRenamed("context", "key")


def _summed(docs: pa.Table, states: pa.Table, seen: np.ndarray, single: np.ndarray, depth: int) -> np.ndarray:
    """Sums over each text of a block: of ``seen`` and ``single``, which every word of its vocabulary
    has, and of what the tree's ``states`` add to ``single``."""
    vocabulary, places = _values(docs, "keys", np.uint64), _values(docs, "places", np.int32)
    sizes = _values(docs, "sizes", np.int32)
    here = pd.Index(_all_keys(states))
    # One more value at the end, where -1 leads: what the tree does not know.
    gain = np.append(_values(states, "gain", float), np.nan)
    fall = np.nan_to_num(np.append(_values(states, "fall", float), 0.0))
    first = here.get_indexer(vocabulary)
    sums = np.zeros((3, len(sizes)))
    for texts, tokens in _stretches(sizes):
        words = places[tokens]
        at, added = first[words], np.zeros(len(words))
        for _, key, whole in _sequences(vocabulary[words], depth):
            before, at = np.roll(at, 1), here.get_indexer(key)
            own = gain[at]
            added = np.where(whole, np.where(np.isnan(own), added + fall[before], own), added)
        text = np.repeat(np.arange(texts.stop - texts.start), sizes[texts])
        sums[:, texts] = [np.bincount(text, values) for values in (seen[words], single[words], added)]
    return sums


def _scores(rows: DataFrame, depth: int, store: Callable[[DataFrame], DataFrame]) -> Iterator[DataFrame]:
    """The scores of ``rows(id, text, train)``, a share of the blocks at a time."""
    blocks = store(rows.mapInArrow(_pack, _BLOCK))
    tokens, total = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    bits = max(1, (tokens // RANGE_TOKENS).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (pa.Table.from_batches([batch.slice(k, 1)]) for k in range(len(batch))):
                keys = _values(docs, "keys", np.uint64)
                order = np.argsort(keys)
                yield from _by_range(docs, keys[order], _values(docs, "trained", np.int64)[order], bits).to_batches()

    words = store(_added_up(blocks.select("block", "keys", "trained").mapInArrow(count_words, _COUNTS), 0))
    kinds = words.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    base = lambda count: (count + 0.5) / (total + 0.5 * (kinds + 1))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch])
            n = _values(counts, "n", np.int64)
            frequent = _values(counts, "first", bool) & (n >= LEAST_COUNT)
            yield pa.RecordBatch.from_pydict({"key": _all_keys(counts)[frequent].view(np.int64), "n": n[frequent]})

    single = base(F.col("n"))
    frequent = words.select("keys", "n", "first").mapInArrow(list_words, "key long, n long")
    tested = frequent.select("key", F.lit(0).cast("long").alias("suffix"), "n", single.alias("single"), single.alias("chance"))
    counted = [words]
    for length in range(1, depth + 1):
        counted.append(store(_longer_sequences(blocks, counted[-1], length, bits)))
    with passing_tables(rows.sparkSession, "suffix-tree") as keep:
        found = keep(_spelled(blocks, reduce(DataFrame.unionByName, counted[1:]), depth))
        gains, falls = [], []
        for length in range(2, depth + 2):
            sequences = found.where(F.col("length") == length).select("context", "word", "key", "n")
            tested, states = _grown(tested, sequences, keep)
            gains.append(tested.where("listed").select("key", F.log10(F.col("chance") / F.col("single")).alias("gain")))
            falls.append(states)
        # Where a context is not retained, its successors have the chance that the shorter one gives them.
        tree = store(reduce(DataFrame.unionByName, gains).join(reduce(DataFrame.unionByName, falls), "key", "full"))

    def score_block(docs: pa.Table, known: pa.Table) -> pa.Table:
        counts, states = known.filter(pc.is_valid(known.column("n"))), known.filter(pc.is_null(known.column("n")))
        of_word = pd.Index(_all_keys(counts)).get_indexer(_values(docs, "keys", np.uint64))
        seen = _values(counts, "n", np.int64)[of_word]
        n_known, plain, added = _summed(docs, states, seen > 0, np.log10(base(seen)), depth)
        return pa.table({
            "id": pc.list_flatten(docs.column("ids")),
            "n_tokens": _values(docs, "sizes", np.int32).astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(plain), total, np.int64),
            "base_score": plain,
            "score": plain + added,
        })

    for share in range(SHARES):
        chosen = F.pmod(F.xxhash64("block"), F.lit(SHARES)) == share
        states = _known_in_blocks(reduce(DataFrame.unionByName, counted).where(chosen), tree, bits)
        known = words.where(chosen).select("block", "keys", "n").unionByName(states, allowMissingColumns=True)
        yield _in_blocks(
            blocks.where(chosen).select("block", "keys", "ids", "sizes", "places"), known, score_block,
            "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )


def score_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "train", depth: int = DEPTH
) -> DataFrame:
    """Score every text with a model of those where ``train_col`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``.  Tokens are
    the words, split at ASCII white space with A-Z lower-cased, and one end.  Both
    scores are log10 probabilities: ``base_score`` from smoothed single-token counts,
    ``score`` from the suffix tree with contexts of up to ``depth`` words, at least two.
    A null or empty text is just its end.  Without training texts the two are equal.
    Repeated rows are scored and counted each time.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(train_col).alias("train"))
    with passing_tables(docs.sparkSession, "suffix-tree") as store:
        shares = [materialize(share, "suffix-tree") for share in _scores(rows, depth, store)]
    return reduce(DataFrame.unionByName, shares).withColumnRenamed("id", id_col)
