"""Token ids of a corpus in compressed shards that can be searched: wavelet matrices.

A shard holds the ids bit-plane by bit-plane.  In each plane the ids stand sorted by
the bits above it, in their old order otherwise.  Counts of ones before every block
of a plane make ranks cheap, so single tokens, counts and the places of a token are
found without unpacking the rest.

Layout, little-endian: magic, then five 64-bit numbers (ids, documents, planes, bits
per block, length of the document table), the table (zstd: 64-bit document ids and
token counts), and for each plane the number of its zeros, the ones before each
block, the end of each compressed block, and the blocks (zstd).
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 2_000_000
_MAGIC, _BLOCK_BITS = b"WAVMAT01", 1 << 17
_NO_ID = np.iinfo(np.int64).min  # stands for a null document id
_CACHED = 1_000_000
_GATHERED = 1_000_000  # words of a text put together at a time
# Letters, then ASCII punctuation without apostrophe: the tokenizer always parts the two.
_LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)")

# So a stop or comma between a letter and a blank can stand as a word of its own.
_LETTER_AND_STOP = r"([a-z])([.,]) "


def write_shard(ids: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """The file of a shard with the ids of all its documents one after the other."""
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = max(1, int(ids.max(initial=0)).bit_length())
    table = pack(doc_ids.astype("<i8").tobytes() + sizes.astype("<i8").tobytes())
    parts = [_MAGIC, struct.pack("<5q", len(ids), len(doc_ids), planes, _BLOCK_BITS, len(table)), table]
    line = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    for plane in range(planes - 1, -1, -1):
        ones = (line >> plane & 1).astype(bool)
        starts = np.arange(0, len(ids), _BLOCK_BITS)
        before = np.r_[0, np.cumsum(np.add.reduceat(ones, starts, dtype=np.int64))] if len(ids) else np.zeros(1)
        bits = np.packbits(ones).tobytes()
        blocks = [pack(bits[i : i + _BLOCK_BITS // 8]) for i in range(0, len(bits), _BLOCK_BITS // 8)]
        ends = np.cumsum([0, *map(len, blocks)])
        line = np.concatenate([line[~ones], line[ones]])
        parts += [struct.pack("<q", len(ids) - int(before[-1])), before.astype("<i8").tobytes(), ends.astype("<i8").tobytes(), *blocks]
    return b"".join(parts)


class TokenShard:
    """Reads a shard's file; positions count from 0."""

    def __init__(self, data: bytes) -> None:
        if data[:8] != _MAGIC:
            raise ValueError("not a token shard")
        self.size, docs, planes, self.block_bits, table = struct.unpack_from("<5q", data, 8)
        rows = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[48 : 48 + table]), "<i8")
        self.doc_ids, self.sizes = rows[:docs], rows[docs:]
        self._data, at = data, 48 + table
        count = -(-self.size // self.block_bits)
        self._planes = []
        for _ in range(planes):
            zeros, = struct.unpack_from("<q", data, at)
            before, ends = np.frombuffer(data, "<i8", 2 * (count + 1), at + 8).reshape(2, -1)
            at += 8 + 16 * (count + 1)
            self._planes.append((zeros, before, ends + at))
            at += int(ends[-1])
        self._block = lru_cache(64)(self._read_block)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        _, _, ends = self._planes[plane]
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self._data[ends[block] : ends[block + 1]]), np.uint8)

    def _rank(self, plane: int, at: int) -> int:
        """Ones before a position of a plane."""
        block, rest = divmod(at, self.block_bits)
        ones = int(self._planes[plane][1][block])
        if rest:
            bits = self._block(plane, block)
            ones += int(np.bitwise_count(bits[: rest // 8]).sum())
            ones += (int(bits[rest // 8]) >> (8 - rest % 8)).bit_count() if rest % 8 else 0
        return ones

    def _select(self, plane: int, nth: int, bit: int) -> int:
        """Position of the nth one or zero of a plane, from 0."""
        before = self._planes[plane][1]
        if not bit:
            before = np.minimum(np.arange(len(before)) * self.block_bits, self.size) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self._block(plane, block))[: self.size - block * self.block_bits]
        return block * self.block_bits + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def token(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, (zeros, _, _) in enumerate(self._planes):
            ones = self._rank(plane, at)
            bit = self._rank(plane, at + 1) - ones
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        if token >> len(self._planes):
            return 0, 0
        for plane, (zeros, _, _) in enumerate(self._planes):
            low, high = self._rank(plane, start), self._rank(plane, stop)
            if token >> (len(self._planes) - 1 - plane) & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        low, high = self._range(token, start, self.size if stop is None else stop)
        return high - low

    def find(self, token: int, nth: int = 0) -> int:
        """Position of the nth occurrence of an id, from 0; -1 if there are not as many."""
        low, high = self._range(token, 0, self.size)
        at = low + nth
        if at >= high:
            return -1
        for plane in range(len(self._planes) - 1, -1, -1):
            bit = token >> (len(self._planes) - 1 - plane) & 1
            at = self._select(plane, at - self._planes[plane][0] if bit else at, bit)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        line = np.zeros(self.size, np.uint32)
        for plane in range(len(self._planes) - 1, -1, -1):
            zeros, before, _ = self._planes[plane]
            packed = [self._read_block(plane, k) for k in range(len(before) - 1)]
            ones = np.unpackbits(np.concatenate(packed), count=self.size).astype(bool) if packed else np.empty(0, bool)
            above = np.empty_like(line)
            above[~ones], above[ones] = line[:zeros], line[zeros:] | np.uint32(1 << (len(self._planes) - 1 - plane))
            line = above
        return line


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    The tokenizer never joins characters across white space, so a text's ids are those
    of its parts between blanks and line feeds.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only, many in one text: each ends with its first word-end token."""
        for low in range(0, len(words), 100):
            some = words[low : low + 100]
            ids = np.array(self._ids([" ".join(some)])[0], np.uint32)
            ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
            if len(ends) == len(some):
                packed, cuts = ids.tobytes(), [0, *ends.tolist()]
                parts = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
            else:  # lower case of a letter can be more than letters
                parts = [array("I", i).tobytes() for i in self._ids(some)]
            self._known.update(zip(some, parts))

    def _learn(self, words: set[str]) -> None:
        """Encode new words, whose letters A to Z are in lower case."""
        known, whole, split = self._known, set(), {}
        letters_only = {word for word in words if word.isascii() and word.isalpha()}
        for word in words - letters_only:
            match = _LETTERS_AND_MARKS.fullmatch(word)
            if match and match[1].lower().isalpha():  # lower case can end in a mark that joins the next one
                split[word] = match[1], match[2]
                if match[2]:
                    whole.add(match[2])
            else:
                whole.add(word)
        self._learn_letters(list((letters_only | {letters for letters, _ in split.values()}).difference(known)))
        whole = list(whole.difference(known))
        known.update(zip(whole, (array("I", ids).tobytes() for ids in self._ids(whole))))
        for word, (letters, marks) in split.items():
            known[word] = known[letters] + known[marks] if marks else known[letters]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        plain = pc.ascii_lower(pc.replace_substring(texts.fill_null(""), "\n", " "))
        split = pc.split_pattern(pc.replace_substring_regex(plain, _LETTER_AND_STOP, r"\1 \2 "), " ")
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self._known) > _CACHED:
            self._known.clear()
        self._learn(set(words).difference(self._known))
        found = [self._known[word] for word in words]
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        parts = []
        for low in range(0, len(places), _GATHERED):
            some = places[low : low + _GATHERED]
            n = sizes[some]
            parts.append(ids[np.repeat(starts[some] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
        packed = b"".join(parts)
        ends = np.r_[0, np.cumsum(sizes[places])][np.r_[0, np.cumsum(split.value_lengths().to_numpy())]] * 4
        return [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_token_shards(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode all texts, in ascending id order, into stored shards: ``(part, shard, n_tokens, data)``.

    ``data`` is a shard's file; ``part`` and ``shard`` give the order.  Every document
    ends with ``END_ID``; a null or empty text has only that.  Null ids come first, and
    repeated ids stand together in the order of their texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        packed, ids, size = [], [], 0
        end = np.array([END_ID], "<u4").tobytes()

        def file() -> pa.RecordBatch:
            sizes = np.array([len(p) // 4 for p in packed])
            data = write_shard(np.frombuffer(b"".join(packed), "<u4"), np.array(ids), sizes)
            columns = [pa.array([part]), pa.array([shard]), pa.array([int(sizes.sum())]), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "shard", "n_tokens", "data"])

        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                rows = batch.slice(low, 2000)
                for doc_id, found in zip(rows.column(0).to_pylist(), word_encoder(tokenizer).encode(rows.column(1))):
                    packed.append(found + end)
                    ids.append(_NO_ID if doc_id is None else doc_id)
                    size += len(found) // 4 + 1
                    if size >= shard_tokens:
                        yield file()
                        packed, ids, size, shard = [], [], 0, shard + 1
        if ids:
            yield file()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialize(ordered.mapInArrow(write, "part long, shard long, n_tokens long, data binary"), "token-shards")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the shards: ``start`` counts the ids of
    all documents before it, ``ids`` are its own as packed little-endian 32-bit numbers."""
    # One row per shard, without its data.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = TokenShard(data.as_py())
                ids, ends = shard.tokens().astype("<u4"), np.cumsum(shard.sizes)
                own = [ids[a:b].tobytes() for a, b in zip(ends - shard.sizes, ends)]
                doc_ids = pa.array(shard.doc_ids, mask=shard.doc_ids == _NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(start + ends - shard.sizes), pa.array(own, pa.binary())], ["doc_id", "start", "ids"]
                )

    return shards.join(starts, ["part", "shard"]).select("start", "data").mapInArrow(read, "doc_id long, start long, ids binary")
