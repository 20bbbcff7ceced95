"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece exactly one token can come last in its encoding.  A
token may follow another one if merging their joined bytes gives the two back.
So the table of last tokens grows byte by byte, text can be appended without
encoding again what is there, and after an edit only the entries up to the point
where the old ones hold again are renewed.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What a worker remembers and looks at together; an executor may run many workers.
_CACHED_PAIRS = 400_000
_CACHED_WORDS = 400_000
_GROUP_CHARS = 2_000_000


class Vocabulary:
    """Token ranks, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.numbers = [str(rank) for rank in range(len(self.tokens))]
        self.longest = max(map(len, ranks), default=0)
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.known_pairs: dict[int, bool] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
            if rank == float("inf"):
                raise ValueError(f"no merges lead to {token!r}")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token while it is merged, each with the
        rank of the merge that takes it up; the whole token is never taken up."""
        if (known := self._edges.get((rank, right))) is None:
            token = self.tokens[rank]
            known = [(token, float("inf"))]
            while len(token) > 1:
                above = self.ranks[token]
                token = self.halves(token)[right]
                known.insert(0, (token, above))
            self._edges[rank, right] = known
        return known

    def follows(self, first: int, second: int) -> bool:
        """Whether no merge ever joins bytes of two neighbouring tokens."""
        key = first << 32 | second
        if (known := self.known_pairs.get(key)) is None:
            if len(self.known_pairs) > _CACHED_PAIRS:
                self.known_pairs.clear()
            left, right = self._edge(first, True), self._edge(second, False)
            i = j = 0
            known = True
            while True:
                (a, a_until), (b, b_until) = left[i], right[j]
                merge = self.ranks.get(a + b)
                # Of equal merges the leftmost comes first.
                if merge is not None and merge < a_until and merge <= b_until:
                    known = False
                    break
                if i + 1 == len(left) and j + 1 == len(right):
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            self.known_pairs[key] = known
        return known


class PrefixTable:
    """The encoding of a growing or edited byte string, by the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def _grow(self, stop: int) -> None:
        """Fill the entries up to the prefix of ``stop`` bytes."""
        data, last, longest = self.data, self.last, self.vocabulary.longest
        ranks, known, follows = self.vocabulary.ranks.get, self.vocabulary.known_pairs.get, self.vocabulary.follows
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = ranks(data[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    good = known(before << 32 | token)
                    if not (follows(before, token) if good is None else good):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        self.data += more
        self._grow(len(self.data))

    def turn_into(self, data: bytes) -> None:
        """Become the table of ``data``, keeping the entries of the prefix both have."""
        old, same = self.data, 0
        for x, y in zip(old, data):
            if x != y:
                break
            same += 1
        del self.last[same:]
        self.data = data[:same]
        self.append(data[same:])

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start:stop``; returns how many entries were renewed."""
        old, tail = self.last, self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start]
        shift, same = start + len(new), 0
        while len(self.last) < len(self.data):
            end = len(self.last) + 1
            self._grow(end)
            token = self.last[-1]
            # Later entries depend on as many earlier ones as the longest token has bytes.
            same = same + 1 if end > shift and tail[end - shift - 1] == token else 0
            if same >= self.vocabulary.longest:
                self.last += tail[end - shift :]
                return end - start
        return len(self.last) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.last)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder:
    """Encodes whole texts piece by piece and decodes ids."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self._pieces = regex.compile(pattern)
        self._wide_gap = regex.compile(r"\s\s")
        self._known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the packed ids of words with the blank before them, or the line feed they start with.

        Sorted pieces share prefixes, and with them the entries of the table.
        """
        findall = self._pieces.findall
        split = {
            word: (" " + word,) if word.isalpha() else findall(word if word.startswith("\n") else " " + word) for word in words
        }
        ranks, table, ids = self.vocabulary.ranks, PrefixTable(self.vocabulary), {}
        for data, piece in sorted((p.encode(), p) for p in {p for pieces in split.values() for p in pieces}):
            if (whole := ranks.get(data)) is not None:
                ids[piece] = (whole,)
            else:
                table.turn_into(data)
                ids[piece] = table.tokens()
        for word, pieces in split.items():
            self._known[word] = array("i", [i for piece in pieces for i in ids[piece]]).tobytes()

    def _encode_plainly(self, text: str) -> bytes:
        found = []
        for piece in self._pieces.findall(text):
            word = piece[1:] if piece.startswith(" ") and not piece.isspace() else None
            if (packed := self._known.get(word)) is None:
                data = piece.encode()
                whole = self.vocabulary.ranks.get(data)
                packed = array("i", [whole] if whole is not None else PrefixTable(self.vocabulary, data).tokens()).tobytes()
                if word:
                    self._known[word] = packed
            found.append(packed)
        return b"".join(found)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; none for null.

        No piece goes on from other characters into white space.  So where white space
        has single characters only, each blank or line feed with the word after it is encoded,
        and remembered, by itself.  Lines with wider gaps are encoded as a whole.
        """
        group: list[tuple[str, list[str]] | str] = []
        size = 0
        for text in texts:
            text = text or ""
            group.append(text if self._wide_gap.search(text) else (text, text.replace("\n", " \n").split(" ")))
            size += len(text)
            if size >= _GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group) -> Iterator[np.ndarray]:
        new: set[str] = set()
        for item in group:
            if not isinstance(item, str):
                new.update(item[1][1:])
        if len(self._known) > _CACHED_WORDS:
            self._known = {word: self._known[word] for word in new.intersection(self._known)}
        self._learn(new.difference(self._known))
        known = self._known.__getitem__
        for item in group:
            if isinstance(item, str):
                packed = self._encode_plainly(item)
            else:
                first, *rest = item[1]
                packed = self._encode_plainly(first) + b"".join(map(known, rest))
            yield np.frombuffer(packed, np.int32)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))

    def written(self, ids: Iterable[int]) -> str:
        """Decimal ids joined by blanks."""
        return " ".join(map(self.vocabulary.numbers.__getitem__, ids))

    def decode(self, ids: Sequence[int] | np.ndarray) -> bytes:
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in (ids.tolist() if isinstance(ids, np.ndarray) else ids)])


@lru_cache(2)
def encoder(path: str) -> Encoder:
    return Encoder(Vocabulary.read(path))


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names.

    Every machine that runs tasks must have it there.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_text(text: Column, path: str) -> Column:
    """Array of token ids for a text column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(encoder(path).encode_all(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes of an array of token ids; null for null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([encoder(path).decode(r.values.to_numpy()) if r.is_valid else None for r in rows], pa.binary())

    return decode(ids)
