"""Find credentials in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds the few places where a credential can start.
Only there are the full patterns tried, each anchored to that place.  Token
formats that carry their own checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

# Kind, the keywords it starts with (lower case), its pattern and the least length of the named group.
_RULES = (
    (
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<key>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", ("akia",), r"(?P<key>AKIA[A-Z0-9]+)", 20),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"(?P<key>gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])", 40),
    ("npm", ("npm_",), r"(?P<key>npm_[A-Za-z0-9]{36})(?![A-Za-z0-9])", 40),
)
_HEX_LENGTH = 24
_HEX = re.compile(rb"[0-9a-f]+")
# Lower-case hexadecimal digits become "h" and all else a blank, so a long run is a plain keyword.
_HEX_CLASS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_HEX_RUN = b"h" * _HEX_LENGTH
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_digits(body: str) -> str:
    """The six base-62 digits of a body's CRC-32, which end GitHub and npm tokens."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = _BASE62[rest] + digits
    return digits


@lru_cache(1)
def _scanner():
    automaton = ahocorasick.Automaton()
    for k, (_, keywords, _, _) in enumerate(_RULES):
        for word in keywords:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton, [re.compile(pattern.encode()) for _, _, pattern, _ in _RULES]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind.

    Matches of one kind never overlap: the leftmost one wins, also when it is then
    dropped as too short or for a wrong checksum.
    """
    data = (text or "").encode()
    automaton, patterns = _scanner()
    done = [0] * len(_RULES)
    found = []
    # One character for each byte, so that positions stay those of the bytes.
    for last, (k, size) in automaton.iter(data.lower().decode("latin-1")):
        start = last + 1 - size
        if start < done[k] or not (match := patterns[k].match(data, start)):
            continue
        done[k] = match.end()
        kind, key = _RULES[k][0], match["key"]
        if len(key) >= _RULES[k][3] and (kind in BASE_KINDS or checksum_digits(key[4:-6].decode()) == key[-6:].decode()):
            found.append((kind, start, match.end()))
    classes = data.translate(_HEX_CLASS)
    at = classes.find(_HEX_RUN)
    while at >= 0:
        end = _HEX.match(data, at).end()
        found.append(("hex", at, end))
        at = classes.find(_HEX_RUN, end)
    if found and not data.isascii():
        found = [(kind, len(data[:a].decode()), len(data[:b].decode())) for kind, a, b in found]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Array of ``struct<kind, start, end>`` for a text column; empty for null."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return scan(text)


def redact(text: str | None, mark: str = "[redacted]") -> str | None:
    """The text with every stretch of secrets replaced by ``mark``, again until none is left.

    A cut can join what stood on both sides of a short match; hence the repetition.
    """
    while text and (spans := find_secrets(text)):
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        text = "".join([*parts, text[done:]])
    return text


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[redacted]") -> DataFrame:
    """Replace the secrets in a text column.  Other columns and all rows stay; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, mark))

    return docs.withColumn(text_col, clean(F.col(text_col)))
