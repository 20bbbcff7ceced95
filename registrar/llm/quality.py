"""Text quality classifier: a generalised additive model with pairwise terms.

Every feature has a lookup table over its quantile bins, and so has every chosen
pair of features.  The tables are learned by cyclic boosting: round after round,
each feature in turn gets one shallow tree fitted to the present residuals.
Scoring adds table entries, so it is a few vectorised lookups per document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are fitted; which ones is decided by a hash of their id.
MAX_TRAINING_ROWS = 20_000

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_SYMBOLS = b"#$%&*+<=>@\\^_|~!{}[]"

FEATURES = (
    "upper-case share of ASCII letters",
    "symbol share of bytes",
    "digit share of bytes",
    "share of words equal to the word before",
    "share of words holding a symbol",
    "share of words without letters or digits",
    "share of the most frequent word",
    "share of words ending in a full stop or comma",
    "mean word length",
)


def text_features(text: str | None) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text; a text without words has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    size, count = len(data), len(words)
    upper = size - len(data.translate(None, _LETTERS.upper()))
    lower = size - len(data.translate(None, _LETTERS))
    symbols = size - len(data.translate(None, _SYMBOLS))
    digits = size - len(data.translate(None, b"0123456789"))
    again = sum(map(bytes.__eq__, words, words[1:]))
    seen = Counter(words)
    marked = bare = stops = 0
    for word, n in seen.items():
        if word[-1] in b".,":
            stops += n
        rest = word.translate(None, _SYMBOLS)
        if len(rest) < len(word):
            marked += n
            if not rest:
                bare += n
    return (
        upper / max(1, upper + lower),
        symbols / size,
        digits / size,
        again / count,
        marked / count,
        bare / count,
        max(seen.values()) / count,
        stops / count,
        sum(map(len, words)) / count,
    )


def feature_matrix(texts) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """One shallow regression tree over ordered bins: values per bin.

    Splits the segment with the largest gain until there are ``leaves`` of them.
    """
    g, w = np.r_[0, gradient.cumsum()], np.r_[0, weight.cumsum()]
    score = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(w[at] - w[a] >= least) & (w[b] - w[at] >= least)]
            if len(at):
                gain = score(a, at) + score(at, b) - score(a, b)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return values


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges, one table per feature and one per pair, and the base log-odds."""

    base: float
    edges: tuple[np.ndarray, ...]
    single: tuple[np.ndarray, ...]
    coarse: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for i, j, table in self.pairs:
            rows = np.searchsorted(self.coarse[i], x[:, i], "right")
            total += table[rows, np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64, pair_bins: int = 8,
    pair_count: int = 6, least: float = 2.0,
) -> AdditiveModel:
    """Boost the single-feature tables, then the pairs whose cells explain most of what is left.

    Without rows, or with one label only, the model gives every text the same score.
    """
    kinds = x.shape[1]
    quantiles = lambda n: tuple(np.unique(np.quantile(x[:, k], np.arange(1, n) / n)) if len(x) else np.empty(0) for k in range(kinds))
    edges, coarse = quantiles(bins), quantiles(pair_bins)
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    single = [np.zeros(len(e) + 1) for e in edges]
    if not 0 < y.sum() < len(y):
        return AdditiveModel(base, edges, tuple(single), coarse, ())
    at = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(len(x), base)
    slopes = lambda: ((p := 1 / (1 + np.exp(-total))), y - p, p * (1 - p))
    for _ in range(rounds):
        for k in range(kinds):
            _, g, w = slopes()
            n = len(single[k])
            step = rate * np.clip(_tree(np.bincount(at[k], g, n), np.bincount(at[k], w, n), 4, least), -4, 4)
            single[k] += step
            total += step[at[k]]
    cell = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(coarse)]
    shape = [len(e) + 1 for e in coarse]
    flat = {(i, j): cell[i] * shape[j] + cell[j] for i, j in combinations(range(kinds), 2)}
    _, g, w = slopes()
    size = {p: shape[p[0]] * shape[p[1]] for p in flat}
    gain = {p: float((np.bincount(c, g, size[p]) ** 2 / (np.bincount(c, w, size[p]) + 1)).sum()) for p, c in flat.items()}
    tables = {p: np.zeros(size[p]) for p in sorted(gain, key=gain.get, reverse=True)[:pair_count]}
    for _ in range(rounds // 3):
        for p, table in tables.items():
            _, g, w = slopes()
            step = rate * np.clip(np.bincount(flat[p], g, size[p]) / (np.bincount(flat[p], w, size[p]) + 1), -4, 4)
            table += step
            total += step[flat[p]]
    pairs = tuple((i, j, t.reshape(shape[i], shape[j])) for (i, j), t in tables.items())
    return AdditiveModel(base, edges, tuple(single), coarse, pairs)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> AdditiveModel:
    """Fit ``labels(id, quality)`` on the texts of ``docs``.

    Labels other than 0 and 1 and rows without id are ignored; a repeated label
    row counts once and contradicting labels of one id are averaged and rounded up.
    At most ``max_rows`` documents are read for the fit, chosen by a hash of the
    id, so the driver holds a few numbers for each of those and nothing else.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
    chosen = usable.groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("_quality"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(feature_matrix(texts)))

    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")  # max_rows pairs of numbers
        .select(features("_text").alias("x"), "_quality", "_id")
        .dropDuplicates(["_id"])
        .toPandas()
    )
    rows = rows.sort_values("_id")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows["_quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the model's score of each whole text; null counts as empty.

    An existing column named like ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(feature_matrix(texts)))

    return docs.withColumn(score_col, score(F.col(text_col)))
