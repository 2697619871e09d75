"""Text quality from a generalised additive model with pairwise interactions.

Each text is measured by a few numbers (:data:`FEATURES`): shares of kinds of
characters, of repeated words, phrases and lines, and its length. The model
holds one lookup table for each feature and for some pairs of features. A
text's score is the logistic function of the sum of its table entries, so what
each measure adds can be read off the tables.

The tables are learnt by cyclic boosting: round after round, each feature in
turn gets a small step from a tree of up to three leaves that is fitted to what
the other tables leave unexplained. Pairs follow in the same way, with trees
that split one feature and then the other, for the pairs that explain most of
the rest.

Only the measures of a bounded sample of labelled texts reach the driver, never
the texts. Null texts count as empty; both have a defined score, as all their
measures are 0. Without labels every text gets 0.5; with labels of one kind
only, all tables stay close to 0 and the score is near that label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",  # natural logarithm of 1 + the number of words
    "word_bytes",  # mean length of a word
    "symbols",  # share of # * $ % & < > ~ ^ = _ + @ \ / { } [ ] among the visible bytes
    "separators",  # share of |
    "exclamations",  # share of ! and ?
    "stops",  # share of . , ; and :
    "digits",  # share of 0-9
    "capitals",  # share of A-Z among the ASCII letters
    "echoes",  # share of words equal to the word before
    "repeats",  # share of three-word phrases that occurred before
    "copied_lines",  # share of lines equal to an earlier line
)
_CLASSES = {
    "symbols": b"#*$%&<>~^=_+@\\/{}[]", "separators": b"|", "exclamations": b"!?", "stops": b".,;:", "digits": b"0123456789",
}
_CAPITALS, _SMALL = slice(65, 91), slice(97, 123)
_SPACES = list(b" \t\n\x0b\f\r")


@dataclass(frozen=True)
class Settings:
    """Bounds and steps of the fit. The sample is bounded in rows; each sampled text is measured whole."""

    labelled_texts: int = 20_000
    bins: int = 64
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 300
    pair_rounds: int = 100
    rate: float = 0.1
    least_texts: int = 5  # in a leaf
    smoothing: float = 1.0  # added to each leaf's curvature, so that rare bins move less


@dataclass
class QualityModel:
    """Lookup tables by feature and by pair of features, with the bin edges of each feature."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    tables: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)] * len(FEATURES))
    pair_edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Scores of texts from their measures (one row per text)."""
        total = np.full(len(measures), self.intercept)
        for column, edges, table in zip(measures.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_edges[a], measures[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], measures[:, b], side="right")]
        return _logistic(total)


def measure(text: str | None) -> list[float]:
    """The features of one text, in the order of :data:`FEATURES`."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    visible = len(data) - int(counts[_SPACES].sum())
    capitals, small = int(counts[_CAPITALS].sum()), int(counts[_SMALL].sum())
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    phrases = codes[:-2] * 31 + codes[1:-1] * 1_000_003 + codes[2:] * 998_244_353
    lines = [line for line in data.split(b"\n") if line]
    return [
        float(np.log1p(len(words))), visible / len(words),
        *[int(counts[list(kind)].sum()) / visible for kind in _CLASSES.values()],
        capitals / max(capitals + small, 1),
        float((codes[1:] == codes[:-1]).sum()) / len(words),
        1 - len(np.unique(phrases)) / len(phrases) if len(phrases) else 0.0,
        1 - len(set(lines)) / len(lines),
    ]


def _logistic(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Bin edges between neighbouring values, at the quantiles if there are more values than bins."""
    values = np.unique(column)
    last = np.arange(len(values) - 1)
    if len(values) > bins:
        cuts = np.quantile(column, np.arange(1, bins) / bins, method="closest_observation")
        last = np.intersect1d(np.searchsorted(values, cuts), last)
    return (values[last] + values[last + 1]) / 2


def _leaves(slope: np.ndarray, curve: np.ndarray, texts: np.ndarray, s: Settings, splits: int) -> np.ndarray:
    """One value per bin from a tree of at most ``splits`` cuts, the best cut first."""
    def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + s.smoothing)

    cuts = [0, len(slope)]
    for _ in range(splits):
        best = (1e-9, None)
        for start, stop in zip(cuts, cuts[1:]):
            g, h, n = (np.cumsum(part[start:stop]) for part in (slope, curve, texts))
            better = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
            better[(n[:-1] < s.least_texts) | (n[-1] - n[:-1] < s.least_texts)] = 0
            if len(better) and better.max() > best[0]:
                best = (better.max(), start + int(better.argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.empty(len(slope))
    for start, stop in zip(cuts, cuts[1:]):
        values[start:stop] = slope[start:stop].sum() / (curve[start:stop].sum() + s.smoothing)
    return values


def _pair_leaves(slope: np.ndarray, curve: np.ndarray, texts: np.ndarray, s: Settings) -> tuple[np.ndarray, float]:
    """Values of a tree that cuts the first feature once and each half by the second, and what it explains."""
    best = (np.zeros_like(slope), 0.0)
    for cut in range(1, len(slope)):
        values = np.vstack([np.tile(_leaves(slope[half].sum(0), curve[half].sum(0), texts[half].sum(0), s, 1), (size, 1))
                            for half, size in ((slice(0, cut), cut), (slice(cut, None), len(slope) - cut))])
        explained = float((values * slope).sum() - (values * values * curve).sum() / 2)
        if explained > best[1]:
            best = (values, explained)
    return best


def fit(measures: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> QualityModel:
    """Learn the tables from the measures of labelled texts (one row per text) and their labels, 0 or 1."""
    s, y = settings, labels.astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = QualityModel(intercept=float(np.log(share / (1 - share))))
    if not len(y):
        return model
    total = np.full(len(y), model.intercept)
    model.edges = [_edges(column, s.bins) for column in measures.T]
    places = [np.searchsorted(edges, column, side="right") for edges, column in zip(model.edges, measures.T)]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]

    def histogram(where: np.ndarray, size: int) -> list[np.ndarray]:
        p = _logistic(total)
        return [np.bincount(where, weight, size) for weight in (y - p, p * (1 - p), None)]

    for _ in range(s.rounds):
        for where, table in zip(places, model.tables):
            step = s.rate * _leaves(*histogram(where, len(table)), s, 2)
            table += step
            total += step[where]

    model.pair_edges = [_edges(column, s.pair_bins) for column in measures.T]
    coarse = [np.searchsorted(edges, column, side="right") for edges, column in zip(model.pair_edges, measures.T)]

    def pair_step(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        parts = histogram(coarse[a] * shape[1] + coarse[b], shape[0] * shape[1])
        return _pair_leaves(*[part.reshape(shape) for part in parts], s)

    promise = {pair: pair_step(*pair) for pair in combinations(range(measures.shape[1]), 2)}
    chosen = sorted((pair for pair in promise if promise[pair][1] > 0), key=lambda pair: -promise[pair][1])[: s.pairs]
    model.pair_tables = {pair: np.zeros_like(promise[pair][0]) for pair in chosen}
    for _ in range(s.pair_rounds):
        for (a, b), table in model.pair_tables.items():
            step = s.rate * pair_step(a, b)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          settings: Settings = Settings()) -> QualityModel:
    """Fit on a bounded sample of labelled rows, drawn in hash order; rows of ``labels`` without ``quality`` don't count.

    Pass only the labels that may be learnt from.
    """
    rows = labels.where(F.col("quality").isNotNull()).select(id_col, "quality")
    drawn = rows.orderBy(F.xxhash64(F.col(id_col), F.lit("quality")), "quality").limit(settings.labelled_texts)

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(text) for text in texts], dtype=object)

    texts = docs.select(id_col, F.col(text_col).alias("sample"))
    sample = texts.join(F.broadcast(drawn), id_col).select(measures("sample").alias("measures"), "quality").collect()
    # Sums of floats depend on the order, and rows arrive in any.
    sample.sort(key=lambda row: (row.measures, row.quality))
    return fit(np.array([row.measures for row in sample]).reshape(-1, len(FEATURES)), np.array([row.quality for row in sample]), settings)


def scorer(docs: DataFrame, model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from whole texts to scores between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measures = np.array([measure(text) for text in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(measures))

    return score
