"""Toxicity by compression distance: which of two dictionaries makes a text's words shorter?

Two zstandard dictionaries are made from a bounded sample of labelled texts,
one from ordinary text, one from the toxic words of toxic texts. A window is
one word between two copies of a fixed ordinary phrase, which costs the same
under both. What a pair of compressed lengths tells depends on the window's own
length, so it is calibrated on the sample: how much more frequent windows with
the same three lengths are among toxic words than among the words of ordinary
texts.

A toxic text holds a few toxic words whatever its length, and a long clean text
holds some that look toxic by chance. So a text's evidence is the log ratio of
two chances of seeing its distinct words: with the usual number of toxic words
among them, and with none. Each word without a toxic look lowers it a little.
The score is a logistic function of the evidence, fitted on the sample.

Labels mark whole texts, so the toxic words are found first: word beginnings
that are much more frequent in toxic than in ordinary texts, chosen greedily
until every toxic text holds several of them. A passage copied across toxic
texts adds nothing once the words that explain them are chosen.

Empty and null texts have no windows and get the lowest score. If the documents
hold no labelled text at all, as in an empty table, nothing tells them apart and
all count as ordinary. With labelled texts of one kind only, the model can't be
fitted and an error says so.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import text_or_empty

LETTERS = re.compile(r"[^\W\d_]+")
LEVEL = 3
LONGEST = 16  # windows of this many bytes or more count as equally long
MOST = 30.0  # evidence beyond this, either way, changes nothing
ORDINARY_WEIGHT = 3  # ordinary texts are more frequent, so marking one as toxic weighs more than missing a toxic one


@dataclass(frozen=True)
class Settings:
    """Bounds of the fit. The texts of the sample are bounded in number and read whole."""

    toxic_texts: int = 1000
    ordinary_texts: int = 2000
    dictionary_bytes: int = 32_768
    toxic_bytes: int = 4_096
    cover: int = 4  # toxic words wanted in each toxic text
    least_evidence: float = 1.5  # log ratio of rates in toxic and ordinary texts; windows with less count as ordinary


@dataclass
class ToxicityModel:
    """Both dictionaries, the phrase around each window, the calibration by lengths, and the logistic weights.

    ``ratios`` holds how many times more frequent windows of these lengths are
    among toxic words; ``toxic_words`` is the usual number of those in a toxic text.
    """

    ordinary: bytes
    toxic: bytes
    phrase: bytes
    ratios: dict[tuple[int, int, int], float] = field(default_factory=dict)
    toxic_words: float = 1.0
    weights: tuple[float, float] = (0.0, 0.0)

    def __post_init__(self) -> None:
        self._known: dict[bytes, float] = {}
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_compressors": []}

    def lengths(self, window: bytes) -> tuple[int, int, int]:
        """Lengths of a window: its own (capped), and compressed with the ordinary and the toxic dictionary."""
        if not self._compressors:
            self._compressors = [_compressor(self.ordinary), _compressor(self.ordinary + self.toxic)]
        framed = self.phrase + b" " + window + b" " + self.phrase
        plain, toxic = (len(compressor.compress(framed)) for compressor in self._compressors)
        return min(len(window), LONGEST), plain, toxic

    def _ratio_of(self, word: bytes) -> float:
        if len(self._known) >= 400_000:
            self._known.clear()
        ratio = self._known[word] = max(
            (self.ratios.get(self.lengths(window), 0.0) for window in windows_of(word)), default=0.0)
        return ratio

    def evidence(self, text: str | None) -> float:
        """Log ratio of the chances of a text's distinct words with and without toxic words among them."""
        known, ratios = self._known, []
        words = set((text or "").lower().encode().split())
        if not words:
            return -MOST
        for word in words:
            ratio = known.get(word)
            if ratio is None:
                ratio = self._ratio_of(word)
            if ratio:
                ratios.append(ratio)
        share = self.toxic_words / (self.toxic_words + len(words))
        total = (len(words) - len(ratios)) * math.log1p(-share) + math.fsum(math.log1p(share * (r - 1)) for r in ratios)
        return max(-MOST, min(total, MOST))

    def score(self, text: str | None) -> float:
        if not self.weights[1]:
            return 1 / (1 + math.exp(-self.weights[0]))
        return 1 / (1 + math.exp(-(self.weights[0] + self.weights[1] * self.evidence(text))))


def windows_of(word: bytes) -> list[bytes]:
    """A word without the marks around it; a very long one is cut into overlapping windows."""
    word = word.strip(b"\"'.,;:!?()[]{}*#$%&|<>-")
    if len(word) <= 64:
        return [word] if word else []
    return [word[start : start + 64] for start in range(0, len(word), 32)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def toxic_beginnings(toxic: list[str], ordinary: list[str], cover: int) -> list[str]:
    """Beginnings of words that explain the toxic texts, found greedily."""

    def beginnings(text: str) -> set[str]:
        return {word[:k] for word in set(LETTERS.findall(text.lower())) for k in range(4, min(len(word), 12) + 1)}

    least = max(2, len(toxic) // 150)
    where: dict[str, set[int]] = defaultdict(set)
    for k, text in enumerate(toxic):
        for part in beginnings(text):
            where[part].add(k)
    where = {part: texts for part, texts in where.items() if len(texts) >= least}
    clean: Counter[str] = Counter()
    for text in ordinary:
        clean.update(part for part in beginnings(text) if part in where)
    open_texts = {k: cover for k in range(len(toxic))}
    # Ordinary texts that hold the beginning count against it.
    cost = {part: 5 * clean[part] * len(toxic) / len(ordinary) for part in where}
    heap = [(cost[part] - len(texts), -len(part), part) for part, texts in where.items()]
    heapq.heapify(heap)
    chosen: list[str] = []
    while heap:
        gain, size, part = heapq.heappop(heap)
        now = sum(k in open_texts for k in where[part]) - cost[part]
        if now < least or any(part.startswith(other) or other.startswith(part) for other in chosen):
            continue
        if now < -gain:
            heapq.heappush(heap, (-now, size, part))
            continue
        chosen.append(part)
        for k in where[part]:
            if k in open_texts:
                open_texts[k] -= 1
                if not open_texts[k]:
                    del open_texts[k]
    return chosen


def fit(toxic: list[str], ordinary: list[str], settings: Settings = Settings()) -> ToxicityModel:
    """Train both dictionaries and calibrate thresholds and weights on labelled texts."""
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    if not toxic or not ordinary:
        raise ValueError("both toxic and ordinary labelled texts are needed")
    half = max(1, len(ordinary) // 2)
    samples = [part for text in ordinary[:half] for part in re.findall(rb".{1,256}", text.lower().encode(), re.S)]
    try:
        trained = zstandard.train_dictionary(settings.dictionary_bytes, samples[:: len(samples) // 100_000 + 1], k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        trained = b"\n".join(samples)
    base = b"\n" + trained[-settings.dictionary_bytes :]
    starts = tuple(toxic_beginnings(toxic, ordinary, settings.cover))
    counts = Counter(word for text in toxic for word in set(LETTERS.findall(text.lower())) if word.startswith(starts))
    # The most frequent words come last, where matches cost least; ties go by the word, so that every run gets the same model.
    words = [word.encode() for word in sorted(counts, key=lambda word: (-counts[word], word))] if starts else []
    excerpt = b" ".join(reversed(words))[-settings.toxic_bytes :]
    model = ToxicityModel(base, b" " + excerpt + b" ", base[-24:])

    cells: dict[bytes, set[tuple[int, int, int]]] = {}
    held: list[Counter[tuple[int, int, int]]] = [Counter(), Counter()]
    sizes = [0, 0]
    for kind, texts in enumerate((toxic, ordinary)):
        for text in texts:
            words = set(text.lower().encode().split())
            sizes[kind] += len(words)
            for word in words:
                if word not in cells:
                    cells[word] = {model.lengths(window) for window in windows_of(word)}
                held[kind].update(cells[word])
    extra: dict[tuple[int, int, int], float] = {}
    for cell, count in held[0].items():
        usual = (held[1][cell] + 0.5) / (sizes[1] + 1) * (sizes[0] + 1)
        if count > 1 and cell[1] > cell[2] and math.log((count + 0.5) / usual) >= settings.least_evidence:
            extra[cell] = count + 0.5 - usual
    found = math.fsum(extra.values())
    if found:
        model.toxic_words = found / len(toxic)
        model.ratios = {cell: more / found / ((held[1][cell] + 0.5) / (sizes[1] + 1)) for cell, more in extra.items()}
    totals = np.array([model.evidence(text) for text in toxic + ordinary])
    model.weights = _logistic(totals, np.repeat([1.0, 0.0], [len(toxic), len(ordinary)]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and non-negative slope by Newton steps; a small penalty bounds the slope."""
    weight = np.where(y == 1, 1 / max(y.sum(), 1), ORDINARY_WEIGHT / max((1 - y).sum(), 1)) * len(y) / (1 + ORDINARY_WEIGHT)
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.1 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def held_out(id_column: Column) -> Column:
    """True for the fifth of the ids that is kept for measuring: CRC-32 of the id as text, modulo 5, is 0."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          settings: Settings = Settings()) -> ToxicityModel:
    """Fit on a bounded sample of labelled rows outside the held-out fifth.

    Ids are drawn in hash order, first among the labels; only the drawn texts
    reach the driver.
    """
    rows = labels.where(~held_out(F.col(id_col)) & F.col("toxic").isNotNull()).select(id_col, "toxic")
    order = F.xxhash64(F.col(id_col), F.lit("toxicity"))
    drawn = rows.where("toxic = 1").orderBy(order).limit(settings.toxic_texts).unionByName(
        rows.where("toxic = 0").orderBy(order).limit(settings.ordinary_texts))
    texts = docs.select(id_col, text_or_empty(text_col).alias("sample"))
    sample = texts.join(F.broadcast(drawn), id_col).orderBy(id_col).select("toxic", "sample").collect()
    if not sample:
        return ToxicityModel(b"", b"", b"", weights=(-1.0, 0.0))
    return fit([r.sample for r in sample if r.toxic == 1], [r.sample for r in sample if r.toxic == 0], settings)


def scorer(docs: DataFrame, model: ToxicityModel):
    """A column function from whole texts to scores between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return score


def fold_of(key: object) -> int:
    """The fold of an id, as :func:`held_out` computes it."""
    return zlib.crc32(str(key).encode()) % 5
