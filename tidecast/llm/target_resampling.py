"""Draw the documents that resemble a target collection, by hashed n-gram importance weights.

Features are all runs of 1 to ``longest`` words of a text, repeats counted. Each
falls into one of a fixed number of buckets by the CRC-32 of its bytes. How much
more frequent a bucket is in the target texts than in all documents gives its
gain, and a document's weight is the sum of its features' gains. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement, with chances that follow the weights. The noise comes from a hash
of the document's id, so a repeated run draws the same documents.

Texts are split and counted with Arrow kernels, a bounded slice of a batch at a
time. Only the bucket counts reach the driver, whatever the number of documents.

Null texts count as empty and have no features. Null ids count as the empty
text in the hash. Repeated ids are separate documents with equal noise. If the
target or the documents hold no features, the gains follow from the formula
with counts of 0.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import stored

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Settings:
    """``percent`` of the documents with at least ``least_words`` words are drawn, rounded down."""

    longest: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def bucketed(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text and, for each n-gram length, the text and bucket of every n-gram."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    # Separators at either end of a text leave an empty word there.
    present = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(present).dictionary_encode()
    owners = owners.filter(present).to_numpy(zero_copy_only=False).astype(np.int64)
    first, names = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary
    grams, gram_names, starts = first, names, np.arange(len(first))
    found = []
    for length in range(1, longest + 1):
        if length > 1:
            # An n-gram is the shorter one at the same place and the word that follows it in the same text.
            whole = starts + length - 1 < len(owners)
            whole[whole] = owners[starts[whole]] == owners[starts[whole] + length - 1]
            starts = starts[whole]
            pairs = pa.array(grams[whole] * len(names) + first[starts + length - 1]).dictionary_encode()
            grams, distinct = pairs.indices.to_numpy().astype(np.int64), pairs.dictionary.to_numpy()
            shorter, last = np.divmod(distinct, max(len(names), 1))
            gram_names = pc.binary_join_element_wise(gram_names.take(pa.array(shorter)), names.take(pa.array(last)), " ")
        hashed = np.fromiter(map(zlib.crc32, gram_names.cast(pa.binary()).to_pylist()), np.int64, len(gram_names))
        found.append((owners[starts], hashed[grams] % buckets))
    return np.bincount(owners, minlength=len(texts)), found


def bucket_counts(texts: DataFrame, text_col: str, s: Settings) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task sends one count for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(s.buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, places in bucketed(part, s.longest, s.buckets)[1]:
                    total += np.bincount(places, minlength=s.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "features"])

    counted = texts.select(text_col).mapInArrow(count, "bucket long, features long")
    total = np.zeros(s.buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how many times more frequent each bucket is in the target, rounded down."""
    size, every, wanted = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (every + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _weigher(shared, s: Settings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(1)):
                words, found = bucketed(part, s.longest, s.buckets)
                weights, features = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for owners, places in found:
                    # A text's features are neighbours, so its sum is a difference of running sums.
                    ends = np.searchsorted(owners, np.arange(len(part) + 1))
                    weights += np.diff(np.concatenate([[0], np.cumsum(shared.value[places])])[ends])
                    features += np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array(words), pa.array(features), pa.array(weights)],
                    ["id", "n_words", "n_features", "weight"])
                start += len(part)

    return weigh


def importance_ranks(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn documents from 1 by falling score, ties by
    ascending id; it is null for the others.
    """
    s, spark = settings, docs.sparkSession
    gained = spark.sparkContext.broadcast(gains(bucket_counts(docs, text_col, s), bucket_counts(target, target_col, s)))
    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        _weigher(gained, s), f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{s.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    eligible = F.col("n_words") >= s.least_words
    drawn = scored.where(eligible).count() * s.percent // 100
    order = [F.desc("score"), F.asc("id")]
    # Row numbers start anew in each partition of the sorted table; the few partition sizes give their offsets.
    number = F.monotonically_increasing_id()
    ordered = stored(scored.where(eligible).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.shiftright(number, 33).alias("part"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "ranks")
    offsets, before = [], 0
    for part, size in sorted(ordered.groupBy("part").count().collect()):
        offsets.append((part, before))
        before += size
    offset = F.broadcast(spark.createDataFrame(offsets, "part long, before long"))
    place = F.col("before") + F.col("place") + 1
    ranked = ordered.join(offset, "part").withColumn("rank", F.when(place <= drawn, place))
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))


def draw(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
         settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, as they are. Ids should be unique."""
    ranks = importance_ranks(docs, target, id_col, text_col, target_col, settings)
    return docs.join(ranks.where(F.col("rank").isNotNull()).select(id_col), id_col, "left_semi")
