"""Stupid-backoff scores of documents under the n-gram counts of all other documents.

A word's score is the share of its context's occurrences that it follows. If
the n-gram occurs in no other document, the shorter context's score counts,
times 0.4. A document's own n-grams are taken off the counts, so a text is not
its own evidence; copies of it are.

Documents are dealt into blocks by id. Each block lists its distinct n-grams,
hashed and counted, and sends each range of hashes to the partition of the
count table that holds it. There the counts of all blocks are summed, and every
block gets the totals of its own n-grams back. Tables and blocks grow in number
with the corpus, not in size, and no count leaves the executors as a whole.

Null texts and texts without words have a score of 0 and no mean.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.shingles import windows, word_hashes

ORDER = 2
BACKOFF = 0.4
BLOCK_BYTES = 8_000_000
WORD = r"[^\x20\x09-\x0D]+"


def ngrams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams of each length at every word (0 where the text has too few words before it), and word counts."""
    words, counts = word_hashes([(text or "").encode() for text in texts])
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = []
    for size in range(1, order + 1):
        found = np.zeros(len(words), dtype=np.uint64)
        if len(words) >= size:
            found[size - 1 :] = windows(words, size)
        found[place < size - 1] = 0
        grams.append(found)
    return grams, counts


def _part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes starts among sorted keys."""
    starts = np.array([((k << 64) + parts - 1) // parts for k in range(1, parts)], dtype=np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, starts), [len(keys)]))


def _requests(order: int, parts: int):
    def run(table: pa.Table) -> pa.Table:
        grams, _ = ngrams(table["text"].to_pylist(), order)
        keys, times = np.unique(np.concatenate(grams), return_counts=True)
        edges = _part_edges(keys, parts)
        filled = np.flatnonzero(np.diff(edges))
        return pa.table({
            "part": pa.array(filled, pa.int64()),
            "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int64()),
            "keys": pa.array([keys[edges[k] : edges[k + 1]].tobytes() for k in filled], pa.binary()),
            "times": pa.array([times[edges[k] : edges[k + 1]].astype(np.uint32).tobytes() for k in filled], pa.binary()),
        })

    return run


def _totals(table: pa.Table) -> pa.Table:
    """One partition of the count table: sums the blocks' counts and answers each block."""
    keys = [np.frombuffer(part, np.uint64) for part in table["keys"].to_pylist()]
    times = np.concatenate([np.frombuffer(part, np.uint32) for part in table["times"].to_pylist()])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(where, weights=times, minlength=len(distinct)).astype(np.uint64)[where]
    edges = np.cumsum([0, *map(len, keys)])
    return pa.table({
        "block": table["block"], "part": table["part"],
        "totals": pa.array([totals[s:e].tobytes() for s, e in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
    })


def _scores(order: int, corpus: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, counts = ngrams(texts["text"].to_pylist(), order)
        answers = answers.sort_by("part")
        totals = np.frombuffer(b"".join(answers["totals"].to_pylist()), np.uint64)
        document = np.repeat(np.arange(len(counts)), counts)
        keys, where = np.unique(np.concatenate(grams), return_inverse=True)
        others = []
        for size, place in enumerate(where.reshape(order, -1), start=1):
            mine = document * len(keys) + place
            _, back, own = np.unique(mine, return_inverse=True, return_counts=True)
            left = totals[place].astype(np.float64) - own[back]
            others.append(np.where(grams[size - 1] == 0, 0, left))
        score = np.maximum(others[0], BACKOFF) / np.maximum(corpus - counts[document], 1)
        for size in range(1, order):
            context = np.concatenate(([0.0], others[size - 1][:-1]))
            longer = np.where(others[size] > 0, others[size] / np.maximum(context, 1), BACKOFF * score)
            score = np.where(grams[size] == 0, score, longer)
        sums = np.bincount(document, weights=np.log(score), minlength=len(counts))
        return pa.table({
            "id": texts["id"], "n_words": pa.array(counts, pa.int64()), "log_score": pa.array(sums, pa.float64()),
        })

    return run


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_score`` (sum of natural logarithms) and ``mean_log_score``."""
    size, words = docs.agg(F.sum(F.octet_length(text_col)), F.sum(F.regexp_count(text_col, F.lit(WORD)))).first()
    blocks = math.ceil(((size or 0) + 1) / block_bytes)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("block"))
    answers = texts.groupBy("block").applyInArrow(
        _requests(order, blocks), "part long, block long, keys binary, times binary"
    ).groupBy("part").applyInArrow(_totals, "block long, part long, totals binary")
    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(order, words or 0), f"id {kind}, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0))).withColumnRenamed(
        "id", id_col)
