"""Importance resampling against a plain version over texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidecast.llm.target_resampling import Settings, bucketed, draw, importance_ranks, slices


def features(text, s):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i : i + k]) for k in range(1, s.longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(gram.encode()) % s.buckets for gram in grams]


def plain_ranks(docs, target, s):
    every = {key: features(text, s) for key, text in docs}
    counts, wanted = Counter(), Counter()
    for _, found in every.values():
        counts.update(found)
    for text in target:
        wanted.update(features(text, s)[1])
    total, aim = sum(counts.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (total + s.buckets) / ((counts[b] + 1) * (aim + s.buckets))))

    rows = {}
    for key, (words, found) in every.items():
        h = int(hashlib.sha256(f"{s.seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) for b in found)
        rows[key] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    order = sorted((key for key in rows if rows[key][0] >= s.least_words), key=lambda key: (-rows[key][3], key))
    ranks = {key: k + 1 for k, key in enumerate(order[: s.percent * len(order) // 100])}
    return {key: (*row[1:], ranks.get(key)) for key, row in rows.items()}


def made_up(rng, count):
    words = ["Sea", "sea", "élan", "ÉLAN", "x9", "a-b", "tide", "\x00", "Å", "cast", "net", "\x7f", "ß"]
    rows = [(k, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randrange(0, 60)))) for k in range(count)]
    return rows + [(count, None), (count + 1, ""), (count + 2, "..."), (count + 3, " tide " * 4000), (count + 4, "w" * 100_000)]


@pytest.mark.parametrize("settings", [Settings(buckets=50), Settings(longest=3, buckets=997, least_words=5, percent=35)])
def test_ranks_agree_with_a_plain_version(spark, settings):
    docs = made_up(random.Random(6), 300)
    target = ["Tide tables, tide and net", None, "", "Å x9"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("weight", F.lit("other"))
    found = importance_ranks(frame, spark.createDataFrame([(t,) for t in target], "text string"), settings=settings)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_ranks(docs, target, settings)


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(k, "net " * (20 + k), k * 2) for k in range(40)], "key string, body string, rank long")
    target = spark.createDataFrame([("net",)], "item string")
    drawn = draw(docs, target, "key", "body", "item", Settings(percent=25))
    assert drawn.columns == docs.columns and drawn.count() == 10
    assert all(r["rank"] == 2 * int(r.key) for r in drawn.collect())


def test_empty_tables_and_repeated_ids(spark):
    target = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    settings = Settings(least_words=1, percent=100)
    assert importance_ranks(docs.limit(0), target).count() == 0
    rows = importance_ranks(docs, target, settings=settings).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and len({r.weight for r in rows}) == 1


def test_slices_hold_every_text_once():
    texts = pa.array(["a" * 5, None, "b" * 50, "", "c", "d" * 9])
    parts = list(slices(texts, 10))
    assert [t for part in parts for t in part.to_pylist()] == texts.to_pylist() and len(parts) > 2
    words, found = bucketed(parts[0], 2, 10)
    assert words.tolist()[0] == 1 and [len(owners) for owners, _ in found] == [int(words.sum()), 0]
