"""The quality classifier on texts made up for the tests: fluent ones, and several kinds of junk."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm.quality_classifier import FEATURES, QualityModel, Settings, fit, measure, scorer, train

SYLLABLES = ["ra", "ti", "vo", "zu", "ne", "ka", "lo", "mi", "nu", "pe", "sa", "do"]


def fluent(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def junk(rng, words):
    text = fluent(rng, words).split()
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(word + rng.choice(["###", "$$$"]) for word in text)
    return " | ".join(text) if kind == 1 else " ".join(word for word in text for _ in range(6))


def test_quality_of_texts_left_out_of_the_fit(spark):
    rng = random.Random(7)
    rows = [(k, fluent(rng, rng.randrange(20, 300)) if k % 5 else junk(rng, rng.randrange(20, 200)), int(k % 5 > 0)) for k in range(1000)]
    odd = [(-1, None), (-2, ""), (-3, " \n"), (-4, fluent(rng, 60_000)), (-5, "x" * 500_000)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + odd, "doc_id long, text string").withColumn("quality", F.lit("other"))
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 700] + [(0, None), (9999, 1)], "doc_id long, quality int")
    model = train(docs, labels)
    found = {r.doc_id: r.score for r in docs.select("doc_id", scorer(docs, model)("text").alias("score")).collect()}
    later = [(found[k] >= 0.5) == (y == 1) for k, _, y in rows if k >= 700]
    assert np.mean(later) >= 0.98
    assert found[-1] == found[-2] == found[-3] and found[-4] > 0.5 and all(0 <= score <= 1 for score in found.values())
    again = {r.doc_id: r.score for r in docs.select("doc_id", scorer(docs, train(docs.repartition(7), labels))("text").alias("score")).collect()}
    assert again == found


def test_labels_of_no_or_one_kind(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert [r[0] for r in docs.select(scorer(docs, train(docs, labels.limit(0)))("text")).collect()] == [0.5, 0.5]
    assert all(r[0] > 0.6 for r in docs.select(scorer(docs, train(docs, labels))("text")).collect())
    assert docs.limit(0).select(scorer(docs, train(docs.limit(0), labels))("text")).count() == 0


def test_pairs_explain_what_single_measures_cannot():
    # The label says whether two measures lie on the same side, which neither tells alone.
    rng = np.random.default_rng(8)
    measures = rng.random((4000, len(FEATURES)))
    labels = (measures[:, 2] > 0.5) == (measures[:, 5] > 0.5)
    with_pair = fit(measures[:3000], labels[:3000], Settings(rounds=30, pairs=1))
    without = fit(measures[:3000], labels[:3000], Settings(rounds=30, pairs=0))
    assert list(with_pair.pair_tables) == [(2, 5)]
    right = [np.mean((model.score(measures[3000:]) >= 0.5) == labels[3000:]) for model in (with_pair, without)]
    assert right[0] > 0.9 and right[1] < 0.6


def test_scores_are_sums_of_table_entries():
    model = QualityModel(intercept=0.5)
    model.edges[1], model.tables[1] = np.array([4.0]), np.array([1.0, -2.0])
    model.pair_edges[1], model.pair_edges[2] = np.array([4.0]), np.array([0.5])
    model.pair_tables[1, 2] = np.array([[0.0, 3.0], [5.0, 7.0]])
    rows = np.zeros((3, len(FEATURES)))
    rows[:, 1], rows[:, 2] = [1, 4, 9], [0.9, 0.1, 0.5]
    assert model.score(rows) == pytest.approx(1 / (1 + np.exp(-np.array([4.5, 3.5, 5.5]))))


def test_measures_of_one_text():
    found = dict(zip(FEATURES, measure("Aa aa aa # 12\nAa aa aa # 12\n\nend."), strict=True))
    assert found["word_bytes"] == pytest.approx(22 / 11) and found["copied_lines"] == pytest.approx(1 / 3)
    assert found["digits"] == pytest.approx(4 / 22) and found["echoes"] == pytest.approx(2 / 11)
    assert found["repeats"] == pytest.approx(1 - 6 / 9) and found["capitals"] == pytest.approx(2 / 15)
