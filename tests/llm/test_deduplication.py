"""Exact and near deduplication against brute-force versions, on rows made up for the tests."""

import random
import re
import tracemalloc

import numpy as np

from tidecast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tidecast.llm.near_dedup import SLOTS, _open_buckets, drop_near_duplicates, near_duplicates, rarest, similar_pairs
from tidecast.llm.shingles import shingle_sets
from tidecast.session import work_path

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "sa") for b in ("ra", "ti", "vo", "zu", "ne")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {key: shingles(text) for key, text in rows}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in keys}


def family_rows():
    """Random texts, copies with changed words in growing number, odd texts and a group that shares one passage."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "ONE", "One two", "a\x0bb c d e", "A b\tC d e", "ü Ü", "Ü ü"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randrange(6, 200))]
        texts += [" ".join(base)] * 2
        for changes in range(0, 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append("\n".join(copy).upper() if changes % 3 == 0 else "  ".join(copy))
    passage = " ".join(rng.choice(WORDS) for _ in range(60))
    texts += [passage + " " + " ".join(rng.choice(WORDS) for _ in range(k)) for k in range(5, 45)]
    keys = rng.sample(range(1000), len(texts))
    return list(zip(keys, texts, strict=True))


def test_near_duplicates_match_brute_force(spark):
    rows = family_rows()
    docs = spark.createDataFrame([(k, t, True) for k, t in rows], "doc_id long, text string, kept boolean")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute_components(rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {key for key, (_, root) in found.items() if key == root}


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    text = " ".join(WORDS)
    odd = spark.createDataFrame([(None, text), (3, text), (3, text), (7, text)], "doc_id long, text string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(odd).collect())
    assert found == [(-1, -1), (3, 3), (3, 3), (7, 3)]


def boilerplate_rows(count, seed=3):
    """Texts that share 65 of 100 words, some with an edited copy that only keeps its own group's link."""
    rng = random.Random(seed)
    shared = [rng.choice(WORDS) for _ in range(65)]
    texts = []
    for k in range(count):
        own = [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(35)]
        texts.append(" ".join(shared + own))
        if k % 10 == 0:
            own[rng.randrange(35)] = "edited"
            texts.append(" ".join(shared + own))
            texts.append(" ".join(["edited", *shared[1:], *own]))
    return list(enumerate(texts))


def test_texts_that_share_boilerplate_match_brute_force(spark):
    rows = boilerplate_rows(900)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute_components(rows)
    assert len({root for _, root in found.values()}) == 900


def test_similar_sets_share_a_rare_shingle():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 5, SLOTS)
    for size in [1, 2, 3, 4, 5, 8, 50, 333]:
        for _ in range(50):
            a = np.unique(rng.integers(-2**62, 2**62, size))
            b = np.unique(np.concatenate([rng.permutation(a)[: -(-size * 6 // 7)], rng.integers(-2**62, 2**62, size // 7)]))
            shared = len(np.intersect1d(a, b))
            if shared * 100 >= 75 * (len(a) + len(b) - shared):
                assert len(np.intersect1d(rarest(a, counts), rarest(b, counts)))


def test_shingles_and_block_comparison_match_sets():
    rng = random.Random(1)
    texts = [text for _, text in family_rows()] + [" ".join(rng.choices(WORDS, k=300_000))]
    sets = shingle_sets(texts)
    assert [len(found) for found in sets] == [len(shingles(text)) for text in texts]
    some = [found for found in sets[:-1] if len(found)]
    expected = [[len(np.intersect1d(a, b)) * 100 >= 75 * len(np.union1d(a, b)) for b in some] for a in some]
    assert (similar_pairs(some, some) == np.array(expected)).all()


def test_hashing_many_texts_takes_little_memory():
    text = " ".join(WORDS * 15)
    tracemalloc.start()
    sets = shingle_sets([f"{k} {text}" for k in range(1500)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sets) == 1500
    assert peak < 16 << 20


def test_buckets_with_the_same_texts_are_compared_once(spark):
    buckets = {1: [5, 6, 7], 2: [5, 6, 7], 3: [5, 6, 8], 4: [5, 5, 6], 5: [7, 7, 6], 6: [5, 9]}
    root = {9: 5}
    rows = [(bucket, key, root.get(key, key)) for bucket, keys in buckets.items() for key in keys]
    found = _open_buckets(spark.createDataFrame(rows, "bucket long, id long, root long"), "open").collect()
    assert sorted((r.bucket, r.members) for r in found) == [(1, 3), (3, 3), (4, 3), (5, 3)]


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "", "a", "A", "a ", "é", "é", "x" * 300 + "y", "x" * 300 + "z", "x" * 300 + "y"]
    texts += ["same"] * 50 + [" ".join(rng.choices(WORDS[:3], k=2)) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, group_size int").repartition(5)
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    expected = {key: (max(g), len(g), key == max(g)) for g in groups.values() for key in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_exact_duplicates(docs).collect()} == expected
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())


def test_exact_duplicates_of_odd_tables(spark):
    assert mark_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "t"), (None, "t"), (4, "u"), (4, "u"), (4, "v"), (None, "v")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    marked = sorted((r.text, r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in mark_exact_duplicates(odd).collect())
    assert marked == [("t", 0, 0, 2, True)] * 2 + [("u", 4, 4, 2, True)] * 2 + [("v", 0, 4, 2, False), ("v", 4, 4, 2, True)]
    assert sorted((r.text, r.doc_id) for r in drop_exact_duplicates(odd).collect()) == [("t", None), ("u", 4), ("v", 4)]


def test_many_groups_shuffle_hashes_but_no_texts(spark):
    texts = [f"{'long common beginning ' * 20}{k % 40}" for k in range(120)] + [f"alone {k}" for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    few, many = ({tuple(r) for r in mark_exact_duplicates(docs, broadcast_rows=rows).collect()} for rows in (1000, 0))
    assert few == many and sum(r[-1] for r in many) == 70
    assert {r.doc_id for r in drop_exact_duplicates(docs, broadcast_rows=0).collect()} == {r[0] for r in many if r[-1]}
    stored_docs = spark.read.parquet(_written(spark, docs))
    plan = mark_exact_duplicates(stored_docs, broadcast_rows=0).select("doc_id", "keep_id")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("text#" in line for line in exchanges)


def _written(spark, docs):
    path = work_path(spark, "test-docs")
    docs.write.parquet(path)
    return path
