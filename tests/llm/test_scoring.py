"""Toxicity, language-model, quality and personal-data operators on texts made up for the tests."""

import math
import os
import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tidecast.llm import personal_data, quality, toxicity
from tidecast.llm.language_model import score_documents

SYLLABLES = ["ra", "ti", "vo", "zu", "ne", "ka", "lo", "mi", "nu", "pe", "sa", "do", "fe", "gu"]
# Invented insults.
INSULTS = ["grobnik", "flartwit", "snezzlehead", "dwimpf"]


def plain_text(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(words))


def labelled(rng, count):
    rows = []
    for k in range(count):
        words = plain_text(rng, rng.randrange(20, 300)).split()
        toxic = k % 4 == 0
        for _ in range(rng.randrange(2, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_toxicity_of_held_out_texts(spark):
    rows = labelled(random.Random(3), 1200)
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(5000, 1), (5001, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in docs.select(
        "doc_id", toxicity.scorer(docs, toxicity.train(docs, labels))("text").alias("score")).collect()}
    held_out = [(scores[k] >= 0.5, y == 1) for k, _, y in rows if toxicity.fold_of(k) == 0]
    assert len(held_out) > 150 and np.mean([a == b for a, b in held_out]) >= 0.97
    assert scores[-1] == scores[-2] == min(scores.values()) < 0.5
    folds = {r.doc_id for r in docs.where(toxicity.held_out(docs.doc_id)).collect()}
    assert folds == {r.doc_id for r in docs.collect() if toxicity.fold_of(r.doc_id) == 0}


def test_toxicity_of_very_long_texts(spark):
    # Words made up at random: a long text holds many that look a little like one of the invented insults.
    rng = random.Random(5)
    letters = "aeiounrstlmdgbfwzk"

    def words(count):
        return ["".join(rng.choices(letters, k=rng.randrange(3, 11))) for _ in range(count)]

    rows = []
    for k in range(900):
        text = words(rng.randrange(20, 200) if k % 5 else 2000)
        rows.append((k, " ".join(text + rng.choices(INSULTS, k=5) * (k % 3 == 0)), int(k % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int"))
    assert all(model.score(" ".join(words(count))) < 0.5 for count in (5_000, 20_000, 60_000))
    late = [(model.score(t) >= 0.5) == (y == 1) for k, t, y in rows if toxicity.fold_of(k) == 0 and len(t) > 8_000]
    assert len(late) > 20 and np.mean(late) >= 0.9


def test_toxicity_model_is_the_same_in_every_process():
    # Equally frequent words: sets hold them in another order under another hash seed.
    code = ("import random; from tests.llm.test_scoring import labelled, toxicity; rows = labelled(random.Random(8), 300);"
            "m = toxicity.fit([t + ' grobnikka grobnikmi grobnikzu grobnikne' for _, t, y in rows if y], [t for _, t, y in rows if not y]);"
            "print(m.toxic, sorted(m.ratios.items()), m.toxic_words, m.weights)")
    root = Path(__file__).parents[2]
    found = {subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": str(root)},
                            capture_output=True, text=True, check=True).stdout for seed in ("1", "2", "3")}
    assert len(found) == 1 and "grobnik" in found.pop()


def test_toxicity_needs_both_kinds_of_labels():
    with pytest.raises(ValueError, match="both toxic and ordinary"):
        toxicity.fit([], ["fine"])


def brute_scores(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    one, two = Counter(w for x in words for w in x), Counter(p for x in words for p in zip(x, x[1:], strict=False))
    total, out = sum(one.values()), []
    for own in words:
        mine, pairs, score = Counter(own), Counter(zip(own, own[1:], strict=False)), 0.0
        for k, word in enumerate(own):
            value = max(one[word] - mine[word], 0.4) / max(total - len(own), 1)
            if k:
                pair = (own[k - 1], word)
                left = two[pair] - pairs[pair]
                value = left / (one[pair[0]] - mine[pair[0]]) if left else 0.4 * value
            score += math.log(value)
        out.append((len(own), score))
    return out


def test_backoff_scores_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "one two", "two one two one", *[plain_text(rng, rng.randrange(1, 80)) for _ in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(docs, block_bytes=3000).collect()}
    for key, (count, score) in enumerate(brute_scores(texts)):
        assert found[key].n_words == count and found[key].log_score == pytest.approx(score, abs=1e-9)
        assert (found[key].mean_log_score is None) == (count == 0)
    assert score_documents(docs.limit(0)).count() == 0


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(6)
    clean = [plain_text(rng, 120).capitalize() + "." for _ in range(20)]
    menu = "\n".join(" | ".join(plain_text(rng, 12).split()) for _ in range(8))
    odd = [None, "", "\n \n", "a b c a b c a", "x y\x0bz\r\n#", "a a a a a a", *[" ".join(rng.choices("abcd", k=k)) for k in range(40)]]
    long = " ".join(rng.choices(SYLLABLES, k=20_000))
    texts = [*clean, menu, *odd, long, "\n".join([clean[0]] * 3), clean[1] + "\nAll rights reserved."]
    docs = spark.createDataFrame([(k, t, "?") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in quality.quality_signals(docs).collect()}
    for key, text in enumerate(texts):
        r = rows[key]
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == brute_quality(text), text
    assert all(rows[k].kept for k in range(len(clean))) and not rows[len(clean)].kept
    last = rows[len(texts) - 1]
    assert last.kept and last.cleaned_text == clean[1]


def test_long_lines_may_hold_quotations_and_notice_phrases(spark):
    rng = random.Random(8)
    one, two, three, four = (plain_text(rng, 100) for _ in range(4))
    # Articles made up for the test, each stored as one line.
    articles = [
        f"{one} « {two[:50]} » {two} « {three[:50]} » {three} « {four[:50]} » {four}.",
        f"{one} »{two[:50]}« {two} »{three[:50]}« {three} »{four[:50]}« {four}.",
        f"{one} the new privacy policy {two}.", f"{one} · {two} · {three} · {four}.",
    ]
    quoted = "»Ra«, tivo ne. »Zu«, kalo mi. »Pe«, sado fe."
    dropped = ["Home » News » Sports » Football", "One | Two | Three | Four", "See our Terms of Use.",
               f"{one[:500]} terms of use, privacy policy, cookie policy, all rights reserved."]
    texts = [*articles, f"{one}\n{quoted}", *[f"{one}\n{line}" for line in dropped]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.quality_signals(docs).collect()}
    for key, text in enumerate(texts):
        assert rows[key].cleaned_text == (text if key <= len(articles) else one), text


def test_base_spans_match_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    rng = random.Random(7)
    parts = ["@", ".", "+", "-", " ", "a", "b.c", "1", "22", "255", "256", "4111 1111-11111111", "x@y.zz", "(", ")", "é", "00000001"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        expected = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        assert personal_data.base_spans(text) == sorted(expected, key=personal_data._order), text


def test_weakly_supervised_spans(spark):
    # Invented keys and addresses.
    rows = [f"some words password={k:018x} and more" for k in range(10**15, 10**15 + 40)]
    rows += [f"version {k % 9}.{k % 7} of page {k}" for k in range(80)] + ["write to a.b@example.org now", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = personal_data.train(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", personal_data.finder(docs, model)("text").alias("found")).collect()}
    assert all([s.kind for s in found[k]] == ["secret"] for k in range(40))
    assert all(not found[k] for k in range(40, 120)) and [s.kind for s in found[120]] == ["email"]
    assert not found[121] and not found[122]
    clean = {r.doc_id: r.text for r in docs.select("doc_id", personal_data.redactor(docs, model)("text").alias("text")).collect()}
    assert clean[120] == "write to [EMAIL] now" and clean[0] == "some words [SECRET] and more" and clean[121] is None
    assert personal_data.train(docs.limit(0)).spans("mail a@b.cc") == [("email", 5, 11)]


def test_candidates_beside_base_spans(spark):
    # Invented ids, keys and addresses.
    cases = {
        "jo1@x.com 123-45-6789": ["jo1@x.com", "123-45-6789"], "123-45-6789 jo1@x.com": ["123-45-6789", "jo1@x.com"],
        "10.0.0.1 123-45-6789 10.0.0.2": ["10.0.0.1", "123-45-6789", "10.0.0.2"],
        "key=ab12cd34ef567890 10.0.0.1": ["key=ab12cd34ef567890", "10.0.0.1"],
        "10.0.0.1,key=ab12cd34ef567890": ["10.0.0.1", "key=ab12cd34ef567890"],
    }
    rows = [f"ssn {k}-45-6789 noted" for k in range(100, 140)] + [f"my key=ab12cd34ef{k}7890" for k in range(100, 140)]
    rows += [f"version {k % 9}.{k % 7} of page {k}" for k in range(80)]
    model = personal_data.train(spark.createDataFrame([(t,) for t in rows], "text string"))
    for text, expected in cases.items():
        assert [text[start:end] for _, start, end in model.spans(text)] == expected
