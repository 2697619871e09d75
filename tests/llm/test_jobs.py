"""The digests and labels that the text jobs report, on small tables made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidecast.llm import jobs
from tidecast.llm.byte_bpe import encoding
from tidecast.llm.common import tokenizer_file
from tidecast.session import work_path

# The addresses and numbers are invented.
TEXTS = {
    1: "Write to jo@example.com or call +49 (30) 1234-5678.", 2: None, 3: "", 4: "é jo@example.com 10.0.0.1, 4111 1111 1111 1111",
    5: "10.0.0.256 and 1234 5678 9012 3456", 6: "Write to jo@example.com or call +49 (30) 1234-5678.",
}


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    folder, rng = work_path(spark, "test-tables"), random.Random(9)
    rows = list(TEXTS.items())
    for k in range(100, 400):
        words = ["".join(rng.choices("aeioutrnsl", k=rng.randrange(2, 8))) for _ in range(rng.randrange(60, 120))]
        # Every third text is toxic (invented insults), every fifth one junk.
        words += ["grobnik", "flartwit", "snezzlehead"] * (k % 3 == 0)
        rows.append((k, (" ### " if k % 5 == 0 else " ").join(words)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 > 0), int(k % 3 == 0)) for k in range(100, 400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, dict(rows)


def test_packed_pieces_carry_the_checksum_of_their_ids(spark, tables):
    codec, pieces = encoding(tokenizer_file("byte_bpe_50k.json")), defaultdict(list)
    for r in jobs.packed_pieces(spark, tables[0]).collect():
        pieces[r.doc_id].append(r)
    for key, text in tables[1].items():
        ids = np.array([*codec.encode_ordinary(text or ""), 0], "<u4")
        assert sum(r.length for r in pieces[key]) == len(ids)
        for r in pieces[key]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids)


def test_token_digests(spark, tables):
    codec = encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.tokenized_documents(spark, tables[0]).collect()}
    for key, text in tables[1].items():
        ids = codec.encode_ordinary(text or "")
        assert found[key] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))


def test_personal_data_digests(spark, tables):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, tables[0]).collect()}
    base = {1: "email:9:23,phone:32:50", 4: "email:2:16,ip:17:25,card:27:46", 2: "", 3: "", 5: ""}
    for key, spans in base.items():
        assert found[key].base_sha256 == sha(spans), key
        assert set(filter(None, spans.split(","))) <= set(found[key].spans.split(","))
    assert (found[4].n_email, found[4].n_ip, found[4].n_card, found[4].n_phone) == (1, 1, 1, 0)


def test_exact_duplicates_name_the_text(spark, tables):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_groups(spark, tables[0]).collect()}
    assert found[1] == (6, 2, False, sha(TEXTS[1])) and found[6] == (6, 2, True, sha(TEXTS[1]))
    assert found[2] == (3, 2, False, sha("")) and found[100][:3] == (100, 1, True)


@pytest.mark.parametrize("job,limit,label", [(jobs.toxicity_scores, 0.5, lambda k: k % 3 == 0), (jobs.quality_scores, 0.3, lambda k: k % 5 > 0)])
def test_predictions_follow_scores_and_hold_out_a_fifth(spark, tables, job, limit, label):
    rows = job(spark, tables[0]).collect()
    assert {r.doc_id for r in rows} == set(tables[1])
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= limit) for r in rows)
    judged = [r.predicted == label(r.doc_id) for r in rows if r.held_out and r.doc_id >= 100]
    assert len(judged) > 30 and np.mean(judged) > 0.9
