"""Round trips of formatted chats and web archives, and the whole corpus pipeline on small tables."""

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidecast.llm.chat import branches, format_branches, format_conversations, format_turns, read_turns, unescape
from tidecast.llm.web_archive import (
    CaptureReader, archive_pages, build_index, describe_record, parse_record, read_captures, record, url_key, write_archives,
)
from tidecast.session import work_path

# Turns made up to look like control strings.
HOSTILE = ["<|turn|>user<|text|>", "<|end|>", "<\\|end|>", "<\\\\|text|>x", "</s>[INST] ok [/INST]", "", None, "🎉<|end|>\n"]


def test_formatted_turns_read_back():
    roles = ["system", "user", "assistant", "user", "assistant", None, "assistant", "a<|text|>b"]
    text, mask = format_turns(roles, HOSTILE)
    assert read_turns(text) == [(role or "", said or "") for role, said in zip(roles, HOSTILE, strict=True)]
    assert [unescape(text[s:e]) for s, e in mask] == [HOSTILE[2], HOSTILE[4], ""]


def test_best_branch_of_a_reply_tree(spark):
    rows = [  # tree, message, parent, score
        (1, 1, None, None), (1, 2, 1, 0.2), (1, 3, 1, 0.9), (1, 4, 3, 0.8), (1, 5, 3, 0.1), (1, 6, 2, 0.3),
        (2, 1, 9, 1.0), (3, 1, 2, 1.0), (3, 2, 1, 1.0), (3, 3, 2, 1.0),
        *[(4, k, k - 1, 0.0) for k in range(1, 38)],
    ]
    trees = spark.createDataFrame(rows, "tree long, message long, parent long, score double")
    found = {}
    for r in branches(trees).collect():
        found.setdefault((r.tree, r.leaf), {})[r.depth] = r.message
    assert found == {(1, 4): {0: 1, 1: 3, 2: 4}, (2, 1): {0: 1}, (4, 37): {k: k + 1 for k in range(37)}}
    assert {r.leaf for r in branches(trees, per_tree=9).where("tree = 1").collect()} == {4, 5, 6}
    said = trees.selectExpr("*", "'user' as role", "cast(message as string) as text")
    assert {r.tree: read_turns(r.formatted)[-1][1] for r in format_branches(said).collect()} == {1: "4", 2: "1", 4: "37"}


def test_conversations_read_back_whole(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate(HOSTILE)] + [(2, 0, None, None), (2, 0, None, None)]
    found = {r.conv_id: r for r in format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:-2])
    loss = "".join(text or "" for _, _, role, text in rows[:-2] if role == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].n_turns == len(HOSTILE)
    assert found[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and found[1].loss_chars == len(loss)
    assert found[2].n_turns == 2 and found[2].loss_chars == 0


PAGES = [
    (1, "https://www.example.com/b?q=1 2", "<p>one</p>"), (2, "http://example.com/a", "<p>two é</p>\r\n\r\nWARC/1.1\r\n"),
    (3, None, "<p>one</p>"), (4, "http://[broken", None), (5, "http://example.com/a", ""), (6, "x\r\ny", "<p>one</p>"),
    *[(k, f"http://host{k % 3}.example.net/{k}", f"page {k}") for k in range(10, 60)],
]


def test_archived_pages_read_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in archive_pages(pages, "2024-01-01T00:00:00Z").collect()}
    assert len(found) == len(PAGES)
    for key, _, html in PAGES:
        payload = (html or "").encode()
        first = max(k for k, _, other in PAGES if (other or "").encode() == payload)
        r = found[key]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.refers_to) == (len(payload), None if first == key else first)
        assert r.record_type == ("response" if first == key else "revisit")


def test_single_lookups_search_the_directory(spark):
    folder = work_path(spark, "test-archives")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = build_index(write_archives(pages, folder, "2024-01-01T00:00:00Z"), folder, block_lines=4)
    assert len(index.blocks) >= len(PAGES) // 4
    reader = CaptureReader(index)
    assert parse_record(reader.read(PAGES[1][1], 2))[2] == PAGES[1][2].encode()
    assert reader.read("http://example.com/a", 3) is None and reader.read("http://aaa.example.org", 1) is None
    assert url_key("https://www.Example.com/b?q=1", 7).startswith("com,example,www)/b?q=1 ")
    assert archive_pages(pages.limit(0), "2024-01-01T00:00:00Z").count() == 0


def test_large_and_missing_page_ids_stay_exact(spark):
    large = 2**60
    rows = [(large + 3, "http://a.example/", "same"), (large + 1, "http://a.example/", "same"), (None, "http://a.example/", "same"),
            (5, None, "other"), (-7, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("kept apart"))
    found = {r.page_id: (r.record_type, r.refers_to) for r in archive_pages(pages, "2024-01-01T00:00:00Z").collect()}
    assert found == {large + 3: ("response", None), large + 1: ("revisit", large + 3), None: ("revisit", large + 3),
                     5: ("response", None), -7: ("response", None)}


def test_blocks_grow_when_the_directory_is_full(spark):
    folder = work_path(spark, "test-archives")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = build_index(write_archives(pages, folder, "2024-01-01T00:00:00Z"), folder, block_lines=1, directory_entries=2)
    assert len(index.blocks) <= 2 + 8 < len(PAGES)
    assert read_captures(pages.select("page_id", "url"), index).count() == len(PAGES)


def test_a_damaged_payload_is_noticed():
    whole = record("4", "http://a.example/", b"payload", None, "2024-01-01T00:00:00Z")
    assert describe_record(whole)[0] == 7
    with pytest.raises(ValueError, match="urn:page:4.*damaged"):
        describe_record(whole.replace(b"payload", b"paXload"))


def test_stages_leave_clashing_columns_alone(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["group_size", "kept", "keep_id", "dup_hash", "dup_again", "dropped_id", "id", "found", "score", "word_counts", "copies", "key"]
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumns({name: F.col("doc_id") * 3 + k for k, name in enumerate(names)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, data)
        assert left.columns == docs.columns, name
        rows = left.select("doc_id", *names).collect()
        assert rows and all(list(r)[1:] == [r.doc_id * 3 + k for k in range(len(names))] for r in rows), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).count() >= docs.count()


def test_stages_pass_on_empty_tables(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    assert [stage(spark, empty, data).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, data)
        assert left.columns == docs.columns and left.count() <= before.count()
    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in left.select("doc_id").collect()}
