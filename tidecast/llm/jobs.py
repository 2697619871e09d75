"""The text jobs: each reads its tables, applies one operator and returns one row per document, page or conversation.

Jobs take ``(spark, data_dir)`` and use the operators' standard settings over
the whole tables. Digests stand for texts and ids in the results, so that runs
can be compared without moving the texts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import (
    byte_bpe, exact_dedup, language_model, near_dedup, packing, personal_data, quality, quality_classifier,
    target_resampling, toxicity, web_archive,
)
from tidecast.llm.common import read, text_or_empty, tokenizer_file


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens; one row per piece, with the checksum of its ids."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, directly or through others."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts and name the one that stays."""
    docs = read(spark, data_dir, "documents").withColumn("text_sha256", F.sha2(text_or_empty("text"), 256))
    return exact_dedup.mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode the ids again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = read(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(ranks)("text").alias("done"))
    return encoded.select(
        "doc_id", (F.octet_length("done.ids") / 4).cast("long").alias("n_tokens"), F.sha2("done.ids", 256).alias("ids_sha256"),
        F.sha2("done.decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on labelled documents outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under the word statistics of all others, to find text unlike the rest of the corpus."""
    return language_model.score_documents(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts of the pattern matches, and all spans as text."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.finder(docs, personal_data.train(docs))("text").alias("found"))
    listed = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter("found", lambda s: s["kind"].isin(personal_data.BASE_KINDS))
    base_listed = F.transform(base, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(F.array_join(base_listed, ","), 256).alias("base_sha256"), F.array_join(listed, ",").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines and by the basic word rules."""
    return quality.quality_signals(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars", "base_failed", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read each back through the capture index."""
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return web_archive.archive_pages(read(spark, data_dir, "pages"), now)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a tenth of the longer ones by weight."""
    return target_resampling.importance_ranks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on labelled documents outside the held-out fifth.

    Only clearly poor documents, with a score below 0.3, are predicted as such.
    """
    docs = read(spark, data_dir, "documents")
    learnt = read(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = quality_classifier.train(docs, learnt)
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         quality_classifier.scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
