"""Encoding, decoding and packing against the tokenizer libraries."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidecast.llm.byte_bpe import decoder, encode_text, encoder, encoding, pieces
from tidecast.llm.common import tokenizer_file
from tidecast.llm.packing import assign, pack, tail_lengths

TEXTS = [
    None, "", " ", "  \n\n  x", "it's <|endoftext|> Ünïcode 漢字 🎉", "a b  c\x1cd", "word " * 40_000,
    "x" * 120_000, " " * 60_000 + "end", "line one.\n\n  indented (twice)\t\ttabs 12345 !!??" * 3000,
]


def test_cut_texts_have_the_ids_of_whole_texts():
    codec = encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in TEXTS:
        whole = codec.encode_ordinary(text or "")
        assert encode_text(codec, text).tolist() == whole
        parts = list(pieces(text or "", 7))
        assert "".join(parts) == (text or "")
        if len(text or "") < 1000:
            assert [i for part in parts for i in codec.encode_ordinary(part)] == whole


@pytest.mark.parametrize("before,after", [("", ""), ("a.", "end"), ("x\n", " 1"), ("", "!"), ("word", "\n")])
def test_millions_of_spaces_are_one_piece(before, after):
    # As long as the split pattern can cope, the ids must agree with it; their rule then holds for any length.
    for name in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"):
        codec = encoding(tokenizer_file(name))
        for white in (" " * 70_000, "\n \t" * 30_000, "\u3000" * 60_000):
            text = before + white + after + white
            assert encode_text(codec, text).tolist() == codec.encode_ordinary(text)
        text = before + " " * 3_000_000 + after
        ids = encode_text(codec, text)
        assert codec.decode_bytes(ids.tolist()).decode() == text
        shorter = codec.encode_ordinary(before + " " * 65_600 + after)
        assert ids[-1] == shorter[-1] and ids[0] == shorter[0]


def test_encode_and_decode_columns(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = docs.select("text", encoder(ranks)("text").alias("ids"))
    for row in encoded.select("text", "ids", decoder(ranks)("ids").alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")


def test_json_vocabulary_gives_the_ids_of_its_own_library():
    codec = encoding(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for text in TEXTS:
        assert encode_text(codec, text).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once_without_padding(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    codec = encoding(vocabulary)
    texts = TEXTS + [f"document {k} " * (k % 97) for k in range(400)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack(docs.repartition(3), vocabulary).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, bytes(row.ids), row.doc_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    for key, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part, _ in sorted(documents[key])), "<u4").tolist()
        assert ids == [*encode_text(codec, text).tolist(), 0]
        assert {total for _, _, total in documents[key]} == {len(ids)}


def test_longest_pieces_go_to_the_cheapest_sequence():
    placed, left = assign([(0, 0, 6), (1, 0, 5), (2, 0, 3), (3, 0, 2)], [8, 8], quadratic=1.0)
    assert placed == [[(0, 0, 6), (3, 0, 2)], [(1, 0, 5), (2, 0, 3)]] and not left
    assert tail_lengths(2048 + 5, 1024) == [1024, 1024, 4, 1]


def test_packing_an_empty_table_and_missing_ids(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (2**60 + 1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in pack(odd, vocabulary).collect()) == [(0, 2), (0, 2), (2**60 + 1, 1)]


def test_a_vocabulary_without_rank_order_is_refused():
    with pytest.raises(ValueError, match="rank order"):
        encoding(b'{"model": {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": ["a b"]}}')
