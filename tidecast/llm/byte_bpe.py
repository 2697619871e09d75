"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Long texts are cut before they are encoded, always in front of a space that
follows a visible ASCII character. The split pattern never matches across such
a place and looks ahead only within white space, so the pieces' ids joined are
the whole text's ids. The pattern's look-ahead can't cope with a million spaces
in a row, so a very long run of white space is encoded as the one piece that the
pattern would make of it. Decoding joins the tokens' raw bytes, which restores any
text byte for byte, also where a token ends within a character.

Ids are stored as packed little-endian unsigned 32-bit integers. Null texts
count as empty and have no ids; texts that look like special tokens are
encoded as ordinary text.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Split pattern of the byte-level rank files: contractions, words, numbers, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 50_000
_BOUNDARY = re.compile(r"(?<=[!-~])(?= )")
# White space as the split pattern's library knows it; a run is sought at its first character only.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(rf"(?<![{_WHITE}])[{_WHITE}]{{{PIECE_CHARS},}}")


def ranks_of(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from a rank file (base64 token and rank per line) or a JSON vocabulary.

    A JSON vocabulary must list its merges in rank order, as byte-level BPE
    training writes them; then both kinds of file give the same ids.
    """
    if not data.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
    model = json.loads(data)["model"]
    # Bytes that are not printable Latin-1 characters stand for themselves as characters from 256 upwards.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    vocabulary = model["vocab"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    if [vocabulary["".join(pair)] for pair in merges] != list(range(256, 256 + len(merges))):
        raise ValueError("the vocabulary's merges are not in rank order")
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if rank < 256 + len(merges)}


@lru_cache(maxsize=4)
def encoding(data: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content; each Python worker builds it once."""
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks_of(data), special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str | None) -> np.ndarray:
    text = text or ""

    def parts() -> Iterator[np.ndarray]:
        start = 0
        for run in _LONG_RUN.finditer(text) if len(text) >= PIECE_CHARS else ():
            # The last white character belongs to what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            yield from ordinary(text[start : run.start()])
            yield np.array(codec._encode_single_piece(text[run.start() : end]), dtype="<u4")
            start = end
        yield from ordinary(text[start:])

    def ordinary(part: str) -> Iterator[np.ndarray]:
        # Packed piece by piece: lists of ids take many times the memory.
        return (np.array(codec.encode_ordinary(piece), dtype="<u4") for piece in pieces(part))

    packed = list(parts())
    return packed[0] if len(packed) == 1 else np.concatenate(packed)


def encoder(ranks: bytes, pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to packed ids. ``ranks`` is the content of the rank file."""
    shared = _shared(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(shared.value, pattern)
        for texts in batches:
            yield pd.Series([encode_text(codec, text).tobytes() for text in texts], dtype=object)

    return encode


def decoder(ranks: bytes) -> Callable[[Column], Column]:
    """A column function from packed ids to the text's bytes; null ids give null."""
    shared = _shared(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(shared.value)
        for packed in batches:
            yield pd.Series([None if ids is None else codec.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                             for ids in packed], dtype=object)

    return decode


def round_trip(ranks: bytes, pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to their packed ids (``ids``) and what these decode to (``decoded``).

    Both come from one Python worker, which takes half the memory of :func:`encoder` followed by :func:`decoder`.
    """
    shared = _shared(ranks)

    @F.pandas_udf("struct<ids: binary, decoded: binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = encoding(shared.value, pattern)
        for texts in batches:
            found = [encode_text(codec, text) for text in texts]
            yield pd.DataFrame({"ids": [ids.tobytes() for ids in found],
                                "decoded": [codec.decode_bytes(ids.tolist()) for ids in found]}, dtype=object)

    return both


def _shared(data: bytes):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(data)
