"""Cost-balanced packing of documents into training sequences of fixed length.

A document's attention cost grows with its length and with the square of its
length. Within a block of pieces, the longest go first, each to the sequence
that has cost least so far among those with room for it. A piece that fits
nowhere is cut, so that every sequence of a block ends up full; what is left
waits for the next block. Documents longer than a sequence are first cut into
full sequences and a rest.

Packing runs inside each partition of the input: no row is shuffled, and a task
holds one block at a time. Only a partition's last tokens can't fill a whole
sequence; they go to shorter sequences whose lengths are powers of two, so no
sequence needs padding to one of its allowed lengths.

Each document's ids are followed by one end id, so null and empty texts give
one piece of one token. Rows that repeat are packed once for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.llm.byte_bpe import encode_text, encoding

SEQUENCE_TOKENS = 1024
BLOCK_SEQUENCES = 256
# Share of a token's attention in its linear cost, for a model of width 1,024: length / (6 * width).
QUADRATIC = 1 / 6144

Piece = tuple[int, int, int]  # row of the document, first token, number of tokens


def assign(pieces: list[Piece], room: list[int], quadratic: float = QUADRATIC) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences with the given room; returns their pieces, and the pieces left over.

    The pieces must hold at least as many tokens as there is room; every
    sequence is then filled exactly.
    """
    free = np.array(room, dtype=np.int64)
    cost = np.zeros(len(room))
    placed: list[list[Piece]] = [[] for _ in room]
    left: list[Piece] = []
    open_tokens = int(free.sum())
    for document, start, length in sorted(pieces, key=lambda piece: -piece[2]):
        while length and open_tokens:
            fits = free >= length
            if fits.any():
                chosen, part = int(np.where(fits, cost, np.inf).argmin()), length
            else:
                chosen = int(free.argmax())
                part = int(free[chosen])
            placed[chosen].append((document, start, part))
            free[chosen] -= part
            cost[chosen] += part + quadratic * part * part
            open_tokens -= part
            start, length = start + part, length - part
        if length:
            left.append((document, start, length))
    return placed, left


def tail_lengths(tokens: int, longest: int) -> list[int]:
    """Sequence lengths that hold ``tokens`` exactly: full ones, then descending powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: the document's id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``vocabulary`` is the content of a byte-level BPE vocabulary or rank file;
    ``ids`` holds the piece's tokens as packed little-endian unsigned 32-bit
    integers. ``sequence_id`` is unique over the whole table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        base = TaskContext.get().partitionId() << 33
        made = 0
        waiting: list[Piece] = []
        texts: dict[int, tuple[object, np.ndarray, int, int]] = {}  # id, open ids, where they start, number of all ids

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal made
            out = []
            for sequence in sequences:
                offset = 0
                for document, start, size in sequence:
                    key, ids, first, total = texts[document]
                    out.append((key, start, size, total, base + made, offset, ids[start - first : start - first + size].tobytes()))
                    offset += size
                made += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)], columns)

        count = tokens = 0
        kinds: list[pa.DataType] = []
        for batch in batches:
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for key, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                ids = np.append(encode_text(codec, text), np.uint32(end_id)).astype("<u4")
                texts[count] = (key, ids, 0, len(ids))
                whole = len(ids) - len(ids) % length
                if whole:
                    yield rows([[(count, start, length)] for start in range(0, whole, length)])
                if whole < len(ids):
                    # A long text waits with its rest only.
                    texts[count] = (key, ids[whole:].copy(), whole, len(ids))
                    waiting.append((count, whole, len(ids) - whole))
                    tokens += len(ids) - whole
                else:
                    del texts[count]
                count += 1
                if tokens >= BLOCK_SEQUENCES * length:
                    sequences, waiting = assign(waiting, [length] * (tokens // length))
                    yield rows(sequences)
                    tokens %= length
                    texts = {document: texts[document] for document, _, _ in waiting}
        if waiting:
            yield rows(assign(waiting, tail_lengths(tokens, length))[0])

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind)] + [
        T.StructField(name, T.LongType()) for name in columns[1:-1]] + [T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
