"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each step looks closer at fewer texts. Lengths that occur once are settled by
a count per length; among the rest, texts whose length and prefix hash are
unique are settled next; only the surviving texts are hashed whole. Groups are
counted with map-side partial sums, so a text that makes up much of the table
is no heavier than any other.

What a step found reaches the next scan as a bitmap of fixed size, which is
broadcast whatever the number of repeated keys. Two keys may share a bit; then a
text is looked at more closely than it had to be, and the result is the same.
So only lengths and hashes are shuffled, never texts that occur once.

Null texts count as empty. Of equal texts the row with the largest id stays.
Rows that repeat both id and text are all marked alike (:func:`drop_exact_duplicates`
leaves one of them). If no row of a group has an id, ``keep_id`` is null and all
its rows stay marked as kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import BROADCAST_ROWS, stored, text_or_empty

PREFIX_CHARS = 200
BITMAP_BITS = 1 << 27  # 16 MB


def _place(key: Column) -> tuple[Column, Column]:
    """The bitmap piece of a 64-bit key and its bit there."""
    slot = F.pmod(key, F.lit(BITMAP_BITS)) + 1
    return F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)


def repeated_keys(keys: DataFrame, name: str) -> DataFrame:
    """The keys (``key``) that occur more than once, as at most 4,096 pieces of a bitmap."""
    repeated = keys.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    piece, bit = _place(F.col("key"))
    return stored(repeated.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits")), name)


def with_repeated(rows: DataFrame, key: Column, bitmap: DataFrame, name: str) -> DataFrame:
    """``rows`` with the flag ``name``: whether the bitmap holds their key. No row is shuffled."""
    piece, bit = _place(key)
    pieces = F.broadcast(bitmap.select(F.col("piece").alias(f"{name}_piece"), F.col("bits").alias(f"{name}_bits")))
    byte = F.conv(F.hex(F.substring(f"{name}_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(pieces, piece == F.col(f"{name}_piece"), "left").withColumn(name, held).drop(f"{name}_piece", f"{name}_bits")


def _grouped(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int, broadcast_rows: int) -> tuple[DataFrame, str]:
    """``docs`` with hash, keep id and group size of repeated texts, null for the others, in columns of an unused prefix."""
    own = "dup"
    while any(name.lower().startswith(own) for name in docs.columns):
        own += "_"
    text = text_or_empty(text_col)
    length = F.octet_length(text).cast("long")
    start = F.xxhash64(F.octet_length(text), F.substring(text, 1, prefix_chars))

    lengths = repeated_keys(docs.select(length.alias("key")), "text-lengths")
    same_length = with_repeated(docs.select(text_col), length, lengths, "again").where("again")
    starts = repeated_keys(same_length.select(start.alias("key")), "text-starts")

    keyed = with_repeated(docs, start, starts, f"{own}_again").withColumn(
        f"{own}_hash", F.when(F.col(f"{own}_again"), F.sha2(text, 256))).drop(f"{own}_again")
    hashed = F.col(f"{own}_hash").isNotNull()
    groups = stored(
        keyed.where(hashed).groupBy(f"{own}_hash").agg(F.max(id_col).alias(f"{own}_keep"), F.count("*").alias(f"{own}_size"))
        .where(F.col(f"{own}_size") > 1), "text-groups")
    if groups.count() <= broadcast_rows:
        return keyed.join(F.broadcast(groups), f"{own}_hash", "left"), own
    # Only texts that were hashed meet the groups; the others pass by.
    return keyed.where(hashed).join(groups, f"{own}_hash", "left").unionByName(keyed.where(~hashed), allowMissingColumns=True), own


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS,
                          broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``docs`` with ``keep_id`` (id of the row that stays), ``group_size`` and ``kept``.

    Columns of ``docs`` with these three names are replaced.
    """
    rows = docs.drop("keep_id", "group_size", "kept")
    found, own = _grouped(rows, id_col, text_col, prefix_chars, broadcast_rows)
    keep, size = F.col(f"{own}_keep"), F.col(f"{own}_size")
    return found.select(
        *[F.col(f"`{name}`") for name in rows.columns],
        F.when(size.isNull(), F.col(id_col)).otherwise(keep).alias("keep_id"),
        F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
        (keep.isNull() | F.col(id_col).eqNullSafe(keep)).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs`` as they are.

    Rows alone in their group pass straight through; only kept rows of larger
    groups are checked for repeated ids.
    """
    found, own = _grouped(docs, id_col, text_col, PREFIX_CHARS, broadcast_rows)
    keep, alone = F.col(f"{own}_keep"), F.col(f"{own}_size").isNull()
    chosen = found.where(~alone & (keep.isNull() | F.col(id_col).eqNullSafe(keep))).dropDuplicates([id_col, f"{own}_hash"])
    return found.where(alone).unionByName(chosen).select(*[F.col(f"`{name}`") for name in docs.columns])
