"""Near-duplicate texts by min-max hashing of word shingles, with links confirmed on whole sets.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so 64 permutations fill 128 values. Bands of four values make
texts with a similarity of 0.75 candidates with a probability over 0.99999.

Texts with equal shingle sets form one class and go on as one. Within a bucket
of a band, every text is first compared with the bucket's smallest id only, so
large groups of copies cost one comparison each. If the bucket's other texts are
still of several groups, these are then compared with each other; texts already
in the same group are not compared again, and of buckets with the same texts only
one is. Small buckets are compared whole. Large ones often
come from boilerplate that unrelated texts share, so their texts are dealt anew
by their rarest shingles: two texts with a similarity of 0.75 share at least
three quarters of the larger set, hence one of the rarest quarter (plus one) of
both, while shared boilerplate is common and brings no texts together. No link
is lost and no size is capped. Groups are the connected components of all
confirmed links.

Texts with fewer words than a shingle have their whole word sequence as one
shingle. Texts without words, null texts and rows without an id are linked with
nothing. Rows that repeat an id are marked alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import small, stored
from tidecast.llm.components import components
from tidecast.llm.shingles import mix, shingle_sets

WIDTH = 5
PERCENT = 75
PERMUTATIONS = 64
BAND_VALUES = 4
BLOCK = 128  # texts compared with each other at once; larger buckets are dealt anew
SLOTS = 1 << 20  # counters that tell common shingles from rare ones, whatever the number of shingles

_SEEDS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum and maximum of each permutation, one row per set. Sets must not be empty."""
    out = np.empty((len(sets), 2 * PERMUTATIONS), dtype=np.uint64)
    if not sets:
        return out
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    for k, seed in enumerate(_SEEDS):
        permuted = values * seed
        permuted ^= permuted >> np.uint64(32)
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature; the band's number is part of the key."""
    parts = signature.reshape(len(signature), -1, BAND_VALUES)
    keys = np.arange(parts.shape[1], dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(BAND_VALUES):
        keys = mix(keys ^ parts[:, :, k])
    return keys


def _describe(width: int):
    """Per text: the number of shingles, two 64-bit digests of the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = shingle_sets(part.column(1).to_pylist(), width)
                full = [found for found in sets if len(found)]
                keys = iter(bands(signatures(full)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([len(found) for found in sets], pa.int64()),
                    pa.array([int(found.sum().astype(np.int64)) for found in sets], pa.int64()),
                    pa.array([int(mix(found).sum().astype(np.int64)) for found in sets], pa.int64()),
                    pa.array([next(keys) if len(found) else [] for found in sets], pa.list_(pa.int64())),
                ], ["id", "n_shingles", "sum_a", "sum_b", "bands"])

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [found.astype(np.int64) for found in shingle_sets(part.column(1).to_pylist(), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def similar(a: Column, b: Column, percent: int = PERCENT) -> Column:
    """Whether two arrays of distinct shingles have a Jaccard similarity of at least ``percent``/100."""
    shared = F.size(F.array_intersect(a, b)).cast("long")
    return (shared * 100 >= (F.size(a) + F.size(b) - shared) * percent) & (shared > 0)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Matrix of :func:`similar` for all pairs of two lists of sorted sets."""
    shared = np.zeros((len(left), len(right)), dtype=np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    owners = [np.repeat(np.arange(len(sets)), [len(x) for x in sets]) for sets in (left, right)]
    if len(common):
        places = []
        for values, owner in ((a, owners[0]), (b, owners[1])):
            at = np.minimum(np.searchsorted(common, values), len(common) - 1)
            hit = common[at] == values
            places.append((at[hit], owner[hit]))
        for start in range(0, len(common), 8192):
            width = min(8192, len(common) - start)
            tables = []
            for (at, owner), count in zip(places, (len(left), len(right)), strict=True):
                inside = (at >= start) & (at < start + width)
                table = np.zeros((count, width), dtype=np.float32)
                table[owner[inside], at[inside] - start] = 1
                tables.append(table)
            shared += (tables[0] @ tables[1].T).astype(np.int64)
    sizes = np.add.outer([len(x) for x in left], [len(x) for x in right])
    return (shared * 100 >= (sizes - shared) * percent) & (shared > 0)


def _compare_bucket(percent: int):
    """Links between the groups of one small bucket; one row per pair of groups."""

    def run(bucket: pa.Table) -> pa.Table:
        roots = bucket["root"].to_numpy()
        sets = [found for part in bucket["shingles"].chunks for found in _unpacked(part)]
        names, counts = np.unique(roots, return_counts=True)
        # The largest group's texts are compared with the others' only.
        strays = np.flatnonzero(roots != names[counts.argmax()])
        found = similar_pairs([sets[k] for k in strays], sets, percent) & (roots[strays][:, None] != roots[None, :])
        links = {(int(roots[strays[i]]), int(roots[j])) for i, j in zip(*np.nonzero(found), strict=True)}
        return pa.table([pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _unpacked(sets: pa.ListArray) -> list[np.ndarray]:
    edges, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    return [values[s:e] for s, e in zip(edges[:-1], edges[1:], strict=True)]


def _compare_blocks(percent: int):
    """Links between groups found by comparing two blocks of texts; one row per pair of groups."""

    def unpack(column: pa.ListArray, row: int) -> tuple[np.ndarray, list[np.ndarray]]:
        members = column[row].values
        return members.field("root").to_numpy(), _unpacked(members.field("shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: set[tuple[int, int]] = set()
            for row in range(batch.num_rows):
                roots, sets = unpack(batch.column(0), row)
                others, other_sets = unpack(batch.column(1), row)
                found = similar_pairs(sets, other_sets, percent) & (roots[:, None] != others[None, :])
                links.update((int(roots[i]), int(others[j])) for i, j in zip(*np.nonzero(found), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The rarest shingles of a set, as many as any similar set must share one of.

    The order, by count and then by value, is the same for all sets; a coarse
    count only makes more candidates, it never loses one.
    """
    order = np.lexsort((shingles, counts[shingles & (SLOTS - 1)]))
    return shingles[order[:len(shingles) - -(-len(shingles) * percent // 100) + 1]]


def _rare_buckets(counts: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest(shingles, counts, percent) for shingles in _unpacked(batch.column(2))]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *found])), batch.column(0).take(owner),
                 batch.column(1).take(owner)], ["bucket", "id", "root"])

    return run


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each of ``SLOTS`` slots occur; the result's size is fixed."""
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1))
    table = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).count().toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[table["slot"].to_numpy()] = table["count"].to_numpy()
    return counts


def _open_buckets(grouped: DataFrame, name: str) -> DataFrame:
    """Buckets with texts of several groups, one of those with the same texts: their size and their largest group."""
    return stored(
        grouped.groupBy("bucket", "root").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("texts"))
        .groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.sum("size").alias("members"),
                               F.sum("texts").alias("texts"), F.count("*").alias("groups"))
        .where("groups > 1").groupBy("texts", "members").agg(F.min_by(F.struct("bucket", "largest"), "bucket").alias("one"))
        .select("one.*", "members"), name)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    Ids must be integers.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(source.mapInArrow(
        _describe(width), "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "signatures")
    key = ["n_shingles", "sum_a", "sum_b"]
    linked = described.where("id is not null and n_shingles > 0")
    classes = stored(linked.groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                     .where("copies > 1").drop("copies"), "equal-sets")
    classed = described.join(small(classes), key, "left").withColumn(
        "first", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")))

    buckets = classed.where("id = first").select("id", "n_shingles", F.explode("bands").alias("band")).distinct()
    shared = stored(buckets.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("members"))
                    .where("members > 1"), "buckets")
    members = stored(buckets.join(small(shared), "band"), "bucket-members")
    wanted = small(stored(members.select("id").distinct(), "candidates"))
    sets = stored(source.join(wanted, "id").dropDuplicates(["id"]).mapInArrow(
        _full_sets(width), "id long, shingles array<long>"), "shingle-sets")

    pairs = members.where("id != hub").select("id", "hub").distinct()
    confirmed = pairs.join(sets, "id").join(
        sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub"
    ).where(similar(F.col("shingles"), F.col("hub_shingles"), percent))
    first = stored(components(confirmed.select(F.col("id").alias("a"), F.col("hub").alias("b"))), "groups")

    # A bucket's hub has met all its other texts, so only these are left to compare.
    grouped = stored(members.where("id != hub").join(small(first), F.col("id") == F.col("node"), "left").select(
        F.col("band").alias("bucket"), "id", F.coalesce("root", "id").alias("root")), "grouped-members")
    unresolved = stored(grouped.join(small(_open_buckets(grouped, "open-buckets")), "bucket"), "unresolved")
    large = stored(unresolved.where(F.col("members") > BLOCK).select("id", "root").distinct().join(sets, "id"), "large-buckets")
    dealt = stored(large.mapInArrow(_rare_buckets(_shingle_counts(large), percent), "bucket long, id long, root long"), "rare-buckets")
    rare = dealt.join(small(_open_buckets(dealt, "open-rare-buckets")), "bucket")

    whole = unresolved.unionByName(rare).where(F.col("members") <= BLOCK).select("bucket", "id", "root")
    within = whole.join(sets, "id").select("bucket", "root", "shingles").groupBy("bucket").applyInArrow(
        _compare_bucket(percent), "a long, b long")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
    rows = rare.where(F.col("members") > BLOCK).withColumn("block", block).join(sets, "id")
    packed = F.collect_list(F.struct("root", "shingles"))
    every = rows.groupBy("bucket", "block").agg(packed.alias("every"))
    strays = rows.where("root != largest").groupBy("bucket", "block").agg(packed.alias("strays"))
    across = strays.drop("block").join(every.drop("block"), "bucket").select("strays", "every").mapInArrow(
        _compare_blocks(percent), "a long, b long")
    second = stored(components(within.unionByName(across)), "merged-groups").select(F.col("node").alias("root"), F.col("root").alias("merged"))

    result = (
        classed.select("id", "n_shingles", "first")
        .join(small(first), F.col("first") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "first"))
        .join(small(second), "root", "left")
        .select("id", "n_shingles", F.coalesce("merged", "root").alias("component_id"))
    )
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with the columns of ``docs``."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(small(stored(dropped, "dropped")), id_col, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


