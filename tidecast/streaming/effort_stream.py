"""Incremental effort ingestion with Structured Streaming.

Both jobs read the delivered CSV folder as a file stream and run with the
``availableNow`` trigger: every file not yet seen is processed, then the
query stops. The stream's checkpoint records which files were read, so a
run that is stopped part way and started again neither loses nor repeats a
file, and a file arriving late (for any year) is simply new. Files are
identified by path, so a re-sent file under another folder is a new file.

* ``compact_incremental`` appends converted rows to a Parquet table through
  the file sink, whose own log makes each micro-batch visible exactly once.
* ``aggregate_incremental`` keeps the regional aggregate current: each
  micro-batch is aggregated (after a broadcast join to the cell masks) and
  written as one partial table under ``batch_id=<n>``; a replayed batch
  overwrites its own folder, so it never counts twice. After each run the
  new partials are folded into a snapshot (``snapshots/upto=<n>``, the
  aggregate of every batch up to ``n``); a one-row entry appended to
  ``snapshot_log`` once the snapshot is complete makes it current. The
  current aggregate is the latest logged snapshot plus the partials after it,
  so reading it costs one aggregate and a few partials however many runs
  came before. A run stopped while writing a snapshot leaves the previous
  one current; the next run writes it again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidecast.operators import aggregate as agg
from tidecast.operators.masks import broadcast_if_bounded
from tidecast.sources.effort_files import EFFORT_TABLE_COLUMNS, few_tasks, stream_effort_files
from tidecast.sources.tables import EFFORT_MEASURES

# Tasks that share the rows of one year in a batch of converted files.
YEAR_FILES = 4

# Spark lists the files of each batch again, by default in one task per file; the delivered files are small and many.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 16

# The regional aggregate before any file has arrived: no rows, the aggregate's columns.
AGGREGATE_SCHEMA = (
    "Year int, eez_country_name string, fao_area int, LME int, SAUP int, Gear string, FGroup string, Sector string, "
    + ", ".join(f"{m} double" for m in EFFORT_MEASURES)
)


def _run(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> None:
    """Run a streaming query over all new files, its batches listed in ``LISTING_TASKS`` tasks, until it stops."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, LISTING_TASKS)
    try:
        with few_tasks(spark):
            writer.trigger(availableNow=True).start(path).awaitTermination()
    finally:
        spark.conf.set(LISTING, before)


def compact_incremental(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Convert every new delivered file below ``root`` into the Parquet table at ``out_dir``.

    Each batch is dealt out by year, so that it adds at most ``YEAR_FILES`` files to a year's folder.
    """
    rows = stream_effort_files(spark, root, max_files_per_trigger)
    part = F.pmod(F.xxhash64("source_file"), F.lit(YEAR_FILES))
    writer = rows.repartition(F.col("Year"), part).writeStream.format("parquet").partitionBy("Year")
    _run(spark, writer.option("checkpointLocation", checkpoint_dir), out_dir)
    return read_compacted(spark, out_dir)


# The converted table before any file has arrived: no rows, the table's columns.
EFFORT_TABLE_SCHEMA = (
    "source_file string, delivered timestamp, Year int, Lat double, Lon double, SAUP int, Gear string, "
    "FGroup string, Sector string, " + ", ".join(f"{m} double" for m in EFFORT_MEASURES)
)


def read_compacted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The converted table: only files committed by the stream's sink log are read."""
    stored = _read_or_none(spark, out_dir, EFFORT_TABLE_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], EFFORT_TABLE_SCHEMA)
    return stored.select(*EFFORT_TABLE_COLUMNS)


def aggregate_incremental(spark: SparkSession, root: str, regions: DataFrame, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, snapshot: bool = True) -> DataFrame:
    """Fold every new delivered file below ``root`` into the regional aggregate stored at ``out_dir``.

    ``regions`` maps each cell (Lon, Lat) to LME, fao_area and
    eez_country_name, one row per cell; it is broadcast after a size check.
    With ``snapshot`` the run ends by folding its partials into a new
    snapshot; callers that run very often may snapshot every few runs instead.
    """
    cell_regions = broadcast_if_bounded(
        regions.select("Lon", "Lat", "LME", "fao_area", "eez_country_name")
    )
    partials = os.path.join(out_dir, "partials")

    def fold(batch: DataFrame, batch_id: int) -> None:
        part = agg.effort_by_region(batch, cell_regions)
        part.write.mode("overwrite").parquet(os.path.join(partials, f"batch_id={batch_id}"))

    rows = stream_effort_files(spark, root, max_files_per_trigger)
    _run(spark, rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir))
    if snapshot:
        consolidate(spark, out_dir)
    return current_aggregate(spark, out_dir)


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet store at ``path``, or None when its folder does not exist yet. With a
    declared ``schema`` a folder that holds no data files yet reads as an empty table."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """Last batch id covered by a completed snapshot, None before the first one."""
    log = _read_or_none(spark, os.path.join(out_dir, "snapshot_log"))
    return None if log is None else log.agg(F.max("upto")).first()[0]


def _base_and_newer(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, DataFrame | None, int | None]:
    """(latest snapshot, partials after it with their batch_id, snapshot's last batch)."""
    upto = latest_snapshot(spark, out_dir)
    partials = _read_or_none(spark, os.path.join(out_dir, "partials"))
    if partials is not None and upto is not None:
        partials = partials.where(F.col("batch_id") > upto)
    base = None if upto is None else spark.read.parquet(os.path.join(out_dir, "snapshots", f"upto={upto}"))
    return base, partials, upto


def _summed(base: DataFrame | None, partials: DataFrame | None) -> DataFrame:
    cols = [*agg.EFFORT_REGION_KEYS, *EFFORT_MEASURES]
    parts = [df.select(*cols) for df in (base, partials) if df is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return agg.sum_measures(rows, agg.EFFORT_REGION_KEYS, EFFORT_MEASURES).select(*cols)


def consolidate(spark: SparkSession, out_dir: str) -> None:
    """Fold the partials committed since the last snapshot into a new snapshot.

    Runs after the stream has stopped, when every partial present belongs to
    a committed batch. The snapshot is written first and logged after, so a
    stop in between leaves the old snapshot current.
    """
    base, partials, upto = _base_and_newer(spark, out_dir)
    if partials is None:
        return
    last = partials.agg(F.max("batch_id")).first()[0]
    if last is None or (upto is not None and last <= upto):
        return
    snapshot = os.path.join(out_dir, "snapshots", f"upto={last}")
    _summed(base, partials.where(F.col("batch_id") <= last)).write.mode("overwrite").parquet(snapshot)
    log = spark.createDataFrame([(int(last),)], "upto bigint")
    log.write.mode("append").parquet(os.path.join(out_dir, "snapshot_log"))


def current_aggregate(spark: SparkSession, out_dir: str) -> DataFrame:
    """The regional aggregate as of the last committed micro-batch: the latest snapshot
    plus the partials written after it, summed."""
    base, partials, _ = _base_and_newer(spark, out_dir)
    if base is None and partials is None:
        return spark.createDataFrame([], AGGREGATE_SCHEMA)
    if base is not None and partials.isEmpty():
        return base  # a snapshot holds each key once
    return _summed(base, partials)
