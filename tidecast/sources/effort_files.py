"""The delivered effort CSV file set: declared schema, file identity and Year from the name.

Suppliers deliver one CSV file per year, sector and country
(``.../mapped_<Year>_<Sector>_<SAUP>.csv``), under folders that may hold
digits of their own, and re-send whole files later under other folders. Each
line carries its delivery time and the cell record. A file is identified by
its path below the delivery root, taken from the scan's file metadata, so no
file is listed or opened on the driver.

CSV conventions: a header row; an unquoted empty field is null and a quoted
empty field ``""`` is empty text; quoted text may hold line breaks; ``NaN`` is
read as NaN and then turned into null; timestamps are
``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` in UTC.

The files are small and many, so what a file costs beside its lines counts:
``few_tasks`` lets a task read many files, and each file is parsed as one
stream, which spares Spark a copy of the Hadoop settings per file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import nan_to_null, year_from_path
from tidecast.sources.tables import EFFORT_FILE_SCHEMA, EFFORT_MEASURES

# Columns of a delivered file: delivery time, then the cell record.
DELIVERED_FILE_SCHEMA = T.StructType([T.StructField("delivered", T.TimestampType())] + list(EFFORT_FILE_SCHEMA.fields))

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Columns of the converted effort table, in order.
EFFORT_TABLE_COLUMNS = ["source_file", "delivered", "Year", "Lat", "Lon", "SAUP", "Gear", "FGroup", "Sector"] + list(
    EFFORT_MEASURES
)

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "nanValue": "NaN",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "multiLine": "true",
    "maxColumns": "100",  # the parser of each file reserves room for so many
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


# Opening a delivered file takes about as long as reading this many bytes; by default Spark reckons with 4 MB,
# which makes a task of every 32 files.
OPEN_COST = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 64 * 1024


@contextmanager
def few_tasks(spark: SparkSession) -> Iterator[None]:
    """Delivered files that are read meanwhile are dealt out to tasks by their size, many to a task."""
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, OPEN_COST_BYTES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def root_uri(root: str) -> str:
    """The URI prefix Spark reports for files below ``root`` (local paths become file: URIs)."""
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_source(root: str) -> F.Column:
    """Path of the scanned file below ``root``: the file's identity in the delivered set."""
    # The scan reports URL-escaped paths, in which a plus sign stands for itself.
    reported = F.col("_metadata.file_path")
    unescaped = F.url_decode(F.replace(reported, F.lit("+"), F.lit("%2B")))
    path = F.when(F.contains(reported, F.lit("%")), unescaped).otherwise(reported)
    path = F.replace(path, F.lit("file:///"), F.lit("file:/"))  # both forms are reported
    prefix = re.sub("^file:/+", "file:/", root_uri(root)) + "/"
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1_000_000)).otherwise(path)


def to_effort_table(raw: DataFrame, root: str) -> DataFrame:
    """Rows of delivered files with their source path, Year from the base name and NaN as null."""
    out = raw.select(
        relative_source(root).alias("source_file"),
        "delivered",
        *[F.col(f.name) for f in EFFORT_FILE_SCHEMA.fields],
    ).withColumn("Year", year_from_path("source_file"))
    for m in EFFORT_MEASURES + ["Lat", "Lon"]:
        out = out.withColumn(m, nan_to_null(m))
    return out.select(*EFFORT_TABLE_COLUMNS)


def name_filter(years: Sequence[int] | None = None, sectors: Sequence[str] | None = None) -> str:
    """File-name glob for the delivered files of some years and sectors (all when None):
    ``mapped_<Year>_<Sector>_<SAUP>.csv``. Combinations with no file are simply not matched."""

    def alternatives(values) -> str:
        return "*" if values is None else "{" + ",".join(str(v) for v in values) + "}"

    return f"mapped_{alternatives(years)}_{alternatives(sectors)}_*.csv"


def read_effort_files(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                      sectors: Sequence[str] | None = None) -> DataFrame:
    """The delivered CSV files below ``root`` as effort rows (batch read); with ``years`` or
    ``sectors`` only the files so named are listed and read, the rest are never opened."""
    options = dict(CSV_OPTIONS)
    if years is not None or sectors is not None:
        options["pathGlobFilter"] = name_filter(years, sectors)
    raw = spark.read.options(**options).schema(DELIVERED_FILE_SCHEMA).csv(root)
    return to_effort_table(raw.select("*", "_metadata"), root)


def stream_effort_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered CSV files below ``root`` as a stream: each file is read once, when it first appears,
    however old its modification time is next to the files read before."""
    reader = spark.readStream.options(**CSV_OPTIONS).option("maxFileAge", "36500d").schema(DELIVERED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(root)
    return to_effort_table(raw.select("*", "_metadata"), root)
