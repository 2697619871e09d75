"""Writers for results: Parquet (optionally partitioned) and CSV with a header.

Partitioned writes go through a ``rebalance`` on the partition columns so that
adaptive execution sizes the output files: skewed partition values are split
and small ones coalesced, instead of every task writing a small file for
every value.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic_overwrite: bool = False) -> None:
    """Write ``df`` as Parquet.

    With ``dynamic_overwrite`` only the partitions present in ``df`` are
    replaced; other partitions already in ``path`` stay.
    """
    cols = list(partition_by)
    data = df.hint("rebalance", *cols) if cols else df
    writer = data.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence = ()) -> None:
    """Write ``df`` as gzipped CSV with a header row.

    Doubles are written in their shortest exact form, so no precision is
    lost. With ``sort_by`` the rows are range-partitioned and sorted, and the
    part files, read in name order, hold the rows in that order.
    """
    data = df.orderBy(*sort_by) if sort_by else df
    (
        data.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv`; padded, empty and null text stay apart."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\\N")
        .option("emptyValue", "")
        .csv(path)
    )


def read_sorted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written with ``sort_by``, its rows in their stored order.

    The part files follow each other by name, each read by one task (gzip is
    not split), so the rows are not sorted and shuffled a second time.
    """
    stored = read_csv(spark, path, schema)
    parts = [read_csv(spark, unquote(file), schema) for file in sorted(stored.inputFiles())] or [stored]
    while len(parts) > 1:  # in pairs, so that no plan is analysed once per file
        parts = [parts[i].union(parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]
