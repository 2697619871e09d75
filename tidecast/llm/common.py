"""Shared pieces of the text operators: stored stages and size-checked broadcasts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import work_path

# Rows of a small key table that may be broadcast: at some 50 bytes a row, 50 MB.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage, so that a lost executor costs one stage, and lets
    Spark plan later joins by the table's real size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if it has at most ``max_rows`` rows; else joins shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's vocabulary file, read on the driver; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
