"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so a record can
be read by its position alone. Of pages with equal payloads, the one with the
largest id is stored as a response, the others as revisits that refer to it.

The index lists captures by reversed-host URL (``com,example,www)/path``) and
page id. Sorted lines are compressed in blocks; a sparse directory holds each
block's first line and position. A lookup finds the block in the directory by
binary search, reads that block alone, finds the line by binary search and
reads the record's bytes from its archive.

Archives and index blocks go to a folder that all executors share, given as a
URI that pyarrow can open. Files are named by task attempt and only those of
finished tasks are listed, so a repeated task does no harm. Null payloads are
empty; pages without a URL are filed under their id. Page ids travel as text, so
large ones stay exact beside missing ones. Of captures with the same URL and id,
a lookup finds one.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.llm.common import small, stored
from tidecast.session import work_path

ARCHIVE_BYTES = 256_000_000
BLOCK_LINES = 1000
# One directory entry stands for a whole block; tasks hold the directory in memory, so blocks grow with the captures.
DIRECTORY_ENTRIES = 500_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "page_id string, url string, archive string, position long, size long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style URI and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def url_key(url: str | None, page_id: str | int | None) -> str:
    """Index key: host labels from the top level down, then the path and query, then the page's id."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        place = f"{host})" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL
        place = url or ""
    return " ".join([place.replace(" ", "%20").replace("\n", "%0A").replace("\r", "%0D") or "-", ("" if page_id is None else str(page_id)).zfill(20)])


@F.pandas_udf(T.StringType())
def url_keys(urls: pd.Series, page_ids: pd.Series) -> pd.Series:
    """:func:`url_key` for a batch of captures."""
    return pd.Series([url_key(url, page_id) for url, page_id in zip(urls, page_ids, strict=True)], dtype=object)


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit with its headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit, page_id = refers_to is not None, page_id or ""
    block = http if revisit else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A") or f"urn:page:{page_id}"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload bytes."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = data.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) and return their captures: archive, position and size.

    Equal payloads of at least ``revisit_bytes`` bytes are stored once.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = stored(digests.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "payloads")
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest")).join(
        small(repeated), "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        attempt, count, position, out, name = TaskContext.get().taskAttemptId(), 0, 0, None, ""
        for batch in batches:
            found = []
            for page_id, url, html, refers in zip(batch.page_id, batch.url, batch.html, batch.refers_to, strict=True):
                if out is None or position >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, count, position = f"pages-{attempt}-{count}.warc.gz", count + 1, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                whole = record(page_id, url, html.encode(), refers, date)
                data = packer.compress(whole) + packer.flush()
                out.write(data)
                found.append((page_id, url, name, position, len(data)))
                position += len(data)
            yield pd.DataFrame(found, columns=["page_id", "url", "archive", "position", "size"])
        if out is not None:
            out.close()

    return stored(rows.mapInPandas(write, CAPTURES), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The folder of archives and index blocks, and the sparse directory: first lines with file, position and size."""

    folder: str
    first_lines: list[str]
    blocks: list[tuple[str, int, int]]


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES,
                directory_entries: int = DIRECTORY_ENTRIES) -> CaptureIndex:
    """Sort captures by key, write them in compressed blocks and return the directory.

    Blocks hold ``block_lines`` captures, or more if the directory would
    otherwise pass ``directory_entries``, but for a short last block of each task.
    """
    block_lines = max(block_lines, -(-captures.count() // directory_entries))
    lines = captures.select(F.concat_ws(" ", url_keys("url", "page_id"), F.to_json(F.struct("archive", "position", "size"))).alias("line"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        name, position, rest = f"index-{TaskContext.get().taskAttemptId()}.gz", 0, []
        entries = []
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:

            def put(block: list[str]) -> None:
                nonlocal position
                data = zlib.compress("\n".join(block).encode())
                out.write(data)
                entries.append((block[0], name, position, len(data)))
                position += len(data)

            for batch in batches:
                rest += batch.line.tolist()
                while len(rest) >= block_lines:
                    put(rest[:block_lines])
                    del rest[:block_lines]
            if rest:
                put(rest)
        yield pd.DataFrame(entries, columns=["line", "file", "position", "size"])

    directory = stored(lines.repartitionByRange("line").sortWithinPartitions("line").mapInPandas(
        write, "line string, file string, position long, size long"), "directory")
    entries = sorted(tuple(row) for row in directory.collect())
    return CaptureIndex(folder, [entry[0] for entry in entries], [entry[1:] for entry in entries])


class CaptureReader:
    """Finds and reads single records; keeps the last index block and the open files."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.files, self.root = open_folder(index.folder)
        self.open: dict = {}
        self.block: tuple[int, list[str]] = (-1, [])

    def _read(self, name: str, position: int, size: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= 64:
                self.open.popitem()[1].close()
            self.open[name] = self.files.open_input_file(f"{self.root}/{name}")
        return self.open[name].read_at(size, position)

    def read(self, url: str | None, page_id: str | int | None) -> bytes | None:
        """The record of a page, or None if the archives don't hold it."""
        key = url_key(url, page_id) + " "
        number = bisect_right(self.index.first_lines, key + "~") - 1
        if number < 0:
            return None
        if number != self.block[0]:
            self.block = number, zlib.decompress(self._read(*self.index.blocks[number])).decode().split("\n")
        lines = self.block[1]
        place = bisect_right(lines, key + "~") - 1
        if place < 0 or not lines[place].startswith(key):
            return None
        found = json.loads(lines[place][len(key) :])
        return zlib.decompress(self._read(found["archive"], found["position"], found["size"]), 31)


FOUND = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def describe_record(data: bytes) -> tuple[int, str, str, str | None]:
    """Payload size and digest, record type, and the page a revisit refers to.

    Size and digest of a response are taken from its payload. They must agree
    with the headers, which stand for the payload in revisits.
    """
    warc, http, payload = parse_record(data)
    size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response":
        found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != (size, digest):
            raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
    refers = warc.get("WARC-Refers-To")
    return size, digest, warc["WARC-Type"], refers.strip("<>").rpartition(":")[2] if refers else None


def read_captures(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """Look up each row of ``wanted`` (``page_id``, ``url``) and report what its record says; absent pages give no row.

    Rows are sorted by URL first, so that neighbours share an index block.
    """
    shared = wanted.sparkSession.sparkContext.broadcast(index)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = CaptureReader(shared.value)
        for batch in batches:
            rows = []
            for page_id, url in zip(batch.page_id, batch.url, strict=True):
                data = reader.read(url, page_id)
                if data is not None:
                    rows.append((page_id, *describe_record(data)))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    named = wanted.select(F.col("page_id").cast("string"), "url")
    ordered = named.withColumn("key", url_keys("url", "page_id")).repartitionByRange("key").sortWithinPartitions("key")
    return ordered.select("page_id", "url").mapInPandas(read, FOUND).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, date: str) -> DataFrame:
    """Archive ``pages`` in a new shared folder, index them, and read every page back through the index."""
    folder = work_path(pages.sparkSession, "archives")
    captures = write_archives(pages, folder, date)
    return read_captures(pages.select("page_id", "url"), build_index(captures, folder))
