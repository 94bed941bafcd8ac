"""Read large files by byte range into the chunk format of `rowprose.sources.byte_chunks`.

Files are split across tasks by length alone. Each task reads the lines that start in its range, whether they end in
LF, CRLF or CR, and reads past the range only to complete its last line. File content is therefore never shuffled or
materialized, and a chunk exceeds its target size by at most one line.

Spark's readers do not support byte-range reads, so tasks open the files through Arrow's file systems.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence

from rowprose.operators.layout import shuffle_partition_count
from rowprose.sources.compression import DECOMPRESSORS
from rowprose.workspace import materialize, ship_library

_CHUNKS_SCHEMA = "file_id bigint, chunk bigint, starts_file boolean, content binary"
_MAX_RANGE_BYTES = 64 * 1024 * 1024
_READ_BYTES = 1024 * 1024
# A CR counts as a line ending only if the next byte is already buffered and is not an LF.
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_HADOOP_PATH = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def can_open(spark: SparkSession, file_name: str, length: int) -> bool:
    """Return whether a task can open a Spark-listed file through Arrow and sees the expected length."""

    def probe_file(_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            with _open(file_name) as file:
                is_found = file.size() == length
        except (OSError, pa.ArrowException):
            is_found = False
        yield pa.record_batch({"is_found": [is_found]})

    if file_name.startswith("file:"):
        return True
    ship_library()
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe_file, "is_found boolean")
        .first()
        .is_found
    )


def chunk_plain_files(listing: DataFrame, n_bytes: int, chunk_bytes: int) -> DataFrame:
    """Chunk the uncompressed files in a listing of `file_id`, `file_name` and `length`, whose total size is `n_bytes`."""
    n_tasks = max(
        math.ceil(n_bytes / _MAX_RANGE_BYTES),
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    range_bytes = lit(math.ceil(n_bytes / n_tasks)).cast("bigint")
    starts = explode(sequence(lit(0), col("length") - 1, range_bytes)).alias("start")
    ranges = listing.select("file_id", "file_name", starts).withColumn(
        "stop", col("start") + range_bytes
    )
    partition_id = pmod(
        pmod("file_id", lit(n_tasks)) + floor(col("start") / range_bytes), lit(n_tasks)
    )
    return _read_ranges(
        ranges.repartitionById(n_tasks, partition_id.cast("int")), chunk_bytes
    )


def chunk_compressed_files(
    listing: DataFrame, suffix: str, chunk_bytes: int
) -> DataFrame:
    """Chunk non-splittable compressed files. One task streams each file, and the chunks are then repartitioned.

    If the listing has a `file_bytes` column, it is decompressed instead of opening the file.
    """
    whole_file_ranges = listing.selectExpr("*", "0 AS start", "double('inf') AS stop")
    chunks = _read_ranges(whole_file_ranges, chunk_bytes, suffix.lower())
    return materialize(
        chunks.repartition(shuffle_partition_count(listing), "file_id", "chunk"),
        "unpacked",
    )


def read_lines(
    stream: BinaryIO, start: int, stop: float, chunk_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield `(offset, content)` chunks of the lines that start in the byte range `[start, stop)`."""
    offset = max(start - 1, 0)
    buffer = bytearray()
    is_aligned = start == 0
    if offset:
        stream.seek(offset)
    while offset < stop:
        search_from = int(min(chunk_bytes, stop - offset)) - 1 if is_aligned else 0
        while not (line_end := _LINE_END.search(buffer, search_from)):
            data = (
                stream.read(_READ_BYTES)
                if is_aligned or offset + len(buffer) <= stop
                else b""
            )
            if not data:
                if is_aligned and (buffer or not offset):
                    yield offset, bytes(buffer)
                return
            search_from = max(search_from, len(buffer) - 1)
            buffer += data
        if is_aligned:
            yield offset, bytes(buffer[: line_end.end()])
        del buffer[: line_end.end()]
        offset, is_aligned = offset + line_end.end(), True


def _read_ranges(
    ranges: DataFrame, chunk_bytes: int, suffix: str | None = None
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            for offset, content in _read_range(byte_range, chunk_bytes, suffix):
                chunk = {
                    "file_id": byte_range["file_id"],
                    "chunk": offset,
                    "starts_file": not offset,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([chunk])

    ship_library()
    return ranges.mapInArrow(read_partition, _CHUNKS_SCHEMA)


def _read_range(
    row: dict, chunk_bytes: int, suffix: str | None
) -> Iterator[tuple[int, bytes]]:
    try:
        with (
            pa.BufferReader(row["file_bytes"])
            if "file_bytes" in row
            else _open(row["file_name"])
        ) as file:
            yield from read_lines(
                DECOMPRESSORS[suffix](file) if suffix else file,
                row["start"],
                row["stop"],
                chunk_bytes,
            )
    except Exception as error:
        error.add_note(f"while reading {row['file_name']}")
        raise


def _open(file_name: str) -> pa.NativeFile:
    scheme, authority, path = _HADOOP_PATH.fullmatch(file_name).groups("")
    file_system, arrow_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
    return file_system.open_input_file(arrow_path)
