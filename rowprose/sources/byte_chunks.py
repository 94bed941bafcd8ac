"""Split files of any size into line-aligned *chunks*, preserving all bytes and line endings.

A chunk is a row with `file_id`, `chunk` (its sort key within the file), `starts_file` and binary `content`.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_instr,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import sort_globally, shuffle_partition_count
from rowprose.sources import files
from rowprose.workspace import materialize, store

CHUNK_BYTES = 512 * 1024
FILE_ID = "xxhash64(_metadata.file_path) AS file_id"

_SEPARATORS = (b",", b"\n", b"\r")
_PROBE_BYTES = 16 * 1024
_PROBING_THREADS = 32


class _FileLayout(NamedTuple):
    """A file's separator, its approximate spacing, and whether Spark's text reader drops a BOM or trailing separator."""

    separator: bytes
    bytes_per_cut: int
    starts_with_mark: bool
    ends_with_separator: bool


def chunk_files(
    spark: SparkSession, lengths: Mapping[str, int], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Chunk files that `rowprose.sources.byte_ranges` cannot split across tasks. `lengths` maps paths to sizes.

    Spark's text reader can split a file on a single separator byte and preserve all other bytes. The comma is used
    because every record has one regardless of its line ending. Gzip and single-column files are instead split on the
    byte that terminates their header.
    """
    with ThreadPoolExecutor(_PROBING_THREADS) as pool:
        layouts = pool.map(partial(_probe_layout, spark), lengths, lengths.values())
    files_by_layout = defaultdict(list)
    for name, layout in zip(lengths, layouts, strict=True):
        files_by_layout[layout].append(name)
    segments = reduce(
        DataFrame.union,
        (
            _read_segments(spark, names, layout, chunk_bytes)
            for layout, names in files_by_layout.items()
        ),
    )
    n_extra_bytes = when(col("ends_file"), col("n_surplus")).otherwise(0)
    content = substr("content", lit(1), F.length("content") - n_extra_bytes)
    restored_content = when(col("starts_file"), concat("mark", content)).otherwise(
        content
    )
    return _cut_at_line_ends(segments).select(
        "file_id", "chunk", "starts_file", restored_content.alias("content")
    )


def chunk_pieces(pieces: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk the single file formed by concatenating `piece_bytes` in `piece_id` order.

    Each task concatenates adjacent pieces in one sorted ID range, so the bytes are shuffled once for any piece count.
    """

    def concat_adjacent_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        position, buffer = None, bytearray()
        for piece in (row for batch in batches for row in batch.to_pylist()):
            if len(buffer) >= chunk_bytes:
                yield pa.record_batch({"chunk": [position], "content": [bytes(buffer)]})
                buffer.clear()
            position = piece["place"]
            buffer += piece["piece_bytes"] or b""
        if position is not None:
            yield pa.record_batch({"chunk": [position], "content": [bytes(buffer)]})

    sorted_pieces = sort_globally(pieces, ["piece_id"]).selectExpr(
        "monotonically_increasing_id() AS place", "piece_bytes"
    )
    segments = sorted_pieces.mapInArrow(
        concat_adjacent_pieces, "chunk bigint, content binary"
    ).selectExpr("0L AS file_id", "*")
    return _cut_at_line_ends(segments).select(
        "file_id", "chunk", "starts_file", "content"
    )


def chunk_binary_column(df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk a table of `file_id` and `file_bytes`. The task that reads a value only slices it before repartitioning."""
    offsets = sequence(
        lit(1), greatest(F.length("file_bytes"), lit(1)), lit(chunk_bytes)
    )
    slices = transform(
        offsets, lambda offset: substr("file_bytes", offset, lit(chunk_bytes))
    )
    segments = df.select("file_id", posexplode(slices).alias("chunk", "content"))
    return _cut_at_line_ends(
        segments.repartition(shuffle_partition_count(df), "file_id", "chunk")
    ).drop("ends_file")


def move_prefix_to_owner(chunks: DataFrame, column: str) -> DataFrame:
    """Move each chunk's prefix to the end of the earlier chunk identified by `owner`, if set.

    `n_moved` is the prefix length in bytes or characters of `column`. If it is null, the entire value is moved.
    """
    data_type = chunks.schema[column].dataType
    prefix_length = when(isnull("owner"), 0).otherwise(
        coalesce("n_moved", F.length(column))
    )
    prefixes = chunks.filter(isnotnull("owner")).withColumn(
        "moved", substr(column, lit(1), prefix_length)
    )
    prefixes_by_owner = prefixes.groupBy("file_id", "owner").agg(
        _concat_in_order("chunk", "moved").cast(data_type).alias("gained")
    )
    remainder = substr(column, prefix_length + 1)
    merged_content = when(isnull("gained"), remainder).otherwise(
        concat(remainder, "gained")
    )
    joined_df = join_chunk_metadata(
        chunks, prefixes_by_owner.withColumnRenamed("owner", "chunk")
    )
    return joined_df.withColumn(column, merged_content).drop(
        "owner", "n_moved", "gained"
    )


def join_chunk_metadata(chunks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join at most one small metadata row per chunk. Sizing the metadata first usually avoids shuffling the chunks."""
    return lookup_join(
        chunks, store(metadata, "chunk-notes"), ["file_id", "chunk"], salt_by=()
    )


def _probe_layout(spark: SparkSession, name: str, length: int) -> _FileLayout:
    head, tail = files.read_head_and_tail(spark, name, length, _PROBE_BYTES)
    header = re.match(rb"[\s\xef\xbb\xbf]*[^\r\n]*\r?\n?", head)[0]
    # If the tail is unavailable, an extra separator may be appended. A line ending is harmless, but a comma is not.
    candidates = _SEPARATORS[1:] if tail is None else _SEPARATORS
    separator = next((byte for byte in candidates if byte in header), candidates[0])
    separator_spacing = min(
        len(sample) // (sample.count(separator) + 1) for sample in (head, tail or head)
    )
    ends_with_separator = tail is None or tail.endswith(separator)
    return _FileLayout(
        separator,
        1 << separator_spacing.bit_length(),
        head.startswith(codecs.BOM_UTF8),
        ends_with_separator,
    )


def _read_segments(
    spark: SparkSession, names: Sequence[str], layout: _FileLayout, chunk_bytes: int
) -> DataFrame:
    """Read separator-terminated segments, with each file's BOM to restore and number of trailing bytes to trim."""
    tokens = spark.read.text(
        list(map(files.literal, names)), lineSep=layout.separator.decode()
    )
    indexed_tokens = tokens.selectExpr(
        FILE_ID,
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
    )
    # A CR at the very end of a segment may be half of a CRLF, so use a segment size of at least two tokens.
    segment_key = expr(
        f"struct(split, place DIV {max(chunk_bytes // layout.bytes_per_cut, 2):d} AS run)"
    )
    partitioned_tokens = indexed_tokens.withColumn("chunk", segment_key).repartition(
        shuffle_partition_count(tokens), "file_id", "chunk"
    )
    return partitioned_tokens.groupBy("file_id", "chunk").agg(
        concat(
            _concat_in_order("place", "value", layout.separator.decode()),
            lit(layout.separator),
        ).alias("content"),
        lit(codecs.BOM_UTF8 if layout.starts_with_mark else b"").alias("mark"),
        lit(int(not layout.ends_with_separator)).alias("n_surplus"),
    )


def _cut_at_line_ends(runs: DataFrame) -> DataFrame:
    """Align segments to line boundaries, and add `starts_file` and `ends_file`.

    Each segment's bytes through its first line ending move to the preceding chunk. A CR counts as a line ending only
    if the next byte is in the same segment and is not LF. The per-file window sorts only one small row per segment.
    """
    first_line_end = regexp_instr(decode("content", "ISO-8859-1"), lit(r"\n|\r[^\n]"))
    segments = materialize(
        runs.withColumn("n_moved", nullif(first_line_end, lit(0))),
        "byte-runs",
        compression="zstd",
    )
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_owner = when(col("starts_file") | isnotnull("n_moved"), col("chunk"))
    metadata = segments.withColumn(
        "starts_file", col("chunk") == F.min("chunk").over(file_window)
    ).select(
        "file_id",
        "chunk",
        "starts_file",
        (col("chunk") == F.max(candidate_owner).over(file_window)).alias("ends_file"),
        F.max(candidate_owner).over(preceding_window).alias("owner"),
    )
    return move_prefix_to_owner(join_chunk_metadata(segments, metadata), "content")


def _concat_in_order(order_by: str, content: str, separator: str = "") -> Column:
    """Return an aggregate that concatenates `content` in `order_by` order. Binary/string casts preserve all bytes."""
    parts = collect_list(struct(order_by, col(content).cast("string").alias("part")))
    return array_join(sort_array(parts)["part"], separator).cast("binary")
