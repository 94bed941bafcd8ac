"""Read CSV files, each with its own header, layout and encoding, as *blocks* of records.

A block is a row containing a bounded number of consecutive, unparsed records from one file:

    file_id, header, starts_file, n_lines, records_before, records

Every file has one block with `starts_file` set, even if it has no records. `n_lines` sums to the number of physical
lines after the header. With `traced=True`, a block also has `source_lines`, the physical line on which each record
starts. Blocks are distributed evenly so that one large file does not cause a straggler task, and the header is carried
once per block instead of once per record. `rowprose.operators.csv_records` parses blocks into typed rows.
"""

from __future__ import annotations

import codecs
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from rowprose.functions import csv_text
from rowprose.operators.layout import shuffle_partition_count
from rowprose.sources import byte_chunks, byte_ranges, compression, files
from rowprose.sources.csv_chunks import chunks_to_blocks

DELIVERIES_SCHEMA = (
    "file_id bigint, file_name string, file_encoding string, file_bytes binary"
)
PIECES_SCHEMA = "piece_id bigint, piece_bytes binary"
WHOLE_FILE_BYTES = 64 * 1024 * 1024

_DECLARED_ENCODINGS = ("utf-8", "iso-8859-1")
_BLOCK_RECORDS = 1000


def split_deliveries(
    deliveries: DataFrame, default_encoding: str = "utf-8", traced: bool = False
) -> DataFrame:
    """Split a table of whole files into blocks. Each file is split into records by the task that reads it.

    `default_encoding` applies unless a file declares UTF-8 or ISO-8859-1.
    """
    content = col("file_bytes")
    text = col("text")
    records = col("records")
    decoded = csv_text.decode(content, default_encoding)
    for encoding in _DECLARED_ENCODINGS:
        if encoding != default_encoding:
            decoded = when(
                col("file_encoding") == encoding, csv_text.decode(content, encoding)
            ).otherwise(decoded)
    record_arrays = csv_text.build_record_arrays(text, traced)
    files_df = deliveries.select("file_id", decoded.alias("text"))
    files_df = files_df.withColumns(
        {"n_lines": csv_text.count_lines(text), **record_arrays}
    ).drop("text")

    def build_block(start: Column) -> Column:
        return struct(
            (start == 0).alias("starts_file"),
            when(start == 0, greatest(col("n_lines") - 1, lit(0)))
            .otherwise(0)
            .alias("n_lines"),
            start.cast("bigint").alias("records_before"),
            *(
                F.slice(name, start + 2, _BLOCK_RECORDS).alias(name)
                for name in record_arrays
            ),
        )

    starts = sequence(lit(0), greatest(size(records) - 2, lit(0)), lit(_BLOCK_RECORDS))
    with_header = files_df.withColumn("header", csv_text.parse_header(get(records, 0)))
    all_blocks = with_header.select(
        "file_id", "header", inline(transform(starts, build_block))
    )
    return all_blocks.repartition(
        shuffle_partition_count(deliveries), "file_id", "records_before"
    )


def read_deliveries(
    deliveries: DataFrame,
    default_encoding: str = "utf-8",
    traced: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_bytes: int = byte_chunks.CHUNK_BYTES,
) -> DataFrame:
    """Return the same records as `split_deliveries`, but split files larger than `whole_file_bytes` across tasks."""
    declared_encoding = col("file_encoding")
    is_large = F.length("file_bytes") > whole_file_bytes
    encoding = when(
        declared_encoding.isin(*_DECLARED_ENCODINGS), declared_encoding
    ).otherwise(default_encoding)
    blocks = split_deliveries(
        deliveries.filter(~is_large.eqNullSafe(True)), default_encoding, traced
    )
    for encoding_name in (
        deliveries.filter(is_large).agg(collect_set(encoding)).first()[0]
    ):
        chunks = byte_chunks.chunk_binary_column(
            deliveries.filter(is_large & (encoding == encoding_name)), chunk_bytes
        )
        blocks = blocks.union(chunks_to_blocks(chunks, encoding_name, traced))
    return blocks


def split_pieces(
    pieces: DataFrame,
    encoding: str = "utf-8",
    traced: bool = False,
    chunk_bytes: int = byte_chunks.CHUNK_BYTES,
) -> DataFrame:
    """Build blocks with `file_id` 0 from one file stored as `PIECES_SCHEMA` rows, split at arbitrary byte offsets."""
    return chunks_to_blocks(
        byte_chunks.chunk_pieces(pieces, chunk_bytes), encoding, traced
    )


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at a path or glob pattern as `file_id`, `file_name`, `length` and lazily read `file_bytes`.

    The ID is a hash of the file's full path, so it is stable across loads. Spark omits zero-byte files from the
    listing.
    """
    files.require_input(spark, path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.selectExpr(
        byte_chunks.FILE_ID, "path AS file_name", "length", "content AS file_bytes"
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    traced: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_bytes: int = byte_chunks.CHUNK_BYTES,
) -> DataFrame:
    """Read the CSV files at a file path, directory or glob pattern as blocks.

    Files that are compressed or larger than `whole_file_bytes` are split across tasks in chunks of about `chunk_bytes`.
    Other files are each read by a single task, which saves several passes. The records are the same either way.

    Compressed files end in `.gz`, `.bz2`, `.xz`, `.zst` or `.zip`. A ZIP archive must contain exactly one file.
    """
    name, length = col("file_name"), col("length")
    # Spark's text reader returns no rows for a file that contains only a byte-order mark.
    size_class = when(
        length > max(whole_file_bytes, len(codecs.BOM_UTF8)), "large"
    ).otherwise("small")
    kind = coalesce(compression.suffix(name), size_class)
    listing = list_csv_files(spark, path)
    by_kind = listing.groupBy(kind.alias("kind"))
    file_groups = by_kind.agg(
        F.sum(length).alias("n_bytes"), F.min(struct(name, length)).alias("example")
    ).collect()

    def read_group(group: Row) -> DataFrame:
        group_files = listing.filter(kind == group.kind)
        if group.kind == "small":
            return split_deliveries(
                group_files.withColumn("file_encoding", lit(None).cast("string")),
                encoding,
                traced,
            )
        return chunks_to_blocks(
            _read_file_chunks(group_files, group, chunk_bytes), encoding, traced
        )

    return reduce(DataFrame.union, map(read_group, file_groups or [Row(kind="small")]))


def _read_file_chunks(listing: DataFrame, group: Row, chunk_bytes: int) -> DataFrame:
    """Read chunks by byte range, using Spark's reader if only it can open the files or decompress them in parallel."""
    spark = listing.sparkSession
    can_open = group.kind != "bz2" and byte_ranges.can_open(spark, *group.example)
    if group.kind in ("large", "gz", "bz2") and not can_open:
        return byte_chunks.chunk_files(
            spark, dict(listing.select("file_name", "length").collect()), chunk_bytes
        )
    if group.kind == "large":
        return byte_ranges.chunk_plain_files(listing, group.n_bytes, chunk_bytes)
    return byte_ranges.chunk_compressed_files(
        listing.drop("file_bytes") if can_open else listing, group.kind, chunk_bytes
    )
