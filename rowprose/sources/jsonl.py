"""Read and write JSON Lines corpora, tracking physical line numbers on read.

A corpus is a file, a directory or a glob pattern. The `part-...` files in a directory form one logical file, ordered by
part number, because that is how Spark writes output. Writers create their directory and overwrite previous output.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    xxhash64,
)

from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import MAX_ORDERED_PARTS, sort_globally, input_bytes
from rowprose.sources import files
from rowprose.workspace import materialize, store

# The logical file name for part files directly under the corpus root.
WHOLE_FOLDER = "."
COMPRESSION_SETTING = "spark.rowprose.corpusCompression"

_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION_THRESHOLD_BYTES = 1024 * 1024
# Gzip is not splittable, so limit the file size to keep downstream auditing and sampling parallel.
_LINES_PER_GZIP_FILE = 50_000


def scan_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read every physical line as `raw_line`, with its `path`, `split` and `line_id`, in a single pass.

    `line_id` increases within a split. It is nondeterministic because Spark sizes splits by the available executors,
    so materialize the rows before reusing it. `only` restricts the scan to the given `path` values.
    """
    files.require_input(spark, path)
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS raw_line",
    )
    if only is not None:
        lines = lines.filter(col("path").isin(list(only)))
    return lines.withColumn("line_id", monotonically_increasing_id())


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add `line_hash`, which lets a later scan look up a line's text regardless of how its file is split."""
    return lines.withColumn("line_hash", xxhash64("raw_line"))


def with_line_numbers(rows: DataFrame, path: str) -> DataFrame:
    """Add a corpus-relative `file_name` and a 1-based `line_no` to the complete, materialized output of `scan_lines`.

    Lines are counted per split and only those counts are sorted, so no single task has to process a whole file.
    """
    splits = rows.groupBy("path", "split").agg(
        count("*").alias("size"), F.min("line_id").alias("first_id")
    )
    running_window = Window.partitionBy("file_name").orderBy(*part_order(), "split")
    line_offset = F.sum("size").over(running_window) - col("size") - col("first_id") + 1
    named_splits = splits.withColumn("file_name", file_name(rows.sparkSession, path))
    offsets = store(
        named_splits.select("path", "split", "file_name", line_offset.alias("_shift")),
        "splits",
    )
    with_offsets = lookup_join(rows, offsets, ["path", "split"], salt_by=())
    return with_offsets.withColumn("line_no", col("line_id") + col("_shift")).drop(
        "_shift"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every physical line of a corpus as `file_name`, `line_no` and `raw_line`."""
    lines = materialize(scan_lines(spark, path), "lines")
    return with_line_numbers(lines, path).select("file_name", "line_no", "raw_line")


def corpus_options(spark: SparkSession, *inputs: DataFrame) -> dict[str, str | int]:
    """Return the writer options for a corpus generated from `inputs`.

    Generated text is repetitive: it is about 60x the size of the stored rows uncompressed, and under 3x with gzip.
    Output is therefore left uncompressed only for small inputs. Set `COMPRESSION_SETTING` to `gzip` or `none` to override.
    """
    codec = spark.conf.get(COMPRESSION_SETTING, None) or "auto"
    if codec not in ("auto", "gzip", "none"):
        raise ValueError(
            f"{COMPRESSION_SETTING} must be auto, gzip or none, not {codec!r}"
        )
    if codec == "auto":
        codec = (
            "gzip"
            if sum(map(input_bytes, inputs)) > _COMPRESSION_THRESHOLD_BYTES
            else "none"
        )
    return (
        {"compression": "gzip", "maxRecordsPerFile": _LINES_PER_GZIP_FILE}
        if codec == "gzip"
        else {}
    )


def write_objects(
    rows: DataFrame,
    path: str,
    fields: Sequence[Column | str] = ("*",),
    options: Mapping[str, str | int] | None = None,
    **metrics: Column,
) -> dict[str, int]:
    """Write the `fields` of each row as one JSON object, with nulls kept and non-ASCII text unescaped.

    Returns `n_written` and the aggregates passed as `metrics`. They are observed in the write stage, where Spark counts
    only one attempt per task.
    """
    observation = Observation()
    aggregates = (
        metric.alias(name)
        for name, metric in {"n_written": count("*"), **metrics}.items()
    )
    writer = (
        rows.observe(observation, *aggregates)
        .select(*fields)
        .write.options(**(options or {}))
    )
    writer.json(
        files.require_safe_to_overwrite(rows.sparkSession, path, "json"),
        mode="overwrite",
        ignoreNullFields=False,
    )
    return {name: value or 0 for name, value in observation.get.items()}


def write_records(
    rows: DataFrame, path: str, folders_by: Sequence[str] = (), **options: str | int
) -> None:
    """Write the `record` column verbatim, one line per row, optionally partitioned by the `folders_by` columns."""
    writer = (
        rows.select(*folders_by, "record")
        .write.options(**options)
        .mode("overwrite")
        .partitionBy(list(folders_by))
    )
    writer.text(files.require_safe_to_overwrite(rows.sparkSession, path, "txt"))


def write_records_in_order(
    rows: DataFrame, path: str, sort_keys: Sequence[str], quantile: Column, n_parts: int
) -> None:
    """Write `record` so that the output is globally sorted by `sort_keys` when the files are read in name order.

    `quantile` is a row's relative position in the sort order, from 0 to 1. It determines the row's partition directly,
    which avoids the extra sampling pass of a global sort.
    """
    n_parts = min(max(n_parts, 1), MAX_ORDERED_PARTS)
    write_records_in_parts(
        rows,
        path,
        sort_keys,
        least(floor(quantile * n_parts), lit(n_parts - 1)),
        n_parts,
    )


def write_records_in_parts(
    rows: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    partition_id: Column,
    n_parts: int,
) -> None:
    """Write each `record` to the part file given by its 0-based `partition_id`, sorting each file by `sort_keys`."""
    write_records(
        rows.repartitionById(n_parts, partition_id.cast("int")).sortWithinPartitions(
            *sort_keys
        ),
        path,
    )


def export_lines(lines: DataFrame, path: str, by_file: bool = False) -> None:
    """Export a table of `line_id`, `file_name` and `raw_line` in `line_id` order, including blank and malformed lines.

    Writes one logical corpus file, or one per `file_name` if `by_file` is set, which `read_lines` can read back. A line
    starting with a byte-order mark is prefixed with a space, because readers strip the mark at the start of a part file.
    """
    partition_columns = ["file_name"] if by_file else []
    sorted_lines = sort_globally(lines, [*partition_columns, "line_id"])
    line = col("raw_line")
    record = when(
        line.startswith("\N{BYTE ORDER MARK}"), concat(lit(" "), line)
    ).otherwise(line)
    write_records(sorted_lines.withColumn("record", record), path, partition_columns)


def part_order() -> list[Column]:
    """Return the sort keys that order a logical file's `path` values by part number."""
    return [length("path"), col("path")]


def file_name(spark: SparkSession, corpus: str) -> Column:
    """Return a split's logical file name relative to the corpus root, so it is stable when the corpus is moved."""
    file_system, root = files.hadoop_path(spark, corpus)
    while re.search(r"[*?\[{]", root.toString()) or not file_system.isDirectory(root):
        root = root.getParent()
    relative_path = regexp_replace(
        "path", rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{root.depth()}}}/", ""
    )
    logical_path = regexp_replace(relative_path, r"(?:^|/)part-\d+[^/]*$", "")
    name = _percent_decode(regexp_replace(logical_path, "^$", WHOLE_FOLDER))
    partition_value = _percent_decode(
        regexp_replace(name, f"^file_name=(?:{_DEFAULT_PARTITION_NAME}$)?", "")
    )
    return when(name.startswith("file_name="), partition_value).otherwise(name)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
