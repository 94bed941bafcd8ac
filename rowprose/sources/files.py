"""File system helpers that use the Hadoop API, so paths resolve the same way as in Spark's readers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from itertools import count, pairwise

from pyspark.sql import SparkSession

# Names that Spark's readers silently skip, and the subset of those known to contain no data.
_SKIPPED_NAME = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_METADATA_NAME = re.compile(
    r"_SUCCESS|_COMPLETE|_temporary|_(spark_|common_)?metadata|\.spark-staging-.*|\..*\.crc|\.DS_Store",
    re.DOTALL,
)
# Subdirectories of Spark output: partition directories and the components of a saved model.
_OUTPUT_FOLDER = re.compile(r"\w+=.*", re.DOTALL)
_MODEL_FOLDER = re.compile(r"metadata|stages|data|\d+_\w+")
# The footer bits of a complete bzip2 file: end-of-stream marker, checksum, and padding to a byte boundary.
_BZIP2_END = re.compile(f"{0x177245385090:048b}[01]{{32,39}}$")
_BZIP2_END_BYTES = 11


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for a path, and the fully qualified path."""
    raw_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(raw_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched as one string to avoid a JVM call per path."""
    file_system, path = hadoop_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0").split("\0")
        )
        if matches
        else []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, path = hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def require_input(spark: SparkSession, pattern: str) -> None:
    """Validate that an input exists and that Spark will read all of it.

    Raises `FileNotFoundError` if nothing matches. Spark's readers silently skip names that start with `_` or `.`,
    so `ValueError` is raised for any such file or directory entry that may contain data.
    """
    matches = glob(spark, pattern)
    if not matches:
        raise FileNotFoundError(f"nothing found at {pattern}")
    skipped_matches = (
        path for path in matches if _is_skipped(path) and not _is_folder(spark, path)
    )
    skipped_descendants = filter(_is_skipped, _walk_entries(spark, pattern))
    if skipped := [*skipped_matches, *skipped_descendants]:
        raise ValueError(
            f"Spark would not read {', '.join(skipped[:5])}; rename it, or leave it out by a pattern"
        )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a directory, including subdirectories."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def state(spark: SparkSession, path: str) -> str:
    """Return a fingerprint (path, modification time and size) that changes when a file or table directory is replaced."""
    file_system, qualified_path = hadoop_path(spark, path)
    modified_at = file_system.getFileStatus(qualified_path).getModificationTime()
    return f"{qualified_path.toString()} {modified_at} {size_in_bytes(spark, path)}"


def read_head_and_tail(
    spark: SparkSession, file: str, length: int, n_bytes: int
) -> tuple[bytes, bytes | None]:
    """Read up to `n_bytes` of decompressed data from each end of a file. Gzip is not seekable, so its tail is `None`.

    Raises `ValueError` for a truncated bzip2 file, since Spark might read its complete blocks without reporting an error.
    """
    file_system, path = hadoop_path(spark, file)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(path)
    with closing(file_system.open(path)) as stream:
        head = bytes(
            (stream if codec is None else codec.createInputStream(stream)).readNBytes(
                n_bytes
            )
        )
        stream.seek(max(length - n_bytes, 0))
        tail = bytes(stream.readNBytes(n_bytes))
        if not file.endswith(".bz2"):
            return head, tail if codec is None else None
        if not _BZIP2_END.search(
            "".join(f"{byte:08b}" for byte in tail[-_BZIP2_END_BYTES:])
        ):
            raise ValueError(f"{file} is cut short, or is not in the bzip2 format")
        return head, _read_bzip2_tail(spark, codec, stream, length, n_bytes)


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, path = hadoop_path(spark, file)
    with closing(file_system.create(path)) as stream:
        stream.write(content)


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and any missing parent directories."""
    write_bytes(spark, file, b"")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directories as needed."""
    file_system, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def require_disjoint_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise `ValueError` if any path equals or contains another, so that overwriting an output cannot delete an input.

    `source` may be a glob pattern, in which case every match is checked.
    """
    paths = [
        *glob(spark, source),
        *(hadoop_path(spark, output)[1].toString() for output in outputs),
    ]
    for outer, inner in pairwise(sorted(path.rstrip("/") + "/" for path in paths)):
        if inner.startswith(outer):
            raise ValueError(
                f"inputs and outputs must not overlap, but {inner} lies in {outer}"
            )


def require_safe_to_overwrite(spark: SparkSession, folder: str, kind: str) -> str:
    """Validate that overwriting `folder` would replace only previous Spark output of this kind, and return it.

    `kind` is the part file suffix (`json`, `txt` or `parquet`) before any `.gz`, or `model`. To guard against mistyped
    paths, raises `ValueError` for a file, or for a directory that contains anything else at any depth.
    """
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return folder
    if not file_system.isDirectory(path):
        raise ValueError(
            f"{folder} is a file, but the output is a folder; remove the file or choose another path"
        )
    suffix, subfolder_pattern = (
        ("txt|parquet", _MODEL_FOLDER) if kind == "model" else (kind, _OUTPUT_FOLDER)
    )
    for entry in _walk_entries(spark, literal(folder)):
        name = entry.rpartition("/")[2]
        is_part_file = re.fullmatch(rf"part-\d+(-[-.\w]+\.({suffix})(\.gz)?)?", name)
        if not is_part_file and not (
            subfolder_pattern.fullmatch(name) and _is_folder(spark, entry)
        ):
            raise ValueError(
                f"{folder} would be replaced, but {name} in it is not earlier {kind} output"
            )
    return folder


def _read_bzip2_tail(
    spark: SparkSession, codec, stream, length: int, n_bytes: int
) -> bytes:
    """Return the last `n_bytes` of decompressed data, searching exponentially further back until a block is found."""
    read_mode = (
        spark._jvm.org.apache.hadoop.io.compress.SplittableCompressionCodec.READ_MODE.BYBLOCK
    )
    start, lookback_bytes, tail = length, 64, b""
    while start and not tail:
        start = max(length - lookback_bytes, 0)
        lookback_bytes = 4 * lookback_bytes
        block_stream = codec.createInputStream(
            stream, codec.createDecompressor(), start, length, read_mode
        )
        while data := bytes(block_stream.readNBytes(n_bytes)):
            tail = (tail + data)[-n_bytes:]
    return tail


def _is_folder(spark: SparkSession, path: str) -> bool:
    file_system, qualified_path = hadoop_path(spark, path)
    return file_system.isDirectory(qualified_path)


def _is_skipped(path: str) -> bool:
    name = path.rpartition("/")[2]
    return bool(_SKIPPED_NAME.fullmatch(name)) and not _METADATA_NAME.fullmatch(name)


def _walk_entries(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the entries under the matching directories breadth-first, skipping metadata entries and their contents."""
    for depth in count(1):
        paths_at_depth = glob(spark, pattern.rstrip("/") + "/*" * depth)
        entries = [
            path
            for path in paths_at_depth
            if not any(map(_METADATA_NAME.fullmatch, path.split("/")[-depth:]))
        ]
        if not entries:
            return
        yield from entries
