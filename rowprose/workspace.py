"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import hashlib
import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rowprose.functions.literals import quoted
from rowprose.session import built_once
from rowprose.sources import files

OUTPUT_SETTING = "spark.rowprose.outputDir"
# Rendered texts are repetitive, so zstd output is well under half the size of Snappy output.
PROSE_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 1024 * 1024}

_RUN_FOLDER = f"rowprose-{uuid.uuid4().hex}"
_BYTES_PER_VALUE = 16
# A reader may hold a whole row group of long texts in memory, at many times its on-disk size.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with upper bounds on its row count and in-memory size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


@dataclass(eq=False)
class ScratchScope:
    """Manages the lifetime of scratch tables. Only paths created by `materialize` are tracked and deleted."""

    spark: SparkSession
    _paths: list[str] = field(default_factory=list, init=False)

    def materialize(
        self, frame: DataFrame, prefix: str, **options: str | int
    ) -> DataFrame:
        """Like the module-level `materialize`, but use this scope instead of the enclosing `scratch_scope`."""
        path = scratch_path(self.spark, prefix)
        self._paths.append(path)
        return write_table(frame, path, **options)

    def store(self, frame: DataFrame, prefix: str) -> SizedTable:
        """Like the module-level `store`, but use this scope."""
        variable_width_columns = [
            name
            for name, dtype in frame.dtypes
            if dtype in ("string", "binary") or "<" in dtype
        ]
        length_exprs = (
            f"coalesce(octet_length(string({quoted(name)})), 0)"
            for name in variable_width_columns
        )
        row_bytes = " + ".join(
            [f"{_BYTES_PER_VALUE * len(frame.columns)}L", *length_exprs]
        )
        observation = Observation()
        metrics = ("count(*) AS n_rows", f"coalesce(sum({row_bytes}), 0) AS n_bytes")
        return SizedTable(
            self.materialize(frame.observe(observation, *map(expr, metrics)), prefix),
            **observation.get,
        )

    def release(self) -> None:
        """Delete this scope's tables. DataFrames that read them can no longer be used."""
        while self._paths:
            file_system, path = files.hadoop_path(self.spark, self._paths.pop())
            file_system.delete(path, True)

    def hand_over(self) -> None:
        """Transfer the tables to the enclosing `scratch_scope`. Without one, they last until the application exits."""
        paths, self._paths = self._paths, []
        _get_current_scope(self.spark)._paths.extend(paths)


_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_owner", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Delete the tables materialized in a block when it exits, even on error.

    Yields the outer scope, which the block can use to store tables that must outlive it.
    """
    outer_scope = _get_current_scope(spark)
    inner_scope = ScratchScope(spark)
    token = _active_scope.set(inner_scope)
    try:
        yield outer_scope
    finally:
        _active_scope.reset(token)
        inner_scope.release()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    file_system, temp_dir = files.hadoop_path(
        spark, tempfile.mkdtemp(prefix="rowprose-")
    )
    file_system.deleteOnExit(temp_dir)
    sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is deleted when the application exits."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str, *input_paths: str) -> str:
    """Return a built-in query's output path, under `spark.rowprose.outputDir` if set and in scratch space otherwise.

    The path is stable across calls, so rerunning a query overwrites its output. A query that reuses existing output
    passes its `input_paths`, and gets a different directory when those inputs change.
    """
    path = f"{spark.conf.get(OUTPUT_SETTING, None) or _run_folder(spark)}/{name}"
    input_states = "\n".join(
        files.state(spark, input_path) for input_path in input_paths
    )
    return (
        f"{path}-{hashlib.sha256(input_states.encode()).hexdigest()[:12]}"
        if input_paths
        else path
    )


def progress_path(spark: SparkSession, name: str, *input_paths: str) -> str:
    """Return a resumable query's `output_path`, or a new scratch path on every call if no output directory is set."""
    return (
        output_path(spark, name, *input_paths)
        if spark.conf.get(OUTPUT_SETTING, None)
        else scratch_path(spark, name)
    )


def materialize(frame: DataFrame, prefix: str, **options: str | int) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, computing it once and truncating its lineage.

    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none. `options`
    are passed to the Parquet writer.
    """
    return _get_current_scope(frame.sparkSession).materialize(frame, prefix, **options)


def write_table(frame: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(files.literal(path))


def store(frame: DataFrame, prefix: str) -> SizedTable:
    """Materialize a DataFrame, collecting its row count and estimated size in the same pass."""
    return _get_current_scope(frame.sparkSession).store(frame, prefix)


@built_once
def ship_library() -> None:
    """Add this package to the Python path of current and future executors, via a zip in the shared directory."""
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            zip_file.writestr(name, source)
    path = f"{scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _get_current_scope(spark: SparkSession) -> ScratchScope:
    return _active_scope.get() or ScratchScope(spark)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith((".py", ".toml")):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _run_folder(spark: SparkSession) -> str:
    """Get or create this run's directory. It is deleted on exit because scratch tables can hold personal data."""
    run_dir = f"{shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    file_system, path = files.hadoop_path(spark, run_dir)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return run_dir
