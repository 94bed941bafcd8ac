"""Run pipeline stages in sequence, each reading the previous stage's materialized output."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rowprose.sources import files
from rowprose.workspace import ScratchScope, scratch_scope, write_table

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_COMPLETION_MARKER = "_COMPLETE"

_log = logging.getLogger(__name__)


def run_stages(
    df: DataFrame, stages: Sequence[Stage], checkpoint_dir: str | None = None
) -> DataFrame:
    """Run named stages on `df`, writing each result as Parquet. A stage's scratch tables are deleted when it ends.

    Without `checkpoint_dir`, the results are also scratch tables, and each is deleted once the next is written. At most
    two exist at a time, and only the final one remains.

    With `checkpoint_dir`, results are saved there by stage number and name, with a completion marker. A later call with
    the same directory resumes after the last completed stage, so use each directory for only one input and
    configuration. Checkpoints are never deleted or overwritten: every stage attempt writes to a new subdirectory.
    """
    return (
        _run_in_scratch(df, stages)
        if checkpoint_dir is None
        else _run_with_checkpoints(df, stages, checkpoint_dir)
    )


def _run_in_scratch(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    spark = df.sparkSession
    previous_scope = ScratchScope(spark)
    current_scope = ScratchScope(spark)
    try:
        for name, stage in stages:
            previous_scope, current_scope = current_scope, ScratchScope(spark)
            with scratch_scope(spark):
                df = current_scope.materialize(stage(df), name)
            previous_scope.release()
        current_scope.hand_over()
    finally:
        previous_scope.release()
        current_scope.release()
    return df


def _run_with_checkpoints(
    df: DataFrame, stages: Sequence[Stage], checkpoint_dir: str
) -> DataFrame:
    """Run stages, reusing completed checkpoints. Each checkpoint name ends with its upstream and own attempt IDs."""
    spark, upstream_id = df.sparkSession, "input"
    for stage_number, (name, stage) in enumerate(stages, 1):
        prefix = f"{checkpoint_dir}/{stage_number}-{name}-{upstream_id}"
        if markers := files.glob(
            spark, f"{files.literal(prefix)}-*/{_COMPLETION_MARKER}"
        ):
            path = markers[0].removesuffix(f"/{_COMPLETION_MARKER}")
            _log.info("Stage %s was finished before; reading %s", name, path)
            df = spark.read.parquet(files.literal(path))
        else:
            path = f"{prefix}-{uuid.uuid4().hex[:8]}"
            with scratch_scope(spark):
                df = write_table(stage(df), path)
            files.touch(spark, f"{path}/{_COMPLETION_MARKER}")
        upstream_id = path.rpartition("-")[2]
    return df
