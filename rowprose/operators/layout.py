"""Helpers for partitioning, caching, expression evaluation and concurrent actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

from rowprose.functions.literals import quoted

# Part file numbers have five digits, so file names sort in partition order only up to this limit.
MAX_ORDERED_PARTS = 100_000

# Spark's file splits are at least 4 MiB, so a scan with less than this per core leaves some cores idle.
_MIN_BYTES_PER_CORE = 4 * 1024 * 1024
_STORED_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_STORED_BYTES_PER_TASK = 128 * 1024 * 1024
_PARTITION_BUCKETS = 1024


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them all. Return larger inputs unchanged."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *keys)
        if _estimated_bytes(frame) < _MIN_BYTES_PER_CORE * cores
        else frame
    )


def shuffle_partition_count(frame: DataFrame) -> int:
    """Return the partition count for a shuffle before an expensive stage: one per core, or more for larger inputs.

    Partitions stay small until the count reaches the session's shuffle partition setting; beyond that, their size is
    capped. Adaptive query execution would coalesce them by shuffle size alone, leaving only a few tasks to expand
    short rows into long texts. Inputs of unknown size, such as streams, use the session setting.
    """
    spark = frame.sparkSession
    n_bytes = _estimated_bytes(frame)
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = min(
        n_bytes // _STORED_BYTES_PER_TASK,
        int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if n_bytes < sys.maxsize:
        n_partitions = max(n_partitions, n_bytes // _MAX_STORED_BYTES_PER_TASK)
    return min(
        max(spark.sparkContext.defaultParallelism, n_partitions), MAX_ORDERED_PARTS
    )


def sort_globally(frame: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, so the output part files are globally sorted when read in name order."""
    return frame.repartitionByRange(
        shuffle_partition_count(frame), *order_by
    ).sortWithinPartitions(*order_by)


def with_partition_bucket(frame: DataFrame) -> DataFrame:
    """Add `_lane`, which groups partitions into a bounded number of buckets without reducing parallelism.

    Partial aggregates are merged per bucket and then globally, so no task reads from every partition of a large input.
    """
    return frame.withColumn(
        "_lane", pmod(spark_partition_id(), lit(_PARTITION_BUCKETS))
    )


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but each expression is evaluated once per row even if it is filtered on later.

    Predicate pushdown inlines a projected expression into the filter, so a JSON parse would run once per reference.
    Spark does not push such filters through a generator, so the values are wrapped in one.
    """
    temp_cols = {f"_costly_{name}": column for name, column in columns.items()}
    other_cols = (quoted(name) for name in frame.columns if name not in columns)
    fields_sql = ", ".join(
        f"{quoted(source)} AS {quoted(name)}"
        for source, name in zip(temp_cols, columns, strict=True)
    )
    return frame.withColumns(temp_cols).selectExpr(
        *other_cols, f"inline(array(struct({fields_sql})))"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so query planning and straggler tasks do not leave cores idle.

    Waits for all actions to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def input_bytes(frame: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs without running a job. Unknown sizes count as very large."""
    return _total_input_bytes(frame._jdf.queryExecution().analyzed())


def _estimated_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without running a job. Streams are unbounded.

    Spark estimates a join as the product of its sides, so the result is capped at the total input size.
    """
    if frame.isStreaming:
        return sys.maxsize
    plan = frame._jdf.queryExecution().optimizedPlan()
    total_bytes = _total_input_bytes(plan)
    return (
        min(plan.stats().sizeInBytes(), total_bytes)
        if total_bytes < sys.maxsize
        else sys.maxsize
    )


def _total_input_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
