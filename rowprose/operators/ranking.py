"""Exact ranking and top-k per group, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from rowprose.functions.literals import constant_array, quoted
from rowprose.operators.layout import (
    sort_globally,
    shuffle_partition_count,
    with_partition_bucket,
)
from rowprose.workspace import materialize

# Splitting unique 64-bit ids at these bits limits windows to 2**22 rows at every level, regardless of skew.
_ID_RANGE_SHIFTS = (42, 20)
_HASH_RANGES_PER_TASK = 8
# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition id in the rest.
_POSITION_BITS = 33


def rank_by_id(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    rank_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by an integer id with nulls first. Group keys must not be null.

    Rows that share an id within a group are sorted by the `ties` columns in a single task, so they should be few.
    """
    id_value = coalesce(col(id_col).cast("bigint"), lit(-(2**63)))
    return _rank_by_ranges(
        df,
        group_cols,
        [id_col, *ties],
        [shiftright(id_value, shift) for shift in _ID_RANGE_SHIFTS],
        rank_col,
    )


def rank_by_hash(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group. The first `order_by` column must be a uniform 64-bit hash.

    If `limit` is set, only ranks up to it are returned, and ranges entirely beyond it are pruned before sorting.
    Group keys must not be null.
    """
    n_bits = (shuffle_partition_count(df) * _HASH_RANGES_PER_TASK - 1).bit_length()
    return _rank_by_ranges(
        df,
        group_cols,
        order_by,
        [shiftright(order_by[0], 64 - n_bits)],
        rank_col,
        limit,
    )


def number_rows(df: DataFrame, order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Add global 1-based row numbers for any total order. Only partition sizes are collected to the driver."""
    sorted_df = materialize(
        sort_globally(df, order_by).withColumn(rank_col, monotonically_increasing_id()),
        "ordered",
    )
    partition_id = shiftright(rank_col, _POSITION_BITS).cast("int")
    offset = col(rank_col).bitwiseAND(2**_POSITION_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        rank_col, constant_array(start_ranks, "bigint")[partition_id] + offset
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group under a total order, in a single pass, with their rank in `rank_col`."""
    ranked_df = _keep_top_k(
        top_k_candidates(df, group_cols, order_by, k), group_cols, order_by, k, rank_col
    )
    return ranked_df.withColumn(rank_col, col(rank_col).cast("bigint"))


def top_k_candidates(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return a superset of the top `k` rows per group, bounded in size regardless of the input partition count.

    Partitions are grouped into buckets, and each bucket keeps its local top `k`. Bucket assignment does not affect
    the final top `k`.
    """
    return _keep_top_k(
        with_partition_bucket(df), [*group_cols, "_lane"], order_by, k, "_lane_rank"
    ).drop("_lane", "_lane_rank")


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows under a total order, numbered from 1. The window runs on only those `n` rows.

    Every task sends its local top `n` to a single partition, so prefilter with `top_k_candidates` if that is too much.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def _keep_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def _rank_by_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    range_exprs: Sequence[Column],
    rank_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Rank rows within each range of the sort order, then offset by the number of rows in preceding ranges.

    `range_exprs` go from coarse to fine, and each must be non-decreasing when rows are sorted by `order_by`.
    """
    range_cols = [f"_range_{level}" for level in range(len(range_exprs))]
    bucketed_df = df.withColumns(dict(zip(range_cols, range_exprs, strict=True)))
    keys = [*group_cols, *range_cols]
    offsets_df = _range_offsets(
        bucketed_df.groupBy(*keys).agg(count("*").alias("_size")),
        group_cols,
        range_cols,
    )
    if limit is not None:
        offsets_df = offsets_df.filter(col("_before") < limit)
    rank = col("_before") + row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    ranked_df = bucketed_df.join(offsets_df, keys).select(
        *map(quoted, df.columns), rank.alias(rank_col)
    )
    return ranked_df if limit is None else ranked_df.filter(col(rank_col) <= limit)


def _range_offsets(
    sizes_df: DataFrame, group_cols: Sequence[str], range_cols: Sequence[str]
) -> DataFrame:
    """Replace each range's `_size` with `_before`, the total row count of the preceding ranges in its group."""
    *coarser_cols, finest_col = range_cols
    parent_keys = [*group_cols, *coarser_cols]
    offset = F.sum("_size").over(
        Window.partitionBy(*parent_keys).orderBy(finest_col)
    ) - col("_size")
    local_offsets_df = sizes_df.select(
        *parent_keys, finest_col, offset.alias("_before")
    )
    if not coarser_cols:
        return local_offsets_df
    parent_offsets_df = _range_offsets(
        sizes_df.groupBy(*parent_keys).agg(F.sum("_size").alias("_size")),
        group_cols,
        coarser_cols,
    )
    joined_df = local_offsets_df.join(
        parent_offsets_df.withColumnRenamed("_before", "_before_parent"), parent_keys
    )
    return joined_df.select(
        *parent_keys,
        finest_col,
        (col("_before") + col("_before_parent")).alias("_before"),
    )
