"""Class distribution counts and reports. The stratum column is null for rows without a valid class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
    when,
)

from rowprose.functions.literals import constant_array, constant_map, quoted


def stratum_sizes(
    df: DataFrame, stratum_col: str, classes: Sequence[int]
) -> dict[int, int]:
    """Return the row count for each of `classes` present in the data."""
    return dict(
        df.filter(col(stratum_col).isin(list(classes)))
        .groupBy(stratum_col)
        .count()
        .collect()
    )


def map_class_values(
    stratum_col: str, values: Mapping[int, float], value_type: str = "double"
) -> Column:
    """Look up each row's class in `values`, returning null if it is not found."""
    return try_element_at(constant_map(values, "int", value_type), stratum_col)


def class_counts_to_frame(
    spark: SparkSession, stratum_col: str, count_col: str, counts: Mapping[int, int]
) -> DataFrame:
    """Convert a mapping of class counts to a DataFrame."""
    return spark.range(1, numPartitions=1).select(
        explode(constant_map(counts, "int", "bigint")).alias(stratum_col, count_col)
    )


def count_every_class(
    df: DataFrame,
    stratum_col: str,
    classes: Sequence[int],
    count_col: str,
    weight_col: str = "",
) -> DataFrame:
    """Return the row count per class, or the sum of `weight_col` if given. Absent classes get zero."""
    agg_sql = f"sum({quoted(weight_col)})" if weight_col else "count(*)"
    totals_sql = ", ".join(
        f"coalesce({agg_sql} FILTER (WHERE {quoted(stratum_col)} = {label:d}), 0)"
        for label in classes
    )
    counts_df = df.agg(
        map_from_arrays(
            constant_array(classes, "int"), expr(f"array({totals_sql})")
        ).alias("totals")
    )
    return counts_df.select(explode("totals").alias(stratum_col, count_col))


def shortfall(size: Column, quota: int) -> Column:
    """Return the number of additional rows a stratum needs to meet its quota."""
    return greatest(quota - size, lit(0))


def quota_report(
    df: DataFrame, stratum_col: str, classes: Sequence[int], quota: int
) -> DataFrame:
    """Return `n_records`, `is_short`, `shortfall` and `n_drawable` per class. Surpluses do not offset shortfalls."""
    size = col("n_records")
    return count_every_class(df, stratum_col, classes, "n_records").withColumns(
        {
            "is_short": size < quota,
            "shortfall": shortfall(size, quota),
            "n_drawable": least(size, lit(quota)),
        }
    )


def balance_report(
    df: DataFrame, group_col: str, stratum_col: str, n_classes: int
) -> DataFrame:
    """Return `n_labelled`, `n_absent` (missing classes), `min_count`, `max_count` and `is_balanced` per group.

    Only classes present in a group are compared. A group with no labelled rows is not balanced.
    """
    size = when(col(stratum_col).isNotNull(), col("count"))
    grouped_counts = df.groupBy(group_col, stratum_col).count().groupBy(group_col)
    return grouped_counts.agg(
        coalesce(F.sum(size), lit(0)).alias("n_labelled"),
        (n_classes - count(stratum_col)).cast("int").alias("n_absent"),
        F.min(size).alias("min_count"),
        F.max(size).alias("max_count"),
        coalesce(F.min(size) == F.max(size), lit(False)).alias("is_balanced"),
    )


def first_per_stratum(df: DataFrame, stratum_col: str, order_col: str) -> DataFrame:
    """Return the full first row of each stratum, ordered by `order_col`, which must be unique."""
    payload = struct(*(name for name in df.columns if name != stratum_col))
    first_rows_df = (
        df.filter(col(stratum_col).isNotNull())
        .groupBy(stratum_col)
        .agg(min_by(payload, order_col).alias("first"))
    )
    return first_rows_df.select(stratum_col, "first.*")
