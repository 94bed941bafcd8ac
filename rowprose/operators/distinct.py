"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from rowprose.operators.layout import with_partition_bucket

# 2**15 registers give a standard error of about 0.6 percent in a sketch of at most 32 KB.
_SKETCH_LG_K = 15


def estimate_distinct_counts(
    df: DataFrame, group_col: str, outputs: Mapping[str, str]
) -> DataFrame:
    """Return `n_rows` and approximate non-null distinct counts per group, plus a grand total flagged by `is_total`.

    `outputs` maps output names to input columns. The total merges the group sketches, so the table is read once and a
    value in two groups counts once. Values are hashed first because the sketch would ignore empty strings.
    """
    sketches = (
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_LG_K
        ).alias(name)
        for name, column in outputs.items()
    )
    merged_sketches = [hll_union_agg(name).alias(name) for name in outputs]
    partial_aggs = (
        with_partition_bucket(df)
        .groupBy(group_col, "_lane")
        .agg(count("*").alias("n_rows"), *sketches)
    )
    groups = partial_aggs.groupBy(group_col).agg(
        F.sum("n_rows").alias("n_rows"), *merged_sketches
    )
    total = groups.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), *merged_sketches
    )
    combined = groups.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined.withColumns(
        {name: coalesce(hll_sketch_estimate(name), lit(0)) for name in outputs}
    )
