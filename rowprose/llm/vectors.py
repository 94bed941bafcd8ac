"""Shared vector search helpers: input filtering and self-match exclusion.

Ids are not unique, so an id alone does not identify a row. A search instead fetches one extra candidate and flags as
`is_own` those that match the query on both id and vector. One of these is dropped as the self-match. Any others are
duplicates of the query row and are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    forall,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    transform,
)

from rowprose.workspace import materialize


def pairs_schema(score_type: str) -> str:
    return f"query_no bigint, query_id bigint, vec_id bigint, score {score_type}, is_own boolean"


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping rows where either is null or a component is null, NaN or infinite."""
    is_finite = forall(
        "embedding", lambda value: (value > -math.inf) & (value < math.inf)
    )
    return df.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def quantize(df: DataFrame, scale: int) -> DataFrame:
    """Apply `filter_finite_vectors` and quantize each component x to floor(scale * x), computed in double precision."""
    quantized = transform(
        "embedding", lambda value: floor(scale * value.cast("double"))
    )
    return filter_finite_vectors(df).withColumn("embedding", quantized)


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a row id in `id_col` that is unique even across duplicate rows, and materialize the result."""
    return materialize(
        df.withColumn(id_col, monotonically_increasing_id()), "numbered-vectors"
    )


def best_pairs(pairs: DataFrame, n: int) -> DataFrame:
    """Return each query's top `n` pairs by score, with a 1-based `rank`. Ties go to the smaller id."""
    window = Window.partitionBy("query_no").orderBy(
        desc("score"), "vec_id", desc("is_own")
    )
    return pairs.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def top_k_neighbours(pairs: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    """Return each query's top `k` pairs, self-match excluded: `query_id`, `rank`, `vec_id`, `score`, `extra_cols`."""
    n_self_matches = count_if("is_own").over(
        Window.partitionBy("query_no").orderBy("rank")
    )
    neighbours = (
        best_pairs(pairs, k + 1)
        .withColumn("n_own", n_self_matches)
        .filter("NOT is_own OR n_own > 1")
    )
    ranked = neighbours.selectExpr(
        "query_id", "rank - int(n_own > 0) AS rank", "vec_id", "score", *extra_cols
    )
    return ranked.filter(col("rank") <= k)
